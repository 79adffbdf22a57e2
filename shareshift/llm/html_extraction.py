"""Extract the main text of web pages based on text density over blocks of lines.

Once markup is stripped, an article is a dense region of lines, while menus and teasers are short
lines separated by blank ones. Text lengths are summed over a sliding window of lines. A content
region starts where that sum reaches a threshold and ends where it drops to zero. The method is
Xin Chen's line-block distribution function (2009).
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from shareshift.llm.documents import Batches, map_batches, sanitize_text
from shareshift.llm.html_lines import (
    ANYWHERE,
    IN_ARTICLE,
    IN_MAIN,
    Line,
    extract_text_lines,
)

BLANK_LINES_PER_BOUNDARY = 2

# Minimum fraction of the page's text for an article or main element without a headline to be the content zone.
MIN_ZONE_SHARE = 0.2
# Minimum size, relative to the largest region, for a region outside its parent container to count as content.
MIN_REGION_SHARE = 0.5


def extract_main_text(
    pages: DataFrame,
    window_lines: int = 3,
    surge_chars: int = 100,
    passthrough_cols: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return one row per page with ``passthrough_cols`` and the main ``text`` extracted from ``html``.

    Text blocks are joined with a single newline, in page order. Null, empty and boilerplate-only
    pages produce empty text. Rows are processed independently, so duplicate rows and nulls in
    ``passthrough_cols`` are preserved. Other columns are dropped, and no shuffle is required.
    """
    input_df = pages.select(
        struct(*passthrough_cols).alias("carried"), sanitize_text("html")
    )
    task = partial(_extract_batches, window_lines=window_lines, surge_chars=surge_chars)
    return map_batches(
        input_df, task, f"{input_df.select('carried').schema.toDDL()}, text string"
    ).select("carried.*", "text")


def extract_page_text(page: str, window_lines: int = 3, surge_chars: int = 100) -> str:
    """Extract the main text of a single page.

    This covers the major dense regions, expanded to their headline's container, and the sibling
    sections of the largest region with their headings.
    """
    lines = extract_text_lines(page)
    zone = _detect_content_zone(lines)
    positions, lengths = _compute_line_layout(lines, zone)
    regions = _find_dense_regions(lengths, window_lines, surge_chars)
    region_chars = {(start, stop): sum(lengths[start:stop]) for start, stop in regions}
    min_chars = MIN_REGION_SHARE * max(region_chars.values(), default=0)
    if not (
        major_regions := [
            region for region, n_chars in region_chars.items() if n_chars >= min_chars
        ]
    ):
        return ""
    first = bisect_left(positions, major_regions[0][0])
    end = bisect_left(positions, major_regions[-1][1])
    content_indices = set(_expand_to_heading_container(lines, zone, first, end))
    # An article forms a single region, so its siblings are other articles rather than its own sections.
    if zone != IN_ARTICLE:
        regions_by_size = sorted(region_chars, key=region_chars.get, reverse=True)
        spans = [
            (bisect_left(positions, start), bisect_left(positions, stop))
            for start, stop in regions_by_size
        ]
        content_indices.update(
            i
            for i in _find_sibling_sections(lines, zone, spans)
            if _content_length(lines[i], zone)
        )
    return "\n".join(
        lines[i].text for i in sorted(content_indices) if lines[i].zone >= zone
    )


def _compute_line_layout(lines: list[Line], zone: int) -> tuple[list[int], list[int]]:
    """Insert blank lines at container boundaries and return each line's position and the padded list of lengths."""
    positions, lengths = [], []
    for line in lines:
        lengths += [0] * (BLANK_LINES_PER_BOUNDARY * line.box_edges)
        positions.append(len(lengths))
        lengths.append(_content_length(line, zone))
    return positions, lengths


def _content_length(line: Line, zone: int) -> int:
    """Return the line's length, or 0 if it is outside the content ``zone`` or is mostly links outside an article."""
    is_menu = (
        2 * line.link_chars > len(line.text)
        and zone != IN_ARTICLE
        and not line.is_headline
    )
    return 0 if is_menu or line.zone < zone else len(line.text)


def _find_sibling_sections(
    lines: list[Line], zone: int, regions: list[tuple[int, int]]
) -> range:
    """Return the line range covering all regions in the largest region's parent container, including their headings.

    The largest region must come first in ``regions``. Containers with only that region and headings
    are skipped when looking for the parent. If the region's own container has a headline, a container
    with menus is treated as the page wrapper and is not used as the parent.
    """
    first, end = regions[0]
    depth = min(
        [lines[first].depth, *(line.shared_boxes for line in lines[first + 1 : end])]
    )
    start, stop = _find_enclosing_container(lines, first, end, depth)
    has_headline, added_lines = any(line.is_headline for line in lines[start:stop]), []
    while depth and all(line.is_heading for line in added_lines):
        depth -= 1
        parent_start, parent_stop = _find_enclosing_container(lines, start, stop, depth)
        added_lines = lines[parent_start:start] + lines[stop:parent_stop]
        if has_headline and not all(
            _content_length(line, zone) for line in added_lines
        ):
            break
        start, stop = parent_start, parent_stop
    clipped_regions = [
        (max(lo, start), min(hi, stop))
        for lo, hi in regions
        if lo < stop and start < hi
    ]
    first, end = min(clipped_regions)[0], max(clipped_regions)[1]
    while first > start and lines[first - 1].is_heading:
        first -= 1
    return _expand_to_heading_container(lines, zone, first, end)


def _find_enclosing_container(
    lines: list[Line], first: int, end: int, depth: int
) -> tuple[int, int]:
    """Return the start and end line indices of the container at ``depth`` that encloses ``lines[first:end]``."""
    while first and lines[first].shared_boxes >= depth:
        first -= 1
    while end < len(lines) and lines[end].shared_boxes >= depth:
        end += 1
    return first, end


def _expand_to_heading_container(
    lines: list[Line], zone: int, first: int, end: int
) -> range:
    """Expand the range ``[first, end)`` back to its headline and forward to the end of the container they share.

    This recovers titles and closing remarks that have their own container and are too short to reach
    the density threshold. A container that also has menus is the page wrapper, so the range is unchanged.
    """
    start = next((i for i in range(first, -1, -1) if lines[i].is_headline), end)
    if depth := min((line.shared_boxes for line in lines[start + 1 : end]), default=0):
        stop = next(
            (i for i in range(end, len(lines)) if lines[i].shared_boxes < depth),
            len(lines),
        )
        if all(
            _content_length(line, zone) for line in lines[start:first] + lines[end:stop]
        ):
            return range(start, stop)
    return range(first, end)


def _detect_content_zone(lines: list[Line]) -> int:
    min_chars = MIN_ZONE_SHARE * sum(len(line.text) for line in lines)
    for zone in (IN_ARTICLE, IN_MAIN):
        zone_lines = [line for line in lines if line.zone >= zone]
        if (
            any(line.is_headline for line in zone_lines)
            or sum(len(line.text) for line in zone_lines) >= min_chars
        ):
            return zone
    return ANYWHERE


def _find_dense_regions(
    lengths: list[int], window_lines: int, surge_chars: int
) -> Iterator[tuple[int, int]]:
    """Yield the start and end line positions of each dense region.

    The threshold is ``surge_chars``, or the page's maximum window sum if no window reaches it.
    """
    padded = [*lengths, *[0] * window_lines]
    prefix_sums = [0, *accumulate(padded)]
    window_sums = [
        after - before for before, after in zip(prefix_sums, prefix_sums[window_lines:])
    ]
    threshold, pos = min(surge_chars, max(window_sums)), 0
    while pos < len(lengths):
        if not lengths[pos] or window_sums[pos] < threshold:
            pos += 1
            continue
        start, stop = pos, window_sums.index(0, pos)
        # Include adjacent short lines, such as a title, but do not cross a container boundary.
        while start and lengths[start - 1]:
            start -= 1
        last_dense = next(
            i
            for i in reversed(range(pos, stop))
            if lengths[i] and window_sums[i] >= threshold
        )
        yield start, padded.index(0, last_dense)
        pos = stop


def _extract_batches(batches: Batches, window_lines: int, surge_chars: int) -> Batches:
    for batch in batches:
        texts = [
            extract_page_text(page.as_py(), window_lines, surge_chars)
            for page in batch["html"]
        ]
        yield pa.record_batch(
            {"carried": batch["carried"], "text": pa.array(texts, pa.string())}
        )
