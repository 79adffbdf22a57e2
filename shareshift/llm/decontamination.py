"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

A benchmark item is much shorter than a document, so their Jaccard similarity is near zero even when
the document contains the item. The search instead measures how much of the item's MinHash sketch
(its ``k`` smallest shingle hashes) appears in the document.

Items are partitioned into power-of-two size classes. Each partition derives ``k`` from its largest
size, so a sketch is always longer than the number of shingles a match may be missing. A matching
document therefore contains a known minimum number of sketch hashes, and there are no false
negatives. A partition only needs to look up document hashes up to the largest hash in its sketches.
Candidates are verified against the actual words. An item shorter than a shingle is treated as a
single shingle of its own width, and each width has its own partitions.

The index is shipped to the tasks, so documents are never shuffled. A benchmark too large for one
index is searched block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from shareshift.llm.documents import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    Batches,
    select_keyed_texts,
    map_batches,
    row_key_columns,
    sanitize_text,
    exclude_documents,
)
from shareshift.llm.scripts import UNSPACED_RANGES, script_class
from shareshift.llm.spans import (
    TextBuffer,
    iter_blocks,
    is_continuation_byte,
    sizes_to_offsets,
    rolling_hashes,
    hash_strings,
)
from shareshift.operators.joins import join_null_safe
from shareshift.scratch import materialize

# Sketch hashes beyond the one a match is guaranteed to share. They stop common phrases from producing candidates.
EXTRA_SKETCH_HASHES = 2
ITEM_CACHE_SIZE = 1024
SLICES_PER_BLOCK = 16

NO_WORD, PART_OF_WORD, WHOLE_WORD = range(3)


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    index_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Return the pairs where a document contains at least ``threshold`` of an item's distinct shingles.

    ``items`` must have an integer ``item_id`` and a ``text`` column. The result has ``doc_id``,
    ``text_hash``, ``item_id`` and the exact ``containment``. Words are lowercased runs of letters, marks
    and digits, so punctuation and formatting do not affect matching. In scripts without spaces, each
    character is a word. An item with fewer than ``shingle_words`` words matches only if all of them
    appear consecutively. Null texts and texts without words never match. Duplicate items count once,
    while duplicate documents each produce their own pairs. ``index_bytes`` limits how much of the
    benchmark is sent to a task at once and does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    distinct_items = items.select(
        col("item_id").cast("long").alias("item_id"), sanitize_text()
    ).distinct()
    task = partial(_sketch_batches, size=shingle_words, threshold=threshold)
    schema = "item_id long, words string, width int, size_class int, sketch array<long>, needed int"
    sketches = materialize(map_batches(distinct_items, task, schema))

    def search_block(block: pa.Table) -> DataFrame:
        task = partial(_search_batches, items=block, threshold=threshold)
        return materialize(
            map_batches(
                select_keyed_texts(docs),
                task,
                f"{ROW_KEY_SCHEMA}, item_id long, containment double",
            )
        )

    return reduce(
        DataFrame.unionByName,
        map(search_block, _fetch_index_blocks(sketches, index_bytes)),
    )


def build_contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per document with ``doc_id``, ``contaminated``, ``n_items``, ``containment`` and ``item_id``.

    ``containment`` and ``item_id`` describe the best match, with ties broken by the smallest ``item_id``.
    They are 0 and null for documents with no match.
    """
    match_stats = (
        matches.distinct()
        .groupBy(*ROW_KEY)
        .agg(
            count("*").alias("n_items"),
            F.max("containment").alias("containment"),
            min_by("item_id", struct(-col("containment"), "item_id")).alias("item_id"),
        )
    )
    report = join_null_safe(
        docs.select(*row_key_columns()), match_stats, ROW_KEY, "left"
    ).fillna(0, ["n_items", "containment"])
    return report.select(
        "doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "containment",
        "item_id",
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop the documents matched by :func:`find_benchmark_items`, preserving all columns."""
    return exclude_documents(
        docs, find_benchmark_items(docs, items, shingle_words, threshold)
    )


def _fetch_index_blocks(sketches: DataFrame, limit: int) -> Iterator[pa.Table]:
    """Collect the sketches in blocks of about ``limit`` bytes, packed from hash slices whose sizes are measured first."""
    row_bytes = octet_length("words") + 8 * (F.size("sketch") + len(sketches.columns))
    total_bytes = sketches.agg(F.sum(row_bytes)).first()[0] or 1
    slice_col = pmod(
        xxhash64("item_id", "words"),
        lit(SLICES_PER_BLOCK * math.ceil(total_bytes / limit)),
    )
    blocks, block_bytes = [[]], 0
    for slice_id, slice_bytes in sorted(
        sketches.groupBy(slice_col).agg(F.sum(row_bytes)).collect()
    ):
        if block_bytes and block_bytes + slice_bytes > limit:
            blocks, block_bytes = [*blocks, []], 0
        blocks[-1].append(slice_id)
        block_bytes += slice_bytes
    for slice_ids in blocks:
        yield sketches.filter(slice_col.isin(slice_ids)).toArrow().combine_chunks()


def _classify_character(character: str) -> int:
    if not (character.isalnum() or script_class(character)):
        return NO_WORD
    return (
        WHOLE_WORD
        if any(first <= ord(character) <= last for first, last in UNSPACED_RANGES)
        else PART_OF_WORD
    )


class _ShingledTexts:
    """A block of tokenized texts that computes shingle hashes for any shingle width."""

    def __init__(self, column: pa.Array) -> None:
        texts = TextBuffer.of(pc.utf8_lower(column))
        classes = texts.classes(_classify_character)
        # Alternate single-character words between two classes so that adjacent ones do not merge into one run.
        whole_word_idx = np.flatnonzero(classes == WHOLE_WORD)
        classes[whole_word_idx] += (
            np.cumsum(~is_continuation_byte(texts.data[whole_word_idx]), dtype=np.uint8)
            % 2
        )
        self._spans = texts.runs(classes)
        self._offsets, (self._distinct, self._codes) = (
            self._spans.offsets,
            self._spans.distinct(),
        )
        self._hashes = hash_strings(self._distinct)[self._codes]
        self.word_counts = np.diff(self._offsets)

    def all_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and hash of every shingle in the block."""
        starts = self._spans.run_starts(width)
        return self._spans.rows[starts], rolling_hashes(self._hashes, width)[
            starts
        ].view(np.int64)

    def hashes(self, row: int, width: int) -> np.ndarray:
        return rolling_hashes(
            self._hashes[self._offsets[row] : self._offsets[row + 1]], width
        ).view(np.int64)

    def words(self, row: int) -> np.ndarray:
        codes = self._codes[self._offsets[row] : self._offsets[row + 1]]
        return self._distinct.take(codes).to_numpy(zero_copy_only=False)


def _build_shingles(words: Sequence[str], size: int) -> set[tuple[str, ...]]:
    return set(zip(*(words[start:] for start in range(size))))


def _max_missing_shingles(num_shingles: int, threshold: float) -> int:
    """Return how many of an item's shingles a match may be missing. The epsilon guards against float underestimates."""
    return math.floor(num_shingles * (1 - threshold) + 1e-9)


def _sketch_batches(batches: Batches, size: int, threshold: float) -> Batches:
    for block in iter_blocks(batches):
        items = _ShingledTexts(block["text"])
        rows = np.flatnonzero(items.word_counts)
        widths = np.minimum(items.word_counts[rows], size).tolist()
        size_classes, sketches, min_hits = [], [], []
        for hashes in map(np.unique, map(items.hashes, rows, widths)):
            size_classes.append((len(hashes) - 1).bit_length())
            sketches.append(
                hashes[
                    : _max_missing_shingles(2 ** size_classes[-1], threshold)
                    + 1
                    + EXTRA_SKETCH_HASHES
                ]
            )
            min_hits.append(
                len(sketches[-1]) - _max_missing_shingles(len(hashes), threshold)
            )
        yield pa.record_batch(
            {
                "item_id": block["item_id"].take(rows),
                "words": pa.array(
                    [" ".join(items.words(row)) for row in rows], pa.string()
                ),
                "width": pa.array(widths, pa.int32()),
                "size_class": pa.array(size_classes, pa.int32()),
                "sketch": pa.array(sketches, pa.list_(pa.int64())),
                "needed": pa.array(min_hits, pa.int32()),
            }
        )


@dataclass
class _IndexPartition:
    """Inverted index over the sketches of one shingle width and size class.

    The posting list for ``hashes[i]`` is ``items[offsets[i]:offsets[i + 1]]``.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, width: int, size_class: int) -> _IndexPartition:
        item_rows = np.flatnonzero(
            (table["width"].to_numpy() == width)
            & (table["size_class"].to_numpy() == size_class)
        )
        sketches = table["sketch"].take(item_rows)
        flat_hashes = pc.list_flatten(sketches).to_numpy()
        flat_items = np.repeat(item_rows, pc.list_value_length(sketches).to_numpy())
        hashes, counts = np.unique(flat_hashes, return_counts=True)
        return cls(
            hashes, sizes_to_offsets(counts), flat_items[np.argsort(flat_hashes)]
        )

    def hits(
        self, rows: np.ndarray, hashes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the document row and posting list for each distinct sketch hash found in each document."""
        in_range = np.flatnonzero(hashes <= self.hashes[-1])
        slots = np.searchsorted(self.hashes, hashes[in_range])
        is_hit = self.hashes[slots] == hashes[in_range]
        for row, slot in set(
            zip(rows[in_range[is_hit]].tolist(), slots[is_hit].tolist())
        ):
            yield row, self.items[self.offsets[slot] : self.offsets[slot + 1]]


def _search_batches(batches: Batches, items: pa.Table, threshold: float) -> Batches:
    widths = items["width"].to_numpy().tolist()
    words = items["words"]
    partitions = {}
    for width, size_class in set(zip(widths, items["size_class"].to_numpy().tolist())):
        partitions.setdefault(width, []).append(
            _IndexPartition.of(items, width, size_class)
        )
    min_hits = items["needed"].to_numpy()
    item_ids = items["item_id"].combine_chunks()
    item_shingles = lru_cache(ITEM_CACHE_SIZE)(
        lambda item: _build_shingles(words[item].as_py().split(" "), widths[item])
    )
    for block in iter_blocks(batches):
        docs, hits = _ShingledTexts(block["text"]), {}
        for width, width_partitions in partitions.items():
            shingles = docs.all_hashes(width)
            for partition in width_partitions:
                for row, postings in partition.hits(*shingles):
                    hits.setdefault(row, []).append(postings)
        rows, matched_items, scores = [], [], []
        for row, postings in hits.items():
            hit_items, hit_counts = np.unique(
                np.concatenate(postings), return_counts=True
            )
            candidates = hit_items[hit_counts >= min_hits[hit_items]].tolist()
            doc_shingles = {
                width: _build_shingles(docs.words(row), width)
                for width in {widths[item] for item in candidates}
            }
            for item in candidates:
                if (
                    score := len(doc_shingles[widths[item]] & item_shingles(item))
                    / len(item_shingles(item))
                ) >= threshold:
                    rows.append(row)
                    matched_items.append(item)
                    scores.append(score)
        if rows:
            matches = (
                block.select(ROW_KEY)
                .take(rows)
                .append_column("item_id", item_ids.take(matched_items))
            )
            yield matches.append_column("containment", pa.array(scores))
