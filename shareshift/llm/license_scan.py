"""Licence detection using the Dice coefficient over word bigrams, with built-in Spark functions only.

A licence may be a whole file, a header or one sentence, with arbitrary wrapping and spacing. Each
text is therefore split into segments at line and sentence boundaries, and every run of consecutive
segments is a candidate passage.

Two filters prune the search without false negatives. Length filter: to reach a Dice coefficient of
``t``, a passage must have between ``t / (2 - t)`` and ``(2 - t) / t`` times the template's bigram
count. Prefix filter: the overlap must also reach that lower bound, so the passage must contain a
keyword from any subset of template bigrams larger than the number it may miss. Most documents
contain no keyword and are dropped after one pass. The rest are scanned once per template with
enough bigram overlap, and only the matches are shuffled.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_max,
    array_sort,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    crc32,
    exists,
    explode,
    flatten,
    floor,
    from_json,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from shareshift.llm.documents import ROW_KEY, select_keyed_texts, row_key_columns
from shareshift.llm.license_templates import Template, build_standard_templates
from shareshift.operators.joins import join_null_safe

MAX_TEMPLATE_CHARS = 8 * 2**20
EPSILON = 1e-9
BIGRAMS_PER_BUCKET = 4

# Captures a word or a version number, excluding any "version" or "v" prefix and ".0" suffix.
WORD_PATTERN = r"(?:v(?:ersion)?\.?\s*(?=\d))?(\p{L}+|\d+(?:\.(?!0\b)\d+)?)(?:\.0\b)?"
VERSION_PREFIX_PATTERN = r"(?<!\p{L})v(?:ersion)?\.?(?=\s*\d)"
SEGMENT_DELIMITER_PATTERN = r"[.!?]\s|\n"

BOUNDS_SCHEMA = "array<struct<license:string,template_size:int,least:int,most:long>>"
RUNS_SCHEMA = "array<struct<first:int,size:int,shared:int>>"
MATCHES_SCHEMA = (
    "array<struct<dice:double,shared:int,license:string,first:int,last:int>>"
)


def find_license_matches(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    threshold: float = 0.85,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``license``, ``dice`` and ``shared_bigrams`` per document and licence.

    Each passage is assigned to the most similar template that reaches ``threshold``, with ties broken
    by licence name. A match is dropped if it overlaps a match for another licence with a higher Dice
    score and at least as many shared bigrams. Each licence is reported with the passage that shares
    the most bigrams. Matching ignores case, punctuation and the "licence"/"license" spelling. Null
    texts and texts with fewer than two words never match. Rows with the same id and text are deduplicated.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    templates_df = _build_template_bigrams(
        docs.sparkSession,
        build_standard_templates() if templates is None else templates,
        threshold,
    )
    template_rows = sorted(templates_df.collect(), key=lambda row: row.template)
    index = _build_bigram_index(template_rows)
    bounds = _json_literal(
        [{**row.asDict(), "bigrams": None} for row in template_rows], BOUNDS_SCHEMA
    )

    def find_matches(segments: Column) -> Column:
        def scan_candidates(occurrences: Column) -> Column:
            return transform(
                "candidates",
                lambda i: _find_matching_runs(
                    segments, occurrences, i, get(bounds, i), threshold
                ),
            )

        return _resolve_overlapping_matches(
            _best_match_per_passage(
                flatten(_let(_bigram_occurrences(segments, index), scan_candidates))
            )
        )

    text = col("folded")
    candidates = _candidate_templates(
        _let(_extract_words(text), _distinct_bigrams), index, bounds
    )
    matches_df = (
        select_keyed_texts(docs)
        .select(*ROW_KEY, _normalize_text(col("text")).alias("folded"))
        .filter(arrays_overlap(_extract_words(text), _prefilter_keywords(templates_df)))
        .withColumn("candidates", explode(_drop_empty_arrays(F.array(candidates))))
        .select(*ROW_KEY, inline(_let(_pieces(text), find_matches)))
    )
    best_match = F.max(struct(col("shared").alias("shared_bigrams"), "dice")).alias(
        "fullest"
    )
    per_license_df = matches_df.groupBy(*ROW_KEY, "license").agg(best_match)
    return per_license_df.select(
        *ROW_KEY, "license", "fullest.dice", "fullest.shared_bigrams"
    )


def build_license_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per document: ``doc_id``, the primary ``license``, its ``dice``, and all ``licenses``.

    The primary licence has the most shared bigrams, with ties broken by Dice score and then by name.
    Documents without a match get a null ``license`` and ``dice`` and an empty ``licenses`` array.
    """
    primary_match = F.min(
        struct(-col("shared_bigrams"), -col("dice"), "license", "dice")
    ).alias("main")
    per_doc_df = matches.groupBy(*ROW_KEY).agg(
        primary_match, array_sort(collect_set("license")).alias("licenses")
    )
    return join_null_safe(
        docs.select(*row_key_columns()), per_doc_df, ROW_KEY, "left"
    ).select(
        "doc_id",
        "main.license",
        "main.dice",
        coalesce("licenses", F.array()).alias("licenses"),
    )


def read_templates(spark: SparkSession, path: str) -> list[Template]:
    """Read one template per ``<licence>.txt`` file in the directory ``path`` (the SPDX licence list layout)."""
    files_df = spark.read.text(path, wholetext=True, pathGlobFilter="*.txt")
    _check_template_size(files_df.agg(F.sum(length("value"))).first()[0] or 0)
    templates_df = files_df.select(
        regexp_replace("_metadata.file_name", r"\.txt$", ""), "value"
    )
    return sorted(Template(*row) for row in templates_df.collect())


def _check_template_size(total_chars: int) -> None:
    if total_chars > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"templates go to every task, and may have {MAX_TEMPLATE_CHARS} characters in all"
        )


def _normalize_text(text: Column) -> Column:
    return replace(lower(text), lit("licenc"), lit("licens"))


def _extract_words(folded: Column) -> Column:
    return regexp_extract_all(folded, lit(WORD_PATTERN), 1)


def _pieces(folded: Column) -> Column:
    """Split text into one word array per line or sentence.

    Version prefixes are removed first, because a split could separate a prefix from its number.
    """
    return _drop_empty_arrays(
        transform(
            split(
                regexp_replace(folded, VERSION_PREFIX_PATTERN, " "),
                SEGMENT_DELIMITER_PATTERN,
            ),
            _extract_words,
        )
    )


def _distinct_bigrams(words: Column) -> Column:
    num_bigrams = greatest(F.size(words) - 1, lit(0))
    bigrams = zip_with(
        F.slice(words, 1, num_bigrams),
        F.slice(words, 2, num_bigrams),
        lambda a, b: concat_ws(" ", a, b),
    )
    return array_distinct(bigrams)


def _build_template_bigrams(
    spark: SparkSession, templates: Sequence[Template], threshold: float
) -> DataFrame:
    """Return each template's bigrams and the bounds (``least``, ``most``) on a matching passage's bigram count."""
    _check_template_size(sum(len(template.text) for template in templates))
    templates_json = json.dumps([template._asdict() for template in templates])
    entries = posexplode(
        from_json(lit(templates_json), "array<struct<license:string,text:string>>")
    )
    size = F.size("bigrams")
    ratio = threshold / (2 - threshold)
    return (
        spark.range(1, numPartitions=1)
        .select(entries.alias("template", "entry"))
        .select(
            "template",
            "entry.license",
            _extract_words(_normalize_text(col("entry.text"))).alias("words"),
        )
        .select("template", "license", _distinct_bigrams(col("words")).alias("bigrams"))
        .withColumn("template_size", size)
        .withColumns(
            {
                "least": ceil(size * ratio - EPSILON),
                "most": floor(size / ratio + EPSILON),
            }
        )
    )


def _prefilter_keywords(templates_df: DataFrame) -> Column:
    """Return keywords such that every match contains at least one.

    For each template, take one more bigram than a match may miss, preferring those with the longest
    words, and keep the longer word of each.
    """

    def longer_word(bigram: Column) -> Column:
        return array_max(
            transform(
                split(bigram, " "),
                lambda word: struct(length(word), word.alias("word")),
            )
        )

    longest_first = sort_array(transform("bigrams", longer_word), asc=False)
    prefix = F.slice(
        longest_first, 1, (col("template_size") - col("least") + 1).cast("int")
    )
    keywords = {
        row.word
        for row in templates_df.select(explode(prefix["word"]).alias("word")).collect()
    }
    return split(lit(" ".join(sorted(keywords))), " ")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return aggregate(F.array(), value, lambda acc, _: acc, body)


def _json_literal(value: list, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _drop_empty_arrays(arrays: Column) -> Column:
    return F.filter(arrays, lambda array: F.size(array) > 0)


def _build_bigram_index(template_rows: Sequence[Row]) -> Column:
    """Build an inverted index from bigram to template ids, hash-bucketed because Spark map lookups are linear."""
    num_bigrams = len({bigram for row in template_rows for bigram in row.bigrams})
    buckets = [{} for _ in range(num_bigrams // BIGRAMS_PER_BUCKET + 1)]
    for row in template_rows:
        for bigram in row.bigrams:
            buckets[zlib.crc32(bigram.encode()) % len(buckets)].setdefault(
                bigram, []
            ).append(row.template)
    return _json_literal(buckets, "array<map<string,array<int>>>")


def _lookup_templates(bigram: Column, index: Column) -> Column:
    bucket = get(index, (crc32(bigram.cast("binary")) % F.size(index)).cast("int"))
    return coalesce(try_element_at(bucket, bigram), F.array())


def _candidate_templates(bigrams: Column, index: Column, bounds: Column) -> Column:
    """Return the ids of templates that share enough bigrams with the whole document for a passage to match."""

    def filter_by_min_overlap(hits: Column) -> Column:
        return F.filter(
            hits, lambda hit, i: get(hits, i + get(bounds, hit)["least"] - 1) == hit
        )

    hits = sort_array(
        flatten(transform(bigrams, lambda bigram: _lookup_templates(bigram, index)))
    )
    return array_distinct(_let(hits, filter_by_min_overlap))


def _bigram_occurrences(segments: Column, index: Column) -> Column:
    """Return one struct for the bigram ending at each word, ordered by segment (``piece``).

    ``holders`` lists the templates that contain the bigram. ``origin`` is the segment where this
    occurrence starts, and ``before`` is where the previous one started (-1 if none). The occurrence
    adds a distinct bigram only to runs whose first segment is in ``(before, origin]``.
    """

    def segment_bigrams(words: Column, segment_idx: Column) -> Column:
        def bigram_ending_at(word: Column, i: Column) -> Column:
            prev_word = coalesce(
                get(words, i - 1),
                try_element_at(get(segments, segment_idx - 1), lit(-1)),
            )
            origin = when(i > 0, segment_idx).otherwise(segment_idx - 1).alias("origin")
            return struct(
                concat_ws(" ", prev_word, word).alias("bigram"),
                segment_idx.alias("piece"),
                origin,
            )

        return transform(words, bigram_ending_at)

    def link_occurrences(sorted_occurrences: Column) -> Column:
        def link_to_previous(curr: Column, i: Column) -> Column:
            prev = get(sorted_occurrences, i - 1)
            prev_origin = (
                when(prev["bigram"] == curr["bigram"], prev["origin"])
                .otherwise(-1)
                .alias("before")
            )
            template_ids = _lookup_templates(curr["bigram"], index).alias("holders")
            return struct(
                curr["piece"].alias("piece"),
                curr["origin"].alias("origin"),
                prev_origin,
                template_ids,
            )

        return transform(sorted_occurrences, link_to_previous)

    return sort_array(
        _let(
            sort_array(flatten(transform(segments, segment_bigrams))), link_occurrences
        )
    )


def _find_matching_runs(
    segments: Column,
    occurrences: Column,
    template_id: Column,
    bounds: Column,
    threshold: float,
) -> Column:
    """Return the runs of segments whose Dice score against one template reaches ``threshold``.

    Each segment starts a new run and extends all open runs. A run is dropped once it exceeds the
    template's upper bound. Open runs of equal size contain the same bigrams, so only the shortest is kept.
    """

    def make_state(
        segment_idx: Column, offset: Column, runs: Column, matches: Column
    ) -> Column:
        return struct(
            segment_idx.alias("piece"),
            offset.alias("offset"),
            runs.alias("runs"),
            matches.alias("found"),
        )

    def make_run(first: Column, size: Column, shared: Column) -> Column:
        return struct(first.alias("first"), size.alias("size"), shared.alias("shared"))

    def extend_runs(runs: Column, added: Column) -> Column:
        def extend_run(run: Column, template_hits: Column) -> Column:
            def count_new(bigrams: Column) -> Column:
                return F.size(
                    F.filter(
                        bigrams,
                        lambda x: (x["before"] < run["first"])
                        & (run["first"] <= x["origin"]),
                    )
                )

            return make_run(
                run["first"],
                run["size"] + count_new(added),
                run["shared"] + count_new(template_hits),
            )

        shared = F.filter(added, lambda x: array_contains(x["holders"], template_id))
        return _let(
            shared,
            lambda template_hits: transform(
                runs, lambda run: extend_run(run, template_hits)
            ),
        )

    def scan_segments(template_bounds: Column) -> Column:
        def prune_runs(runs: Column) -> Column:
            def is_open(run: Column, i: Column) -> Column:
                return (run["size"] <= template_bounds["most"]) & ~run[
                    "size"
                ].eqNullSafe(get(runs, i + 1)["size"])

            return F.filter(runs, is_open)

        def dice(run: Column) -> Column:
            return 2 * run["shared"] / (run["size"] + template_bounds["template_size"])

        def process_segment(acc: Column, words: Column) -> Column:
            segment_idx = acc["piece"]
            offset = acc["offset"]
            matches = acc["found"]

            def make_match(run: Column) -> Column:
                return struct(
                    dice(run),
                    run["shared"],
                    template_bounds["license"],
                    run["first"],
                    segment_idx,
                )

            def update_state(runs: Column) -> Column:
                new_matches = transform(
                    F.filter(runs, lambda run: dice(run) >= threshold), make_match
                ).cast(MATCHES_SCHEMA)
                updated_matches = when(
                    exists(runs, lambda run: dice(run) >= threshold),
                    concat(matches, F.array(new_matches)),
                )
                return make_state(
                    segment_idx + 1,
                    offset + F.size(words),
                    runs,
                    updated_matches.otherwise(matches),
                )

            open_runs = concat(
                acc["runs"], F.array(make_run(segment_idx, lit(0), lit(0)))
            )
            extended_runs = _let(
                F.slice(occurrences, offset, F.size(words)),
                lambda added: extend_runs(open_runs, added),
            )
            return _let(_let(extended_runs, prune_runs), update_state)

        initial_state = make_state(
            lit(0),
            lit(1),
            F.array().cast(RUNS_SCHEMA),
            F.array().cast(f"array<{MATCHES_SCHEMA}>"),
        )
        return flatten(aggregate(segments, initial_state, process_segment)["found"])

    return _let(bounds, scan_segments)


def _best_match_per_passage(matches: Column) -> Column:
    """Keep the match with the highest Dice score for each passage, breaking ties by licence name."""

    def add_sort_key(match: Column) -> Column:
        passage = struct(match["first"], match["last"]).alias("passage")
        return struct(passage, -match["dice"], match["license"], match.alias("match"))

    def first_per_passage(ranked: Column) -> Column:
        return F.filter(
            ranked, lambda x, i: ~x["passage"].eqNullSafe(get(ranked, i - 1)["passage"])
        )

    return _let(sort_array(transform(matches, add_sort_key)), first_per_passage)[
        "match"
    ]


def _resolve_overlapping_matches(matches: Column) -> Column:
    """Drop matches that overlap a better match for a different licence.

    A partial licence text may omit the clauses that distinguish it from similar licences. Matches are
    therefore selected greedily by descending Dice score, and a match is dropped if it overlaps a selected
    match for another licence with a higher score and at least as many shared bigrams.
    """

    def overlaps(other: Column, match: Column) -> Column:
        return (other["first"] <= match["last"]) & (match["first"] <= other["last"])

    def add_if_uncovered(selected: Column, match: Column) -> Column:
        def covers(other: Column) -> Column:
            same_license = other["license"] == match["license"]
            return overlaps(other, match) & (
                same_license | (other["shared"] >= match["shared"])
            )

        return when(exists(selected, covers), selected).otherwise(
            concat(F.array(match), selected)
        )

    def dominates(other: Column, match: Column) -> Column:
        is_better = (other["dice"] > match["dice"]) & (
            other["shared"] >= match["shared"]
        )
        return (
            overlaps(other, match) & is_better & (other["license"] != match["license"])
        )

    def resolve(ranked: Column) -> Column:
        def drop_dominated(selected: Column) -> Column:
            return F.filter(
                ranked,
                lambda match: ~exists(selected, lambda other: dominates(other, match)),
            )

        has_multiple_licenses = F.size(array_distinct(ranked["license"])) > 1
        return when(
            has_multiple_licenses,
            _let(
                aggregate(ranked, F.array().cast(MATCHES_SCHEMA), add_if_uncovered),
                drop_dominated,
            ),
        ).otherwise(ranked)

    return _let(sort_array(matches, asc=False), resolve)
