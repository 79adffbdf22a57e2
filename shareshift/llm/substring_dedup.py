"""Substring deduplication using relative Lempel-Ziv parsing against the corpus itself.

Factorizing every document against every block of a corpus-sized reference would be quadratic, so
the reference is partitioned by content. A window's *seed* is its minimizer: the smallest hash among
its shorter word n-grams. Consecutive windows that share a seed form a *passage*. Identical windows
have identical seeds, and a reference block holds all passages for a set of seeds, so it is the only
block where those passages can have a long match. Parsing against it is equivalent to parsing
against all blocks.

Only hashes are shuffled until a seed is known to be shared, and then one text per distinct passage.
A hot seed with too many distinct passages for one block, as at the edges of boilerplate, falls back
to splitting its passages into individual windows and counting those.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, count, struct

from shareshift.llm.documents import ROW_KEY, Batches, select_keyed_texts, map_batches
from shareshift.llm.reference_block import ReferenceBlock, merge_ranges
from shareshift.llm.spans import (
    HASH_MULTIPLIER,
    TextBuffer,
    to_list_array,
    iter_blocks,
    rolling_hashes,
    hash_strings,
    segment_sums,
)
from shareshift.operators.joins import join_lookup, join_null_safe, join_skewed
from shareshift.scratch import materialize, release, replace_materialized

PASSAGE_KEY = ("seed", "digest")
REFERENCE_BLOCK_BYTES = 2**19


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 35,
    seed_words: int = 12,
    passages_per_seed: int = 512,
) -> DataFrame:
    """Remove repeated passages and return one row per document.

    The output columns are ``doc_id``, ``text``, ``n_words``, ``n_removed`` and ``spans``.

    Words are split on ASCII whitespace. A word is removed if it is in a window of ``window_words``
    words that also occurs anywhere else in the input, so no occurrence is kept. ``spans`` holds the
    removed word index ranges (end exclusive), and ``text`` is the remaining words joined by spaces.

    A null or empty text has no words, and nothing is removed from a text shorter than a window.
    Duplicate rows count as repeats of each other. Passages are compared by a 128-bit hash.
    ``seed_words`` and ``passages_per_seed`` only tune performance and do not affect the result.
    """
    if min(window_words, seed_words) < 1:
        raise ValueError("windows and seeds must have at least one word")
    texts = select_keyed_texts(docs)
    occurrences = materialize(
        _cut(texts, ROW_KEY, window_words, min(seed_words, window_words))
    )
    shared_seeds = (
        occurrences.groupBy("seed").count().filter("count > 1").select("seed")
    )
    occurrences = replace_materialized(
        occurrences,
        join_skewed(
            occurrences, shared_seeds, ["seed"], ["doc_id", "start"], "left_semi"
        ),
    )

    passages = materialize(_distinct_passages(texts, occurrences))
    repeats = _find_repeated_spans(passages, window_words, passages_per_seed)
    doc_repeats = join_skewed(occurrences, repeats, PASSAGE_KEY, ["doc_id", "start"])
    span = struct(
        (col("start") + col("first")).alias("start"),
        (col("start") + col("stop")).alias("end"),
    )
    spans = materialize(
        doc_repeats.groupBy(*ROW_KEY).agg(collect_set(span).alias("spans"))
    )
    release(occurrences, passages)

    schema = "doc_id long, text string, n_words long, n_removed long, spans array<struct<start:long,end:long>>"
    return map_batches(
        join_null_safe(texts, spans, ROW_KEY, "left"), _remove_spans, schema
    )


def _cut(
    df: DataFrame, passthrough_cols: Sequence[str], window_words: int, seed_words: int
) -> DataFrame:
    """Split each ``text`` into one row per passage, with its word range, ``seed`` and content ``digest``."""
    batch_fn = partial(
        _split_into_passages, window_words=window_words, seed_words=seed_words
    )
    schema = f"{df.select(*passthrough_cols).schema.toDDL()}, start int, end int, seed long, digest long"
    return map_batches(df.select(*passthrough_cols, "text"), batch_fn, schema)


def _distinct_passages(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return each distinct passage with its occurrence count (``copies``) and the ``text`` of one occurrence."""
    distinct = occurrences.groupBy(*PASSAGE_KEY).agg(
        count("*").alias("copies"),
        F.min(struct(*ROW_KEY, "start", "end")).alias("source"),
    )
    source_spans = (
        distinct.select(*PASSAGE_KEY, "copies", "source.*")
        .groupBy(*ROW_KEY)
        .agg(
            collect_list(struct("start", "end", *PASSAGE_KEY, "copies")).alias("spans")
        )
    )
    return map_batches(
        join_null_safe(texts, source_spans, ROW_KEY),
        _extract_passage_texts,
        "seed long, digest long, copies long, text string",
    )


def _find_repeated_spans(
    passages: DataFrame, window_words: int, passages_per_seed: int
) -> DataFrame:
    """Return the repeated spans of each passage as word ranges from ``first`` to ``stop`` (exclusive)."""
    hot_seeds = (
        passages.groupBy("seed").count().filter(col("count") > passages_per_seed)
    )
    passages = join_lookup(passages, hot_seeds, ["seed"], ["digest"], "left")
    is_hot = col("count").isNotNull()

    sorted_passages = (
        passages.filter(~is_hot)
        .drop("count")
        .repartition("seed")
        .sortWithinPartitions(*PASSAGE_KEY)
    )
    batch_fn = partial(_find_repeats_in_batches, window_words=window_words)
    repeats = map_batches(
        sorted_passages, batch_fn, "seed long, digest long, first int, stop int"
    )
    if passages.filter(is_hot).isEmpty():
        return repeats
    return repeats.unionByName(
        _find_repeated_windows(passages.filter(is_hot), window_words)
    )


def _find_repeated_windows(passages: DataFrame, window_words: int) -> DataFrame:
    """Like :func:`_find_repeated_spans`, but each window is its own seed, so distinct windows never share one."""
    nested = passages.select(struct(*PASSAGE_KEY).alias("passage"), "copies", "text")
    windows = materialize(
        _cut(nested, ["passage", "copies"], window_words, window_words)
    )
    repeated_keys = (
        windows.groupBy(*PASSAGE_KEY)
        .agg(F.sum("copies").alias("total"))
        .filter("total > 1")
    )
    repeated_windows = join_skewed(
        windows, repeated_keys, PASSAGE_KEY, ["passage"], "left_semi"
    )
    return repeated_windows.select(
        "passage.*", col("start").alias("first"), col("end").alias("stop")
    ).distinct()


def _split_into_passages(
    batches: Batches, window_words: int, seed_words: int
) -> Batches:
    for block in iter_blocks(batches):
        words = TextBuffer.of(block["text"]).words()
        vocabulary, codes = words.distinct()
        seeds = (
            rolling_hashes(hash_strings(vocabulary)[codes], seed_words)
            * HASH_MULTIPLIER
        )
        window_starts = words.run_starts(window_words)
        minimizer_indices = _sliding_argmin(seeds, window_words - seed_words + 1)[
            window_starts
        ]

        first_windows = np.flatnonzero(np.diff(minimizer_indices, prepend=-1))
        starts = window_starts[first_windows]
        ends = (
            starts
            + np.diff(first_windows, append=len(window_starts))
            + window_words
            - 1
        )
        digests = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.slices(starts, ends)),
            np.uint64,
            len(starts),
        )
        rows = words.rows[starts]
        passthrough = block.drop_columns("text").take(rows)
        row_offsets = words.offsets[rows]
        yield pa.record_batch(
            {
                **dict(zip(passthrough.column_names, passthrough.columns)),
                "start": (starts - row_offsets).astype(np.int32),
                "end": (ends - row_offsets).astype(np.int32),
                "seed": seeds[minimizer_indices[first_windows]].view(np.int64),
                "digest": digests.view(np.int64),
            }
        )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each window of ``width`` hashes, comparing the upper 32 bits; ties go to the first."""
    index_mask = np.uint64(2**32 - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, width - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & index_mask).view(np.int64)


def _to_block_word_ranges(
    spans: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-text spans to start and end word indices relative to the block."""
    row_offsets = np.repeat(offsets[:-1], spans.value_lengths().fill_null(0).to_numpy())
    return tuple(
        row_offsets + spans.flatten().field(name).to_numpy()
        for name in ("start", "end")
    )


def _extract_passage_texts(batches: Batches) -> Batches:
    for block in iter_blocks(batches):
        words = TextBuffer.of(block["text"]).words()
        texts = pa.array(
            words.slices(*_to_block_word_ranges(block["spans"], words.offsets)),
            pa.binary(),
        ).view(pa.string())
        passages = pa.RecordBatch.from_struct_array(block["spans"].flatten())
        yield passages.select([*PASSAGE_KEY, "copies"]).append_column("text", texts)


def _group_into_reference_blocks(batches: Batches) -> Batches:
    """Deduplicate and rebatch passages sorted by seed so that no seed is split across blocks."""
    carryover = []
    for block in iter_blocks(batches, REFERENCE_BLOCK_BYTES):
        block = pa.concat_batches([*carryover, block])
        seeds, digests = (block[name].to_numpy() for name in PASSAGE_KEY)
        block = block.filter(
            np.append(True, (np.diff(seeds) != 0) | (np.diff(digests) != 0))
        )
        if last_seed_start := np.searchsorted(block["seed"].to_numpy(), seeds[-1]):
            yield block.slice(0, last_seed_start)
        carryover = [block.slice(last_seed_start)]
    yield from carryover


def _find_repeats_in_batches(batches: Batches, window_words: int) -> Batches:
    for block in _group_into_reference_blocks(batches):
        words = TextBuffer.of(block["text"]).words()
        reference = ReferenceBlock(
            words.distinct()[1], words.offsets, block["copies"].to_numpy()
        )
        rows, starts, stops = reference.repeats(window_words)
        repeats = (
            block.select(PASSAGE_KEY)
            .take(rows)
            .append_column("first", pa.array(starts, pa.int32()))
        )
        yield repeats.append_column("stop", pa.array(stops, pa.int32()))


def _remove_spans(batches: Batches) -> Batches:
    for block in iter_blocks(batches):
        words = TextBuffer.of(block["text"]).words()
        offsets = words.offsets
        # Pad each text by one position so that spans of adjacent texts are never merged.
        padded_offsets = offsets + np.arange(len(offsets))
        starts, ends = merge_ranges(
            *_to_block_word_ranges(block["spans"], padded_offsets)
        )
        span_offsets = np.searchsorted(starts, padded_offsets)
        rows = np.repeat(np.arange(block.num_rows), np.diff(span_offsets))

        kept_starts = np.sort([*offsets[:-1], *(ends - rows)])
        kept_ends = np.sort([*offsets[1:], *(starts - rows)])
        kept_starts, kept_ends = (
            kept_starts[non_empty := kept_starts < kept_ends],
            kept_ends[non_empty],
        )
        kept_segments = pa.array(
            words.slices(kept_starts, kept_ends), pa.binary()
        ).view(pa.string())
        removed_spans = pa.StructArray.from_arrays(
            [starts - padded_offsets[rows], ends - padded_offsets[rows]],
            ["start", "end"],
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "text": pc.binary_join(
                    to_list_array(np.searchsorted(kept_starts, offsets), kept_segments),
                    " ",
                ),
                "n_words": np.diff(offsets),
                "n_removed": segment_sums(ends - starts, span_offsets),
                "spans": to_list_array(span_offsets, removed_spans),
            }
        )
