"""Exact deduplication by comparing the full bytes of each text.

Texts are partitioned by length and content hash. Each reduce task inserts the whole byte string
into a Patricia trie, whose terminal node stores the best priority and the duplicate count, so
hash collisions never merge distinct texts.

Map tasks use the same kind of trie to pre-aggregate duplicates before the shuffle. Both tries
spill subtrees when full: the map side to the shuffle, and the reduce side to the output. Spilling
on the reduce side is safe because Spark sorts its input by length and hash, on disk if necessary,
so no duplicate of a spilled text can arrive later.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, lower, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from shareshift.llm.documents import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    Batches,
    select_kept_documents,
    select_keyed_texts,
    map_batches,
)
from shareshift.llm.patricia import BYTES_PER_KEY, PatriciaTrie
from shareshift.operators.joins import join_skewed
from shareshift.scratch import materialize

ASCII_WHITE_SPACE = b" \t\n\v\f\r"
BATCH_BYTES = 4 * 2**20

_GROUP_FIELDS = [
    ("n_chars", pa.int32()),
    ("doc_id", pa.int64()),
    ("text_hash", pa.int64()),
    ("copies", pa.int64()),
]
_KEYED_GROUP_SCHEMA = pa.schema([("key", pa.binary()), *_GROUP_FIELDS])


class DedupPriority(NamedTuple):
    """Sort key for choosing the row to keep. The minimum is kept: most code points, then smallest id, nulls last."""

    shortness: int
    lacks_id: bool
    doc_id: int | None
    text_hash: int


def find_exact_duplicates(
    docs: DataFrame, ignored: bytes = ASCII_WHITE_SPACE, trie_bytes: int = 32 * 2**20
) -> DataFrame:
    """Group exact duplicates and mark the row to keep in each group.

    Returns one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` and ``text_hash``.

    Texts are duplicates if they are identical after removing the ASCII characters in ``ignored``, and
    ``text_sha256`` is the digest of that normalized text. Null, empty and blank texts therefore form
    one group. The row with the most code points is kept, with ties broken by the smallest id. Rows
    with the same id and text each count toward ``group_size`` and get the same ``kept`` value.
    ``trie_bytes`` limits the size of each task's trie and does not affect the result.
    """
    texts = select_keyed_texts(docs)
    rows = texts.select(
        col("text").cast("binary").alias("key"),
        length("text").alias("n_chars"),
        *ROW_KEY,
        lit(1).alias("copies"),
    )
    schema = from_arrow_schema(_KEYED_GROUP_SCHEMA).toDDL()
    partial_groups = map_batches(
        rows, partial(_partial_aggregate, ignored=ignored, limit=trie_bytes), schema
    )
    partitioned = partial_groups.withColumn(
        "route", xxhash64(length("key"), "key")
    ).repartition("route")
    groups = map_batches(
        partitioned.sortWithinPartitions("route"),
        partial(_final_aggregate, limit=trie_bytes),
        schema,
    )
    group_results = groups.select(
        col("key").alias("digest"),
        col("doc_id").alias("keep_id"),
        col("text_hash").alias("keep_hash"),
        col("copies").alias("group_size"),
    )

    # Sending every id to its group's reducer would cause skew on large groups, so join the results back by digest.
    doc_digests = materialize(
        map_batches(
            texts,
            partial(_compute_digests, ignored=ignored),
            f"{ROW_KEY_SCHEMA}, digest binary",
        )
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")) & (
        col("text_hash") == col("keep_hash")
    )
    sha256 = lower(F.hex("digest")).alias("text_sha256")
    return join_skewed(
        doc_digests, materialize(group_results), ["digest"], ROW_KEY
    ).select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), sha256, "text_hash"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per group found by :func:`find_exact_duplicates`, preserving all columns."""
    return select_kept_documents(docs, find_exact_duplicates(docs))


def _partial_aggregate(batches: Batches, ignored: bytes, limit: int) -> Batches:
    trie = PatriciaTrie()
    for batch in batches:
        for text, priority, count in _batch_to_entries(batch):
            trie.insert(text.translate(None, ignored), priority, count)
            if trie.bytes_held > limit:
                yield from _entries_to_batches(trie.spill(limit // 2))
    yield from _entries_to_batches(trie.spill())


def _final_aggregate(batches: Batches, limit: int) -> Batches:
    def spill_to(max_bytes: int) -> Batches:
        return _entries_to_batches(
            (hashlib.sha256(key).digest(), priority, count)
            for key, priority, count in trie.spill(max_bytes)
        )

    trie, previous_hash = PatriciaTrie(), None
    for batch in batches:
        for partition_hash, entry in zip(
            batch["route"].to_pylist(), _batch_to_entries(batch)
        ):
            if trie.bytes_held > limit and partition_hash != previous_hash:
                yield from spill_to(limit // 2)
            trie.insert(*entry)
            previous_hash = partition_hash
    yield from spill_to(0)


def _compute_digests(batches: Batches, ignored: bytes) -> Batches:
    for batch in batches:
        texts = batch["text"].cast(pa.binary()).to_pylist()
        digests = [
            hashlib.sha256(text.translate(None, ignored)).digest() for text in texts
        ]
        yield batch.select(ROW_KEY).append_column(
            "digest", pa.array(digests, pa.binary())
        )


def _batch_to_entries(
    batch: pa.RecordBatch,
) -> Iterator[tuple[bytes, DedupPriority, int]]:
    for key, n_chars, doc_id, text_hash, count in zip(
        *(batch[name].to_pylist() for name in _KEYED_GROUP_SCHEMA.names)
    ):
        yield key, DedupPriority(-n_chars, doc_id is None, doc_id, text_hash), count


def _entries_to_batches(entries: Iterable[tuple[bytes, DedupPriority, int]]) -> Batches:
    rows, buffered_bytes = [], 0
    for key, priority, count in entries:
        rows.append(
            (key, -priority.shortness, priority.doc_id, priority.text_hash, count)
        )
        if (buffered_bytes := buffered_bytes + len(key) + BYTES_PER_KEY) > BATCH_BYTES:
            yield pa.record_batch(list(zip(*rows)), _KEYED_GROUP_SCHEMA)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), _KEYED_GROUP_SCHEMA)
