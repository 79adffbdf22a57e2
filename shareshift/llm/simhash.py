"""Near-duplicate detection using SimHash fingerprints and an anchor-point similarity join.

Anchors are the codewords of a covering code. Each fingerprint is assigned to its nearest anchor
(``home``) and probes all anchors within the covering radius plus the distance threshold. By the
triangle inequality, these include the home anchor of every matching fingerprint, so no pair is
missed, and candidates are never capped. See Afrati et al., "Fuzzy Joins Using MapReduce" (2012).

Fingerprints are deduplicated first, so any number of copies becomes one row. Anchors are partitioned
by bucket (``district``): a fingerprint is shuffled once per bucket, then expanded to its anchors there.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    least,
    struct,
)

from shareshift.llm.covering_code import COVERING_RADIUS, HammingCode
from shareshift.llm.documents import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    Batches,
    select_kept_documents,
    select_keyed_texts,
    map_batches,
)
from shareshift.llm.spans import TextBuffer, iter_blocks
from shareshift.operators.components import find_connected_components
from shareshift.operators.joins import join_skewed
from shareshift.scratch import materialize
from shareshift.session import preferring

SHINGLE_SEED = 42
SHINGLES_PER_CHUNK = 2**17
LINKS_PER_TASK = 2**20

# At a distance threshold of 2, order 5 probes 36 buckets and order 6 probes 156. But order 5 has only 2^11 buckets
# and 2^26 anchors, so beyond this count its tasks grow and its false positives cost more than order 6's replication.
FINGERPRINTS_FOR_ORDER_6 = 2**28

# Avoid a second shuffle when joining on (district, anchor) rows that are already partitioned by district.
COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``text_hash``.

    Fingerprints (see :func:`compute_fingerprints`) are connected if their Hamming distance is at most
    ``max_distance``. ``component_id`` is the smallest document ID in the connected component, and
    that document is marked ``kept``. Null texts and texts without words get fingerprint 0 and are
    matched like any other. Rows with the same ID and text get the same result.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    roots = _find_component_roots(
        find_close_pairs(fingerprints, max_distance)
    ).withColumnRenamed("child", "fingerprint")
    with_roots = join_skewed(fingerprints, roots, ["fingerprint"], ROW_KEY, "left")
    with_roots = materialize(
        with_roots.select(
            *ROW_KEY, "fingerprint", coalesce("parent", "fingerprint").alias("root")
        )
    )
    sort_key = struct(isnull("doc_id").alias("lacks_id"), *ROW_KEY)
    representatives = with_roots.groupBy("root").agg(F.min(sort_key).alias("winner"))
    return join_skewed(with_roots, representatives, ["root"], ROW_KEY).select(
        "doc_id",
        "fingerprint",
        col("winner.doc_id").alias("component_id"),
        (sort_key == col("winner")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per component found by :func:`find_near_duplicates`, preserving all columns."""
    return select_kept_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute each document's SimHash ``fingerprint`` as a signed 64-bit integer.

    Text is ASCII-lowercased and split on ASCII whitespace. A shingle is ``shingle_words`` words
    joined by spaces, or all words of a shorter text; repeated shingles count each time. A bit is
    set if it is set in the XXH64 hash of more than half of the shingles, so a tie gives 0.
    """
    fingerprint_fn = partial(_fingerprint_batches, size=shingle_words)
    return map_batches(
        select_keyed_texts(docs), fingerprint_fn, f"{ROW_KEY_SCHEMA}, fingerprint long"
    )


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, code: HammingCode | None = None
) -> DataFrame:
    """Return each pair of distinct fingerprints within ``max_distance`` once, with ``child`` > ``parent``.

    The result does not depend on ``code``, which defaults to the cheaper code for the input row count.
    """
    code = code or HammingCode(
        5 if fingerprints.count() < FINGERPRINTS_FOR_ORDER_6 else 6
    )
    # A nullable column would get different null filters on the probe and build sides, and so be scanned twice.
    distinct_fingerprints = (
        fingerprints.select("fingerprint").dropna().fillna(0).distinct()
    )
    # An explicit partition count stops Spark from coalescing partitions of these narrow rows before they fan out.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    with_anchors = _with_home_anchor(
        distinct_fingerprints.repartition(
            num_partitions, code.fold(col("fingerprint"))
        ),
        code,
    )
    build_side = with_anchors.select(
        col("home_district").alias("district"),
        code.lower_half(col("home")).alias("anchor"),
        col("fingerprint").alias("resident"),
    ).repartition(num_partitions, "district")
    probe_side = _expand_to_nearby_anchors(
        with_anchors, code, COVERING_RADIUS + max_distance, num_partitions
    )
    candidate_pairs = probe_side.join(
        build_side.hint("shuffle_hash"), ["district", "anchor"]
    )
    unique_pairs = candidate_pairs.filter("NOT at_home OR fingerprint > resident")
    close_pairs = unique_pairs.filter(
        bit_count(col("fingerprint").bitwiseXOR(col("resident"))) <= max_distance
    )
    pair_columns = ("fingerprint", "resident")
    return close_pairs.select(
        greatest(*pair_columns).alias("child"), least(*pair_columns).alias("parent")
    )


def _with_home_anchor(fingerprints: DataFrame, code: HammingCode) -> DataFrame:
    """Add the folded ``word``, its ``syndrome``, its nearest anchor (``home``) and that anchor's bucket (``home_district``)."""
    error_patterns = broadcast(
        fingerprints.sparkSession.createDataFrame(code.steps(COVERING_RADIUS))
    )
    return (
        fingerprints.withColumn("word", code.fold(col("fingerprint")))
        .withColumn("syndrome", code.syndrome(col("word")))
        .join(error_patterns, "syndrome")
        .withColumn("home", expr("word ^ step"))
        .withColumn("home_district", code.district(col("home")))
        .drop("step")
    )


def _expand_to_nearby_anchors(
    with_anchors: DataFrame, code: HammingCode, radius: int, num_partitions: int
) -> DataFrame:
    """Return one row per fingerprint and ``anchor`` within ``radius``, expanding after the shuffle on ``district``."""
    error_patterns = with_anchors.sparkSession.createDataFrame(
        code.steps(radius)
    ).withColumn("hop", code.district(col("step")))
    source_bucket = code.district(col("word"))
    bucket_probes = (
        with_anchors.join(
            broadcast(error_patterns.select("syndrome", "hop").distinct()), "syndrome"
        )
        .withColumn("district", source_bucket.bitwiseXOR(col("hop")))
        # Matching fingerprints probe each other's buckets. One direction is enough, so drop the other before the shuffle.
        .filter("district >= home_district")
        .select("district", "fingerprint")
    )
    return (
        _with_home_anchor(bucket_probes.repartition(num_partitions, "district"), code)
        .withColumn("hop", source_bucket.bitwiseXOR(col("district")))
        .join(broadcast(error_patterns), ["syndrome", "hop"])
        .withColumn("anchor", code.lower_half(expr("word ^ step")))
        .selectExpr(
            "district", "anchor", "fingerprint", "district = home_district AS at_home"
        )
    )


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each connected fingerprint to the smallest fingerprint in its component.

    Each task first contracts a bounded partition of the edges into star graphs, so the distributed
    iterations do not have to process the dense edges within near-duplicate clusters.
    """
    with preferring(edges.sparkSession, COPARTITIONED_JOIN_CONF):
        edges = materialize(edges)
    partitioned_edges = edges.repartitionByRange(
        math.ceil(edges.count() / LINKS_PER_TASK) or 1, "parent", "child"
    )
    return find_connected_components(
        map_batches(partitioned_edges, _contract_to_stars, "child long, parent long")
    )


def _contract_to_stars(batches: Batches) -> Batches:
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    parents = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
        endpoints = parents[endpoints]
    children = np.flatnonzero(parents != np.arange(len(nodes)))
    yield pa.record_batch(
        {"child": nodes[children], "parent": nodes[parents[children]]}
    )


def _fingerprint_batches(batches: Batches, size: int) -> Batches:
    for block in iter_blocks(batches):
        words = TextBuffer.of(pc.ascii_lower(block["text"])).words()
        offsets, rows = words.offsets, words.rows
        is_short = (np.diff(offsets) > 0) & (np.diff(offsets) < size)
        shingle_starts = np.concatenate(
            [words.run_starts(size), offsets[:-1][is_short]]
        )
        bit_counts = np.zeros((block.num_rows, 64))
        for chunk_offset in range(0, len(shingle_starts), SHINGLES_PER_CHUNK):
            chunk = shingle_starts[chunk_offset : chunk_offset + SHINGLES_PER_CHUNK]
            shingles = words.slices(
                chunk, np.minimum(chunk + size, offsets[rows[chunk] + 1])
            )
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)),
                "<u8",
                len(chunk),
            )
            bit_counts += _count_set_bits(hashes, rows[chunk], block.num_rows)
        majority_bits = (
            2 * bit_counts
            > np.bincount(rows[shingle_starts], minlength=block.num_rows)[:, None]
        )
        fingerprints = (
            np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
        )
        yield block.select(ROW_KEY).append_column("fingerprint", pa.array(fingerprints))


def _count_set_bits(hashes: np.ndarray, rows: np.ndarray, row_count: int) -> np.ndarray:
    """Count how many of each row's hashes have each bit set, using one histogram per byte position."""
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bin_offsets = rows * 256
    byte_columns = hashes.view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(bin_offsets + column, minlength=row_count * 256).reshape(-1, 256)
        for column in byte_columns
    )
    return np.hstack([histogram @ byte_to_bits for histogram in histograms])
