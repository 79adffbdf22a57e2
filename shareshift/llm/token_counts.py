"""Per-document token counts, computed without materializing a document's token ids.

The tokenizer runs once per distinct pre-token in the corpus. Each document is reduced to its
pre-token frequencies, which are joined to the resulting piece counts and summed.

Word frequencies are heavily skewed, so the join is split in two. The most frequent pre-tokens,
up to a size limit in bytes, are sent to every task for a map-side join. The remaining pre-tokens
include no hot keys and use a shuffle join.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from shareshift.llm.documents import (
    Batches,
    select_keyed_texts,
    map_batches,
    sanitize_text,
)
from shareshift.llm.pre_tokens import TokenizerFile
from shareshift.llm.spans import to_list_array, iter_blocks, segment_sums
from shareshift.scratch import materialize

BLOCK_BYTES = 4 * 2**20
BYTES_PER_ENTRY = 8


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, common_bytes: int = 4 * 2**20
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    Counts match the tokenizer's own library, without BOS/EOS tokens, truncation or padding.
    Special tokens inside a text follow the library's default handling. A null or empty text has
    no tokens, and duplicate rows are counted separately. ``common_bytes`` limits the size of the
    lookup table sent to every task and does not affect the result.
    """
    vocabulary = materialize(piece_counts(docs, tokenizer))
    batch_fn = partial(
        _join_common_pre_tokens,
        tokenizer=tokenizer,
        common=_most_frequent_pre_tokens(vocabulary, common_bytes),
    )
    schema = "doc_id long, n_bytes long, n_tokens long, rare array<struct<pre_token:string,frequency:long>>"
    partial_counts = map_batches(
        select_keyed_texts(docs).drop("text_hash"), batch_fn, schema
    )
    # Materialize so that the generated row ids stay stable across task retries.
    partial_counts = materialize(
        partial_counts.withColumn("row", monotonically_increasing_id())
    )

    rare_pre_tokens = partial_counts.select("row", inline("rare")).join(
        vocabulary.drop("frequency"), "pre_token"
    )
    rare_counts = rare_pre_tokens.groupBy("row").agg(
        F.sum(col("frequency") * col("n_pieces")).alias("rest")
    )
    total = col("n_tokens") + coalesce("rest", lit(0))
    return partial_counts.join(rare_counts, "row", "left").select(
        "doc_id", "n_bytes", total.alias("n_tokens")
    )


def piece_counts(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return each distinct ``pre_token`` in the corpus with its ``frequency`` and ``n_pieces``."""
    batch_fn = partial(_tally, tokenizer=tokenizer)
    block_frequencies = map_batches(
        docs.select(sanitize_text()), batch_fn, "pre_token string, frequency long"
    )
    frequencies = block_frequencies.groupBy("pre_token").agg(
        F.sum("frequency").alias("frequency")
    )
    batch_fn = partial(_add_piece_counts, tokenizer=tokenizer)
    return map_batches(
        frequencies, batch_fn, "pre_token string, frequency long, n_pieces int"
    )


def _most_frequent_pre_tokens(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect the most frequent pre-tokens, using the lowest power-of-two cutoff that fits in ``limit`` bytes."""
    frequency_bucket = floor(log2("frequency"))
    bucket_sizes = (
        vocabulary.groupBy(frequency_bucket)
        .agg(F.sum(octet_length("pre_token") + BYTES_PER_ENTRY))
        .collect()
    )
    top_buckets = [
        cutoff
        for cutoff, _ in bucket_sizes
        if sum(size for bucket, size in bucket_sizes if bucket >= cutoff) <= limit
    ]
    return (
        vocabulary.filter(frequency_bucket.isin(top_buckets))
        .select("pre_token", "n_pieces")
        .toArrow()
        .combine_chunks()
    )


def _tally(batches: Batches, tokenizer: TokenizerFile) -> Batches:
    pre_tokenizer = tokenizer.pre_tokenizer()
    for block in iter_blocks(batches, BLOCK_BYTES):
        distinct, codes, _ = pre_tokenizer.split(block["text"])
        yield pa.record_batch({"pre_token": distinct, "frequency": np.bincount(codes)})


def _add_piece_counts(batches: Batches, tokenizer: TokenizerFile) -> Batches:
    pre_tokenizer = tokenizer.pre_tokenizer()
    for batch in batches:
        yield batch.append_column(
            "n_pieces",
            pa.array(pre_tokenizer.piece_counts(batch["pre_token"]), pa.int32()),
        )


def _join_common_pre_tokens(
    batches: Batches, tokenizer: TokenizerFile, common: pa.Table
) -> Batches:
    """Yield each document's token count from common pre-tokens and the frequencies of its rare ones."""
    pre_tokenizer = tokenizer.pre_tokenizer()
    for block in iter_blocks(batches, BLOCK_BYTES):
        distinct, codes, offsets = pre_tokenizer.split(block["text"])
        row_bounds = np.arange(block.num_rows + 1) << 32
        packed_keys, frequencies = np.unique(
            np.repeat(row_bounds[:-1], np.diff(offsets)) | codes, return_counts=True
        )
        codes = packed_keys.astype(np.int32)
        offsets = np.searchsorted(packed_keys, row_bounds)

        n_pieces = (
            common["n_pieces"]
            .take(pc.index_in(distinct, common["pre_token"]))
            .fill_null(-1)
            .to_numpy()[codes]
        )
        rare_indices = np.flatnonzero(n_pieces < 0)
        rare_entries = pa.StructArray.from_arrays(
            [distinct.take(codes[rare_indices]), frequencies[rare_indices]],
            ["pre_token", "frequency"],
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": pc.binary_length(block["text"]).cast(pa.int64()),
                "n_tokens": segment_sums(
                    np.maximum(n_pieces, 0) * frequencies, offsets
                ),
                "rare": to_list_array(
                    np.searchsorted(rare_indices, offsets), rare_entries
                ),
            }
        )
