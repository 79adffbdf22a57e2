"""SentencePiece encoding and decoding of whole documents.

Each task deduplicates the pre-tokenized words of its documents, segments each distinct word once
with the shared-prefix Viterbi search in :mod:`shareshift.llm.piece_lattice`, and concatenates the
results into per-document token ids. There is no shuffle, so frequent words or sources cannot cause skew.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shareshift.llm.documents import Batches, select_keyed_texts, map_batches
from shareshift.llm.piece_model import SentencePieceModel
from shareshift.llm.pre_tokens import TokenizerFile
from shareshift.llm.spans import to_list_array, iter_blocks

BLOCK_BYTES = 2 * 2**20


def encode_pieces(
    docs: DataFrame, model: TokenizerFile, memo_bytes: int = 32 * 2**20
) -> DataFrame:
    """Tokenize each document and return its ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``.

    The ids match the SentencePiece library's output, without BOS or EOS tokens. Ties between unigram
    paths are broken in favour of the longer last piece. ``round_trip`` is true if decoding the ids
    reproduces the text, which fails with lossy normalisation or unknown characters. Null or empty
    texts produce no ids, and duplicate rows are preserved. Each task caches up to ``memo_bytes`` of
    segmented words; the cache size does not affect the result.
    """
    encode_fn = partial(_encode_batches, content=model.content, memo_bytes=memo_bytes)
    schema = "doc_id long, ids array<int>, n_tokens long, round_trip boolean"
    return map_batches(select_keyed_texts(docs).drop("text_hash"), encode_fn, schema)


def decode_pieces(encoded: DataFrame, model: TokenizerFile) -> DataFrame:
    """Decode each row of ``doc_id`` and ``ids`` into a row of ``doc_id`` and ``text``.

    Null or empty ``ids`` decode to an empty string. Control ids are skipped, null or out-of-vocabulary
    ids decode as the unknown piece, and byte pieces that are not valid UTF-8 become U+FFFD.
    """
    input_df = encoded.select(col("doc_id").cast("long"), col("ids").cast("array<int>"))
    return map_batches(
        input_df,
        partial(_decode_batches, content=model.content),
        "doc_id long, text string",
    )


def _encode_batches(batches: Batches, content: bytes, memo_bytes: int) -> Batches:
    model = SentencePieceModel(content)
    cached_words, cached_ids = empty_cache = pa.array([], pa.string()), pa.array(
        [], pa.list_(pa.int32())
    )
    for block in iter_blocks(batches, BLOCK_BYTES):
        if cached_words.nbytes + cached_ids.nbytes > memo_bytes:
            cached_words, cached_ids = empty_cache
        words = model.marked_words(block["text"])
        distinct, codes = words.distinct()
        cache_indices = (
            pc.index_in(distinct, cached_words).fill_null(-1).to_numpy().copy()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(cached_words) + np.arange(len(cache_misses))
        cached_words = pa.concat_arrays([cached_words, distinct.take(cache_misses)])
        cached_ids = pa.concat_arrays(
            [cached_ids, model.segment(distinct.take(cache_misses))]
        )

        ids_per_word = cached_ids.take(cache_indices[codes])
        ids = to_list_array(
            ids_per_word.offsets.to_numpy()[words.offsets], ids_per_word.values
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "ids": ids,
                "n_tokens": ids.value_lengths().cast(pa.int64()),
                "round_trip": pc.equal(model.decode(ids), block["text"]),
            }
        )


def _decode_batches(batches: Batches, content: bytes) -> Batches:
    model = SentencePieceModel(content)
    for batch in batches:
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text": model.decode(batch["ids"])}
        )
