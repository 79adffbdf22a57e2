from __future__ import annotations

import random
import struct
from functools import cache
from itertools import product

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from shareshift.llm import queries
from shareshift.llm.piece_encoding import decode_pieces, encode_pieces
from shareshift.llm.piece_lattice import Lattice
from shareshift.llm.piece_model import SentencePieceModel
from shareshift.llm.pre_tokens import TokenizerFile
from tests.comparing import get_query_plan, collect_sorted_rows
from tests.llm.corpus import (
    make_df,
    make_edge_case_docs,
    sort_rows,
    read_table_rows,
    generate_edge_case_texts,
)

# Protobuf fields that override the model type when appended to a serialized model.
AS_UNIGRAM = b"\x12\x02\x18\x01"
AS_WORD_MODEL = b"\x12\x02\x18\x03"


@pytest.fixture(scope="module")
def model() -> TokenizerFile:
    return TokenizerFile.read(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model.content)


def test_sample_corpus_ids_match_sentencepiece(spark, small_data, library):
    texts = dict(read_table_rows(small_data, "documents", "doc_id", "text"))
    encoded_df = queries.piece_ids(spark, small_data)
    expected = [
        (doc_id, ids := library.encode(text), len(ids), True)
        for doc_id, text in texts.items()
    ]
    assert sort_rows(encoded_df.collect()) == sort_rows(expected)


def test_encoding_and_decoding_do_not_shuffle(spark, small_data, model):
    encoded_df = encode_pieces(
        spark.read.parquet(f"{small_data}/documents.parquet"), model
    )
    assert "Exchange" not in get_query_plan(encoded_df) + get_query_plan(
        decode_pieces(encoded_df, model)
    )


@pytest.mark.parametrize("memo_bytes", [0, 2**20])
def test_edge_case_ids_match_sentencepiece_with_and_without_cache(
    spark, set_conf, model, library, memo_bytes
):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "300"})
    whitespace_texts = [
        " " * count + suffix for count in range(40) for suffix in ("", "the", "\n")
    ]
    docs = [
        *enumerate([*generate_edge_case_texts(3000), *whitespace_texts]),
        *make_edge_case_docs(),
    ]
    expected = [
        (
            doc_id,
            ids := library.encode(text or ""),
            len(ids),
            library.decode(ids) == (text or ""),
        )
        for doc_id, text in docs
    ]
    assert sort_rows(
        encode_pieces(make_df(spark, docs), model, memo_bytes).collect()
    ) == sort_rows(expected)


def test_encode_decode_round_trip(spark, model):
    decoded_df = decode_pieces(
        encode_pieces(make_df(spark, make_edge_case_docs()), model), model
    )
    assert collect_sorted_rows(decoded_df) == sort_rows(
        (doc_id, text or "") for doc_id, text in make_edge_case_docs()
    )


def test_decoding_random_ids_matches_sentencepiece(model, library):
    rng = random.Random(1)
    id_lists = [
        [rng.randrange(rng.choice([300, 32_000])) for _ in range(rng.randrange(8))]
        for _ in range(5000)
    ]
    assert SentencePieceModel(model.content).decode(pa.array(id_lists)).to_pylist() == [
        library.decode(ids) or "" for ids in id_lists
    ]


def test_decoding_handles_null_and_out_of_range_ids(spark, model, library):
    ids_df = spark.createDataFrame(
        [(1, None), (2, []), (3, [None]), (4, [-1, 10**6])],
        "doc_id long, ids array<int>",
    )
    expected = [(1, ""), (2, ""), (3, library.decode([0])), (4, library.decode([0, 0]))]
    assert collect_sorted_rows(decode_pieces(ids_df.coalesce(1), model)) == expected


def test_unigram_model_finds_highest_scoring_path(spark, small_data, model):
    unigram_model = TokenizerFile(".model", model.content + AS_UNIGRAM)
    library = SentencePieceProcessor(model_proto=unigram_model.content)
    scores = {
        library.id_to_piece(piece_id): library.get_score(piece_id)
        for piece_id in range(len(library))
    }

    @cache
    def compute_best_score(text: str) -> float:
        prefix_ends = [end for end in range(1, len(text) + 1) if text[:end] in scores]
        return (
            max(
                scores[text[:end]] + compute_best_score(text[end:])
                for end in prefix_ends
            )
            if text
            else 0.0
        )

    words = sorted(
        {
            word
            for (text,) in read_table_rows(small_data, "documents", "text")[:20]
            for word in text.split()
        }
    )
    for word, row in zip(
        words,
        encode_pieces(make_df(spark, list(enumerate(words))), unigram_model)
        .sort("doc_id")
        .collect(),
    ):
        # SentencePiece sums scores in single precision, so it can pick a slightly lower-scoring path.
        assert (
            sum(library.get_score(row.ids))
            == compute_best_score(f"▁{word}")
            >= sum(library.get_score(library.encode(word)))
        )
        assert row.round_trip


def encode_user_defined_pieces(*pieces: str) -> bytes:
    """Return protobuf fields that add user-defined pieces to a serialized model."""
    entries = (
        b"\x0a%c%b\x18\x04" % (len(piece.encode()), piece.encode()) for piece in pieces
    )
    return b"".join(b"\x0a%c%b" % (len(entry), entry) for entry in entries)


def test_user_defined_pieces_are_not_split_and_match_sentencepiece(spark, model):
    user_pieces = [
        "<|endoftext|>",
        "<|end",
        "\n\n",
        "\n",
        "▁the▁",
        "s▁t",
        "中😀",
        "b'l",
    ]
    extended_model = TokenizerFile(
        ".model", model.content + encode_user_defined_pieces(*user_pieces)
    )
    library = SentencePieceProcessor(model_proto=extended_model.content)
    docs = list(
        enumerate(
            [
                *generate_edge_case_texts(3000),
                "<|end",
                "oftext|>",
                "is the the end\n\n\n",
            ]
        )
    )
    expected = [
        (doc_id, ids := library.encode(text), len(ids), library.decode(ids) == text)
        for doc_id, text in docs
    ]
    assert {piece_id for row in expected for piece_id in row[1]} >= set(
        library.piece_to_id(user_pieces)
    )
    assert sort_rows(
        encode_pieces(make_df(spark, docs), extended_model).collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize("seed", range(3))
def test_unigram_scoring_of_user_defined_pieces_matches_sentencepiece(seed):
    # Synthetic vocabulary: the unknown piece plus pieces with random scores.
    rng = random.Random(seed)
    user_pieces = ["<m>", "<m", "abca", "cabc", "é中", "c", "\n\n"]
    pieces = ["▁", "a", "b", "é", *map("".join, product("▁abc", "abc"))]
    entries = [b"\x0a\x05<unk>\x18\x02"]
    for piece in map(str.encode, pieces):
        entries.append(
            b"\x0a%c%b\x15%b"
            % (len(piece), piece, struct.pack("<f", -rng.uniform(0.05, 2)))
        )
    model_proto = (
        b"".join(b"\x0a%c%b" % (len(entry), entry) for entry in entries)
        + encode_user_defined_pieces(*user_pieces)
        + AS_UNIGRAM
    )
    library = SentencePieceProcessor(model_proto=model_proto)
    piece_model = SentencePieceModel(model_proto)
    texts = [
        "".join(rng.choices([*"abcé?", *user_pieces], k=rng.randrange(1, 7)))
        for _ in range(3000)
    ]
    actual_ids = piece_model.segment(
        pa.array([library.normalize(text) for text in texts])
    )
    # Ignore order: paths with the same pieces in a different order tie, and rounding breaks the tie.
    assert list(map(sorted, actual_ids.to_pylist())) == list(
        map(sorted, library.encode(texts))
    )
    assert piece_model.decode(actual_ids).to_pylist() == library.decode(
        library.encode(texts)
    )
    assert set(actual_ids.flatten().to_pylist()) >= set(
        library.piece_to_id(user_pieces)
    )


def test_shared_prefix_is_scored_once():
    lattice = Lattice({"a": -1.0, "b": -1.0, "ab": -1.5, "bc": -0.2}, merges=False)
    scored_chars = []
    original_next_column = lattice._next_column
    lattice._next_column = lambda path, character: scored_chars.append(
        character
    ) or original_next_column(path, character)
    assert list(lattice.segment(["ab", "abc", "abd"])) == [
        ["ab"],
        ["a", "bc"],
        ["ab", "d"],
    ]
    assert scored_chars == list("abcd")


def test_rejects_unsupported_models(model):
    with pytest.raises(ValueError, match="only unigram and BPE"):
        SentencePieceModel(model.content + AS_WORD_MODEL)
    with pytest.raises(ValueError, match="reach across words"):
        SentencePieceModel(
            model.content + encode_user_defined_pieces("of▁the") + AS_UNIGRAM
        )
