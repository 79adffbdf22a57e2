from __future__ import annotations

import pytest

import corpus_pipeline
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import make_df, make_edge_case_docs, sort_rows, read_table_rows

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
*FILTERS, ENCODING = corpus_pipeline.STAGES


def test_each_filter_stage_drops_only_its_target_rows(spark, small_data, tmp_path):
    benchmark_texts = [
        text for text, in read_table_rows(small_data, "benchmark", "text")
    ]
    sample_rows = read_table_rows(small_data, "documents", "text", "lang")
    # Build synthetic clean documents by reversing the words of non-overlapping slices of the sample.
    words = [
        word
        for text, lang in dict.fromkeys(sample_rows)
        if lang == "en"
        for word in text.split()
    ][::-1]
    clean_texts = [
        " ".join(words[start : start + 300]) for start in range(0, 3000, 300)
    ]
    bad_texts_by_stage = {
        "language_id": [None, "12345 !!!", "κανείς δεν το έμαθε"],
        "exact_dedup": [clean_texts[0], clean_texts[1].replace(" ", "")],
        "simhash_near_dedup": [clean_texts[2].upper()],
        "decontamination": [f"{' '.join(words[4000:4300])} {benchmark_texts[0]}"],
    }
    labeled_texts = [(text, None) for text in clean_texts] + [
        (text, drop_stage)
        for drop_stage, texts in bad_texts_by_stage.items()
        for text in texts
    ]
    rows = [
        (doc_id, text, None if drop_stage else "en", "web", None)
        for doc_id, (text, drop_stage) in enumerate(labeled_texts)
    ]
    make_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_df(
        spark, list(enumerate(benchmark_texts)), "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))

    docs_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in FILTERS:
        expected = [
            row
            for row in collect_sorted_rows(docs_df)
            if labeled_texts[row[0]][1] != name
        ]
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        input_df, docs_df = docs_df, spark.read.parquet(str(tmp_path / name))
        assert (
            docs_df.schema == input_df.schema
            and collect_sorted_rows(docs_df) == expected
        )
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_sorted_rows(encoded_df, "doc_id", "round_trip") == [
        (doc_id, True) for doc_id in range(len(clean_texts))
    ]


def test_language_id_keeps_nearly_all_sample_documents(spark, medium_data):
    docs_df = spark.read.parquet(f"{medium_data}/documents.parquet")
    assert (
        corpus_pipeline.language_id(spark, docs_df, medium_data).count()
        >= 0.995 * docs_df.count()
    )


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("language_id", [0, 1, 2, 13]),
        ("exact_dedup", [0, 1, 8, 12, 13]),
        ("simhash_near_dedup", [1, 2, 8, 12, 13]),
        ("decontamination", []),
        ("sentencepiece_encoding", []),
    ],
)
def test_stages_handle_edge_case_rows_and_empty_tables(
    request, side_by_side, small_data, name, dropped
):
    def check(spark, name, dropped):
        stage = dict(corpus_pipeline.STAGES)[name]
        rows = [(*doc, None, None, None) for doc in make_edge_case_docs()]
        docs_df = make_df(spark, rows, DOCUMENTS_SCHEMA)
        expected_rows = [row for i, row in enumerate(rows) if i not in dropped]
        result_df = stage(spark, docs_df, small_data)
        empty_result_df = stage(spark, make_df(spark, [], DOCUMENTS_SCHEMA), small_data)
        assert collect_sorted_rows(result_df, "doc_id") == sort_rows(
            row[:1] for row in expected_rows
        )
        assert (
            empty_result_df.columns == result_df.columns and empty_result_df.isEmpty()
        )
        if (name, stage) != ENCODING:
            assert result_df.columns == docs_df.columns and collect_sorted_rows(
                result_df, *COLUMNS
            ) == sort_rows(expected_rows)

    side_by_side.run(request, check)
