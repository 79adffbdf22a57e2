from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
import pytest

from shareshift.llm import queries, queries_sql
from shareshift.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_benchmark_items,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import make_df, make_edge_case_docs, sort_rows, generate_text

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[一-鿿]|[^\W_一-鿿]+", (text or "").lower())


def shingles(words: list[str], *widths: int) -> set[tuple]:
    return {
        tuple(words[start : start + width])
        for width in widths
        for start in range(len(words) - width + 1)
    }


def brute_force_contamination(docs, items, threshold: float) -> list[tuple]:
    tokenized_items = [(item_id, tokenize_words(text)) for item_id, text in set(items)]
    item_shingles = [
        (item_id, shingles(words, min(len(words), 5)))
        for item_id, words in tokenized_items
        if words
    ]
    doc_shingles = [
        (doc_id, shingles(tokenize_words(text), 1, 2, 3, 4, 5)) for doc_id, text in docs
    ]
    containment_scores = (
        (doc_id, item_id, len(item & doc) / len(item))
        for doc_id, doc in doc_shingles
        for item_id, item in item_shingles
    )
    return sort_rows(row for row in containment_scores if row[2] >= threshold)


@pytest.mark.parametrize(
    "threshold, index_bytes", [(0.8, 2**26), (0.8, 12_000), (0.5, 2**26), (1.0, 2**26)]
)
def test_matches_brute_force_across_item_sizes(spark, threshold, index_bytes):
    rng = random.Random(0)
    items = [
        (n, generate_text(n, size))
        for n, size in enumerate([4, 5, 6, 9, 12, 13, 20, 21, 36, 37, 70, 300] * 5)
    ]
    docs = []
    for n in range(900):
        words = rng.choice(items)[1].split()
        for _ in range(rng.randrange(len(words) // 15 + 2)):
            words.insert(
                rng.randrange(len(words) + 1),
                generate_text(rng.random(), rng.choice([1, 200])),
            )
        docs.append((n, f"{generate_text(-n - 1000, 100)} {' '.join(words)}"))
    docs += make_edge_case_docs()
    items += [
        items[5],
        (None, generate_text(902, 20)),
        (99, None),
        (100, ""),
        (101, generate_text(901, 50_000)),
    ]
    matches_df = find_benchmark_items(
        make_df(spark, docs),
        make_df(spark, items, ITEMS_SCHEMA),
        5,
        threshold,
        index_bytes,
    )
    assert (
        collect_sorted_rows(matches_df, "doc_id", "item_id", "containment")
        == brute_force_contamination(docs, items, threshold)
        != []
    )


def test_matching_ignores_case_punctuation_and_whitespace(spark):
    # Synthetic benchmark question.
    items = make_df(
        spark, [(7, "Which river runs through the town of Été?")], ITEMS_SCHEMA
    )
    reformatted_text = "Q: WHICH river —\n runs “through” the town of ÉTÉ!!"
    docs = make_df(spark, [(1, reformatted_text), (2, "Which river runs through it")])
    assert collect_sorted_rows(
        find_benchmark_items(docs, items), "doc_id", "item_id", "containment"
    ) == [(1, 7, 1.0)]


def test_detects_short_items_and_scripts_without_spaces(spark, tmp_path):
    # Synthetic benchmark questions.
    items = [
        "哪条河流经这座古老的小镇？",
        "このまちをながれるかわはどれですか",
        "แม่น้ำสายใด",
        "Name the river",
        "Zorblat",
        "?!",
    ]
    docs = [
        "他问哪条河流经这座古老的小镇然后走了",
        "さてこのまちをながれるかわはどれですかときいた",
        "ถามว่าแม่น้ำสายใดยาว",
        "Now NAME, the river!",
        "zorblat",
        "name the long river of zorblats?! Name the",
        "river 这座古老的小镇",
    ]
    pq.write_table(
        make_df(spark, list(enumerate(items)), ITEMS_SCHEMA).toArrow(),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(
        make_df(spark, list(enumerate(docs))).toArrow(), tmp_path / "documents.parquet"
    )
    report_df = queries.benchmark_contamination(spark, str(tmp_path))
    assert collect_sorted_rows(report_df) == [
        *((n, True, 1, 1.0, n) for n in range(5)),
        *((n, False, 0, 0.0, None) for n in (5, 6)),
    ]
    assert_matches_sql(report_df, str(tmp_path), queries_sql.BENCHMARK_CONTAMINATION)


def test_report_includes_all_rows_and_threshold_is_inclusive(spark):
    item_words = generate_text(1, 14).split()
    items = make_df(
        spark, [(5, " ".join(item_words)), (3, " ".join(item_words))], ITEMS_SCHEMA
    )
    at_threshold = " ".join(item_words[:12])
    below_threshold = " ".join(item_words[:11])
    docs = make_df(
        spark,
        [
            (1, at_threshold),
            (1, at_threshold),
            (1, below_threshold),
            (None, at_threshold),
            (2, None),
        ],
    )
    contaminated = (True, 2, 0.8, 3)
    clean = (False, 0, 0.0, None)
    report_df = build_contamination_report(docs, find_benchmark_items(docs, items))
    assert collect_sorted_rows(report_df) == [
        (1, *clean),
        (1, *contaminated),
        (1, *contaminated),
        (2, *clean),
        (None, *contaminated),
    ]
    assert collect_sorted_rows(drop_contaminated(docs, items)) == collect_sorted_rows(
        make_df(spark, [(1, below_threshold), (2, None)])
    )


def test_empty_benchmark_drops_no_rows(spark):
    docs = make_df(spark, make_edge_case_docs())
    assert collect_sorted_rows(
        drop_contaminated(docs, make_df(spark, [], ITEMS_SCHEMA))
    ) == collect_sorted_rows(docs)
