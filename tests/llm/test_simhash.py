from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, count_distinct, expr

from shareshift.llm import queries, simhash
from shareshift.llm.covering_code import COVERING_RADIUS, HammingCode
from tests.comparing import get_query_plan, collect_sorted_rows
from tests.llm.corpus import (
    make_df,
    make_edge_case_docs,
    sort_rows,
    generate_text,
    read_table_rows,
)
from tests.running import executed_plans


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def compute_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def brute_force_simhash_groups(docs, max_distance: int = 2) -> list[tuple]:
    fingerprints = [compute_simhash(text) for _, text in docs]
    groups = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for a, b in itertools.combinations(groups, 2):
        if (a ^ b).bit_count() <= max_distance and groups[a] is not groups[b]:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))

    def get_min_doc_id(group):
        return min(
            (
                doc[0]
                for doc, fingerprint in zip(docs, fingerprints)
                if fingerprint in group and doc[0] is not None
            ),
            default=None,
        )

    return [
        (doc[0], fingerprint, get_min_doc_id(groups[fingerprint]))
        for doc, fingerprint in zip(docs, fingerprints)
    ]


def generate_near_duplicate_chain(count: int) -> list[str]:
    """Generate texts that each differ from the previous one by a word, forming long near-duplicate chains."""
    words, texts = generate_text(7, 1500).split(), []
    for step in range(count):
        words[step * 7 % len(words)] = f"New{step}"
        texts.append(" ".join(words))
    return texts


def test_sample_corpus_matches_brute_force(spark, medium_data):
    expected = brute_force_simhash_groups(
        read_table_rows(medium_data, "documents", "doc_id", "text")
    )
    actual = collect_sorted_rows(queries.simhash_components(spark, medium_data))
    assert actual == sort_rows(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )


@pytest.mark.parametrize("links_per_task", [20, 2**20])
def test_chains_skewed_groups_and_edge_cases_match_brute_force(
    spark, as_if_large, monkeypatch, links_per_task
):
    monkeypatch.setattr(simhash, "LINKS_PER_TASK", links_per_task)
    texts = [
        *generate_near_duplicate_chain(120),
        *["A hot  text"] * 100,
        "a HOT text",
        "É a b",
        "é a b",
        "two words",
    ]
    docs = [
        *zip(random.Random(0).sample(range(1000), len(texts)), texts),
        *make_edge_case_docs(),
    ]
    actual = collect_sorted_rows(
        simhash.find_near_duplicates(make_df(spark, docs)),
        "doc_id",
        "fingerprint",
        "component_id",
        "kept",
    )
    assert actual == sort_rows(
        (doc_id, signed(fingerprint), component_id, doc_id == component_id)
        for doc_id, fingerprint, component_id in brute_force_simhash_groups(docs)
    )


@pytest.mark.parametrize("order, distance", [(3, 2), (5, 0), (5, 2), (5, 3), (6, 2)])
def test_finds_each_close_pair_once_for_each_hamming_code(
    spark, as_if_large, order, distance
):
    rng = random.Random(order)
    centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    fingerprints = {
        center ^ 1 << bit for center in centers[:3] for bit in range(64)
    } | set(centers)
    fingerprints |= {
        center ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)
        for center in centers * 30
    }
    expected_pairs = [
        pair
        for pair in itertools.combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    ]
    fingerprints_df = make_df(
        spark,
        [(signed(fingerprint),) for fingerprint in fingerprints] * 2,
        "fingerprint long",
    )
    pairs_df = simhash.find_close_pairs(fingerprints_df, distance, HammingCode(order))
    assert collect_sorted_rows(pairs_df) == sort_rows(
        sorted(map(signed, pair), reverse=True) for pair in expected_pairs
    )
    assert "Cartesian" not in get_query_plan(
        pairs_df
    ) and "NestedLoop" not in get_query_plan(pairs_df)


def test_shuffle_keys_include_district_but_not_anchor(spark, as_if_large):
    with executed_plans(spark) as plans:
        simhash.find_near_duplicates(
            make_df(spark, list(enumerate(generate_near_duplicate_chain(5))))
        )
    shuffle_keys = re.findall(r"hashpartitioning\((.*)\)", "".join(plans))
    assert any("district" in keys for keys in shuffle_keys) and not any(
        "anchor" in keys for keys in shuffle_keys
    )


@pytest.mark.parametrize("order, anchors, districts", [(5, 156, 36), (6, 652, 156)])
def test_anchors_within_radius_span_few_districts_and_are_unique_per_district(
    spark, order, anchors, districts
):
    code, step_col = HammingCode(order), col("step")
    steps_df = spark.createDataFrame(code.steps(COVERING_RADIUS + 2))
    counts_df = steps_df.groupBy("syndrome").agg(
        count_distinct(code.district(step_col), code.lower_half(step_col)).alias(
            "anchors"
        ),
        count_distinct(code.district(step_col)).alias("districts"),
    )
    assert set(collect_sorted_rows(counts_df, "anchors", "districts")) == {
        (anchors, districts)
    }


@pytest.mark.parametrize(
    "values, pairs", [([], []), ([None, None, 0, 0, 3, -1], [(3, 0)])]
)
def test_null_and_duplicate_fingerprints_add_no_pairs(spark, values, pairs):
    fingerprints_df = make_df(spark, [(value,) for value in values], "fingerprint long")
    assert collect_sorted_rows(simhash.find_close_pairs(fingerprints_df, 2)) == pairs


def test_every_word_has_exactly_one_codeword_within_covering_radius(spark):
    code = HammingCode(4)
    words_df = spark.range(2**code.length).withColumn(
        "syndrome", code.syndrome(col("id"))
    )
    joined_df = words_df.join(
        spark.createDataFrame(code.steps(COVERING_RADIUS)), "syndrome"
    )
    assert (
        joined_df.count()
        == joined_df.filter(code.syndrome(expr("id ^ step")) == 0).count()
        == 2**code.length
    )


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    text = generate_text(1, 30)
    expected_rows = [(2, text.upper()), (4, "other"), (5, None)]
    docs_df = make_df(
        spark, [(4, text), (2, text.upper()), (None, text), (6, ""), *expected_rows]
    )
    assert collect_sorted_rows(
        simhash.drop_near_duplicates(docs_df)
    ) == collect_sorted_rows(make_df(spark, expected_rows))
