from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shareshift.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from shareshift.llm.patricia import PatriciaTrie
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import make_df, make_edge_case_docs, sort_rows, generate_text

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def brute_force_duplicate_groups(docs) -> list[tuple]:
    groups = defaultdict(list)
    for doc in docs:
        groups[re.sub(r"[\x20\x09-\x0D]", "", doc[1] or "")].append(doc)
    rows = []
    for normalized_text, members in groups.items():
        canonical_doc = min(
            members, key=lambda doc: (-len(doc[1] or ""), doc[0] is None, doc[0] or 0)
        )
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        rows += [
            (doc[0], canonical_doc[0], len(members), doc == canonical_doc, digest)
            for doc in members
        ]
    return sort_rows(rows)


@given(
    st.lists(
        st.tuples(st.text("ab\0", max_size=6).map(str.encode), st.tuples(st.integers()))
    )
)
def test_trie_tracks_min_value_and_count_per_key(entries):
    trie = PatriciaTrie()
    values_by_key = defaultdict(list)
    for key, value in entries:
        trie.insert(key, value)
        values_by_key[key].append(value)
    assert sorted(trie.spill()) == sorted(
        (key, min(values), len(values)) for key, values in values_by_key.items()
    )
    assert trie.bytes_held == 0


def test_trie_spills_largest_subtree_first():
    trie = PatriciaTrie()
    for key in (b"b", b"aa", b"ab", b"a"):
        trie.insert(key, (0,))
    assert sorted(key for key, _, _ in trie.spill(trie.bytes_held - 1)) == [
        b"a",
        b"aa",
        b"ab",
    ]
    assert [key for key, _, _ in trie.spill()] == [b"b"]


def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(spark):
    docs = [
        (1, "ab"),
        (3, "a b"),
        (2, "ab\n"),
        (4, "a\xa0b"),
        (5, "AB"),
        (6, None),
        (7, " "),
    ]
    expected = [
        (1, 2, 3),
        (2, 2, 3),
        (3, 2, 3),
        (4, 4, 1),
        (5, 5, 1),
        (6, 7, 2),
        (7, 7, 2),
    ]
    assert (
        collect_sorted_rows(
            find_exact_duplicates(make_df(spark, docs)),
            "doc_id",
            "keep_id",
            "group_size",
        )
        == expected
    )


@pytest.mark.parametrize("trie_bytes", [1, 3000, 2**25])
def test_hot_key_and_edge_cases_match_brute_force_at_any_spill_threshold(
    spark, as_if_large, trie_bytes
):
    duplicates = [(n, "the same text" + " " * (n % 5)) for n in range(500)]
    docs = [
        *duplicates,
        *((n, generate_text(n % 400, 5)) for n in range(500, 1500)),
        *make_edge_case_docs(),
    ]
    assert collect_sorted_rows(
        find_exact_duplicates(make_df(spark, docs), trie_bytes=trie_bytes), *COLUMNS
    ) == brute_force_duplicate_groups(docs)


def test_drop_duplicates_keeps_one_full_row_per_group(spark, as_if_large):
    docs = make_df(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (2, "a"),
            (2, "b"),
            (None, "c"),
            (None, "b"),
            (3, None),
            (3, " "),
        ],
    )
    expected = make_df(spark, [(1, "a"), (2, "b"), (None, "c"), (3, " ")])
    assert collect_sorted_rows(drop_exact_duplicates(docs)) == collect_sorted_rows(
        expected
    )


def test_keeps_all_distinct_texts_with_null_ids(spark):
    # Enough rows to cause collisions in any 32-bit hash.
    num_docs = 300_000
    docs = spark.range(num_docs).selectExpr(
        "CAST(NULL AS long) AS doc_id", "md5(CAST(id AS string)) AS text"
    )
    assert drop_exact_duplicates(docs).count() == num_docs
