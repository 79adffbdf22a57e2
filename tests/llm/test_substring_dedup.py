from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shareshift.llm.reference_block import ReferenceBlock
from shareshift.llm.spans import sizes_to_offsets
from shareshift.llm.substring_dedup import remove_repeated_passages
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import make_df, make_edge_case_docs, sort_rows, generate_text

WORD_ID_LISTS = st.lists(st.integers(0, 2), min_size=4, max_size=17)


def find_duplicate_positions(sequences: list[list], window: int) -> list[set[int]]:
    ngrams_by_sequence = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in sequences
    ]
    counts = Counter(ngram for ngrams in ngrams_by_sequence for ngram in ngrams)
    return [
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        for ngrams in ngrams_by_sequence
    ]


def brute_force_substring_dedup(docs, window: int) -> list[tuple]:
    sequences = [(text or "").encode().split() for _, text in docs]
    return sort_rows(
        (
            doc[0],
            b" ".join(
                word for i, word in enumerate(words) if i not in duplicate_positions
            ).decode(),
            len(words),
            len(duplicate_positions),
        )
        for doc, words, duplicate_positions in zip(
            docs, sequences, find_duplicate_positions(sequences, window)
        )
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(WORD_ID_LISTS, st.sampled_from([1, 1, 1, 2])), min_size=1))
def test_reference_block_repeats_cover_exactly_the_duplicate_windows(passages):
    sequences, copy_counts = zip(*passages)
    block = ReferenceBlock(
        np.concatenate(sequences),
        sizes_to_offsets([len(words) for words in sequences]),
        np.array(copy_counts),
    )
    actual_positions = [set() for _ in sequences]
    for passage_index, start, end in zip(*block.repeats(4)):
        actual_positions[passage_index] |= set(range(start, end))
    duplicate_sequences = [words for words, count in passages if count > 1]
    assert (
        actual_positions
        == find_duplicate_positions([*sequences, *duplicate_sequences], 4)[
            : len(sequences)
        ]
    )


def test_removes_all_occurrences_and_keeps_repeats_shorter_than_window(spark):
    docs = [
        (1, "x a b c\ny"),
        (2, "a  b c d e"),
        (3, "d e b c D"),
        (4, "o o o o"),
        (5, "p p p"),
    ]
    actual = (
        remove_repeated_passages(make_df(spark, docs), window_words=3)
        .sort("doc_id")
        .collect()
    )
    assert [(row.text, list(map(tuple, row.spans))) for row in actual] == [
        ("x y", [(1, 4)]),
        ("d e", [(0, 3)]),
        ("d e b c D", []),
        ("", [(0, 4)]),
        ("p p p", []),
    ]


@pytest.mark.parametrize(
    "window, seed_words, passages_per_seed", [(35, 12, 512), (35, 12, 3), (8, 2, 40)]
)
def test_boilerplate_periodic_text_and_edge_cases_match_brute_force(
    spark, as_if_large, window, seed_words, passages_per_seed
):
    rng = random.Random(0)
    source_words = generate_text(0, 600).split()
    texts = [
        f"{generate_text(n, n % 50)} {generate_text(-1000, 40)}\n{generate_text(n + 500, n % 7)}"
        for n in range(1, 150)
    ]
    texts += [
        " ".join(
            source_words[(start := rng.randrange(550)) : start + rng.randrange(30, 45)]
        )
        for _ in range(60)
    ]
    texts += [generate_text(n, 200, vocabulary=3) for n in range(20)] + [
        "la " * 36,
        "li " * 35,
        "tick tock " * 400,
    ]
    docs = [
        *enumerate([*texts, *[generate_text(2000, 90)] * 120]),
        *make_edge_case_docs(),
    ]
    deduplicated_df = remove_repeated_passages(
        make_df(spark, docs), window, seed_words, passages_per_seed
    )
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "n_words", "n_removed"
    ) == brute_force_substring_dedup(docs, window)
