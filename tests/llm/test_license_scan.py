from __future__ import annotations

import random
import re
import textwrap
from importlib import resources

import pytest

from shareshift.llm import license_scan, queries
from shareshift.llm.license_scan import find_license_matches, build_license_report
from shareshift.llm.license_templates import (
    MIT_TEXT,
    Template,
    build_standard_templates,
)
from tests.comparing import get_query_plan, collect_sorted_rows
from tests.llm.corpus import (
    make_df,
    make_edge_case_docs,
    sort_rows,
    generate_text,
    read_table_rows,
)

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def collect_license_report(spark, docs, *columns):
    docs_df = make_df(spark, docs)
    return sort_rows(
        build_license_report(docs_df, find_license_matches(docs_df))
        .select(*columns)
        .collect()
    )


@pytest.mark.parametrize("threshold", [0.5, 0.85])
def test_pruned_search_matches_brute_force(spark, threshold):
    def bigrams(text):
        return set(zip(text.split(), text.split()[1:]))

    rng = random.Random(0)
    vocabulary = ["a", "bb", "cc", "ddd", "eee", "ffff", "ggggg", "hhhhhh", "i", "j"]
    templates = [
        Template(f"L{n:02}", " ".join(rng.choices(vocabulary, k=n))) for n in range(30)
    ]
    docs, expected = [], []
    for doc_id in range(400):
        words = rng.choice(templates).text.split()
        for _ in range(rng.randrange(4)):
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randrange(4)] = rng.choices(
                vocabulary, k=rng.randrange(3)
            )
        docs.append((doc_id, " ".join(words)))
        doc_bigrams = bigrams(docs[-1][1])
        dice_scores = {
            name: 2
            * len(doc_bigrams & bigrams(t))
            / (len(doc_bigrams) + len(bigrams(t)) or 1)
            for name, t in templates
        }
        if (
            dice_scores[best_license := max(dice_scores, key=dice_scores.get)]
            >= threshold
        ):
            expected.append((doc_id, best_license, dice_scores[best_license]))
    assert (
        collect_sorted_rows(
            find_license_matches(make_df(spark, docs), templates, threshold),
            "doc_id",
            "license",
            "dice",
        )
        == expected
    )


def test_each_template_matches_itself(spark):
    templates = build_standard_templates()
    actual = collect_license_report(
        spark,
        [(n, template.text) for n, template in enumerate(templates)],
        "doc_id",
        "license",
        "dice",
    )
    assert actual == [
        (n, template.license, 1.0) for n, template in enumerate(templates)
    ]


def test_detects_licenses_embedded_in_longer_texts(spark):
    # Synthetic source file and license notices.
    header = textwrap.indent(
        f"Copyright (c) 2020 Nobody. All rights reserved.\n\n{MIT_TEXT}\n",
        "# ",
        lambda _: True,
    )
    docs = [
        (1, f"{generate_text(1, 500)}\n\n{header}\n{generate_text(2, 500)}"),
        (
            2,
            f"{generate_text(3, 50)}. LICENCED under the GNU General Public Licence v3! {generate_text(4, 50)}",
        ),
        (3, "We never said that it is licensed under anything, MIT or not."),
        (4, f"{generate_text(5, 60_000)}\nReleased under CC BY-SA 4.0"),
    ]
    assert collect_license_report(spark, docs, "doc_id", "license", "licenses") == [
        (1, "MIT", [ALL_RIGHTS_RESERVED, "MIT"]),
        (2, "GPL-3.0", ["GPL-3.0"]),
        (3, None, []),
        (4, "CC-BY-SA-4.0", ["CC-BY-SA-4.0"]),
    ]


def get_license_text(license_id: str) -> str:
    return next(
        template.text
        for template in build_standard_templates()
        if template.license == license_id
    )


def test_detects_licenses_in_texts_without_blank_lines(spark):
    prefix, suffix = (
        "\n".join(generate_text(seed + n, 40) for n in range(30)) for seed in (0, 100)
    )
    docs, expected = [], []
    for name in [
        "MIT",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "Apache-2.0",
        "ISC",
        "GPL-3.0",
        "LGPL-2.1",
        "MPL-2.0",
    ]:
        paragraphs = [
            " ".join(paragraph.split())
            for paragraph in get_license_text(name).split("\n\n")
        ]
        wrapped = textwrap.fill(" ".join(paragraphs), 45, break_long_words=False)
        for text in ["\n".join(paragraphs), wrapped, " ".join(paragraphs)]:
            for separator in ["\n", ". "]:
                expected.append((len(docs), name, 1.0, [name]))
                docs.append((len(docs), separator.join([prefix, text, suffix])))
    assert (
        collect_license_report(spark, docs, "doc_id", "license", "dice", "licenses")
        == expected
    )


@pytest.mark.parametrize("threshold", [0.5, 0.85])
def test_line_span_scores_match_brute_force(spark, threshold):
    def bigrams(words):
        return set(zip(words, words[1:]))

    def get_best_score(span):
        scores = [
            (
                len(span & template),
                2 * len(span & template) / (len(span) + len(template)),
            )
            for template in map(bigrams, template_words)
        ]
        return min(scores, key=lambda score: (-score[1], score[0]))

    rng = random.Random(1)
    vocabulary = ["a", "bb", "ccc", "dddd", "e", "ff"]
    template_words = [rng.choices(vocabulary, k=size) for size in (4, 9, 20, 45)]
    docs, expected = [], []
    for doc_id in range(150):
        sampled_words = [
            word
            for word in rng.choice(template_words) * rng.choice([1, 2])
            if rng.random() < 0.9
        ]
        doc_words = [
            *rng.choices(vocabulary, k=12),
            *sampled_words,
            *rng.choices(vocabulary, k=12),
        ]
        docs.append(
            (
                doc_id,
                "".join(
                    word + rng.choice([*"     \n", ". ", "\n\n"]) for word in doc_words
                ),
            )
        )
        lines = [line.split() for line in re.split(r"\. |\n", docs[-1][1])]
        span_bigrams = [
            bigrams(sum(lines[start:end], []))
            for end in range(len(lines) + 1)
            for start in range(end)
        ]
        if scores := [
            (num_shared, dice)
            for num_shared, dice in map(get_best_score, span_bigrams)
            if dice >= threshold
        ]:
            expected.append((doc_id, *max(scores)))
    matches_df = find_license_matches(
        make_df(spark, docs),
        [Template("L", " ".join(words)) for words in template_words],
        threshold,
    )
    assert (
        collect_sorted_rows(matches_df, "doc_id", "shared_bigrams", "dice")
        == expected
        != []
    )


def test_ignores_overlapping_similar_licenses_but_reports_adjacent_ones(spark):
    bsd2_text = get_license_text("BSD-2-Clause")
    bsd3_text = get_license_text("BSD-3-Clause")
    reworded_bsd2 = bsd2_text.replace("COPYRIGHT HOLDER", "AUTHOR")
    docs = [
        "Licensed under the GNU General Public License,\nversion 3",
        f"{bsd3_text}\n{bsd3_text}",
        f"{reworded_bsd2}\n{bsd3_text}",
    ]
    assert collect_license_report(
        spark, list(enumerate(docs)), "doc_id", "licenses"
    ) == [
        (0, ["GPL-3.0"]),
        (1, ["BSD-3-Clause"]),
        (2, ["BSD-2-Clause", "BSD-3-Clause"]),
    ]


def test_license_can_span_any_number_of_paragraphs(spark):
    # Two synthetic licenses with many clauses.
    license_a, license_b = (
        "\n\n".join(generate_text(100 * size + n, 15) for n in range(size))
        for size in (33, 83)
    )
    double_spaced = [
        "\n\n".join(textwrap.wrap(get_license_text(name), 60))
        for name in ["MIT", "BSD-3-Clause"]
    ]
    padded = double_spaced[0].replace("\n\n", "\n\nand so on\n\n" * 3000, 1)
    texts = [*double_spaced, padded, f"{license_a}\n\n{license_b}"]
    docs = make_df(
        spark,
        [
            (n, f"{generate_text(1, 900)}\n\n{text}\n\n{generate_text(2, 900)}")
            for n, text in enumerate(texts)
        ],
    )
    matches_df = find_license_matches(
        docs,
        [
            *build_standard_templates(),
            Template("A", license_a),
            Template("B", license_b),
        ],
    )
    mit, bsd, padded_mit, *synthetic_matches = collect_sorted_rows(
        matches_df, "doc_id", "license", "dice", "shared_bigrams"
    )
    assert (mit[:3], bsd[:3]) == ((0, "MIT", 1.0), (1, "BSD-3-Clause", 1.0))
    assert (*padded_mit[:2], padded_mit[3]) == (
        2,
        "MIT",
        mit[3] - 1,
    )  # The padding splits one bigram
    assert [row[:3] for row in synthetic_matches] == [(3, "A", 1.0), (3, "B", 1.0)]


def test_detects_full_text_of_long_licenses_by_default(spark, tmp_path):
    names = "Apache-2.0 CC-BY-3.0 CC-BY-SA-3.0 CC-BY-SA-4.0 CC0-1.0 GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 MPL-2.0".split()
    license_dir = resources.files("shareshift.llm") / "license_texts"
    texts = {
        name: (license_dir / f"{name}.txt").read_text(encoding="utf-8")
        for name in names
    }
    without_appendix = texts["Apache-2.0"].partition("APPENDIX")[0]
    notices = "\n".join(
        [
            generate_text(1, 500),
            texts["Apache-2.0"],
            texts["MPL-2.0"],
            generate_text(2, 500),
        ]
    )
    docs = list(enumerate([*texts.values(), without_appendix, notices]))
    make_df(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [*([name] for name in names), ["Apache-2.0"], ["Apache-2.0", "MPL-2.0"]]
    report_df = queries.document_licenses(spark, str(tmp_path))
    assert sort_rows(report_df.select("doc_id", "licenses").collect()) == list(
        enumerate(expected)
    )


def test_custom_template_directory_extends_built_in_templates(
    spark, tmp_path, monkeypatch
):
    # Synthetic license with 30 clauses.
    clauses = [generate_text(n, 40) for n in range(30)]
    (template_dir := tmp_path / "templates").mkdir()
    (template_dir / "Long-1.0.txt").write_text("\n\n".join(clauses))
    (template_dir / "README.md").write_text("All about these texts")
    docs = [
        "\n\n".join(clauses[2:]),
        "\n\n".join(clauses[:10]),
        "All rights reserved",
        "All about these texts",
    ]
    make_df(spark, list(enumerate(docs))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report_df = queries.document_licenses(spark, str(tmp_path), str(template_dir))
    assert collect_sorted_rows(report_df, "doc_id", "license") == [
        (0, "Long-1.0"),
        (1, None),
        (2, ALL_RIGHTS_RESERVED),
        (3, None),
    ]
    monkeypatch.setattr(license_scan, "MAX_TEMPLATE_CHARS", 1000)
    with pytest.raises(ValueError, match="1000 characters"):
        license_scan.read_templates(spark, str(template_dir))


def test_report_preserves_edge_case_rows(spark, as_if_large):
    matching_docs = [
        (1, "All rights reserved"),
        (1, "All rights reserved"),
        (None, "all RIGHTS, reserved"),
    ]
    unmatched_docs = [(1, "reserved"), *make_edge_case_docs()]
    expected = [
        *((doc[0], ALL_RIGHTS_RESERVED, 1.0) for doc in matching_docs),
        *((doc[0], None, None) for doc in unmatched_docs),
    ]
    assert collect_license_report(
        spark, [*matching_docs, *unmatched_docs], "doc_id", "license", "dice"
    ) == sort_rows(expected)


def test_scans_sample_corpus_without_python_udfs(spark, medium_data):
    license_by_keyword = {
        "Apache": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "GNU": "GPL-3.0",
        "reserved": ALL_RIGHTS_RESERVED,
        "MIT L": "MIT",
    }
    docs = read_table_rows(medium_data, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            [name for keyword, name in license_by_keyword.items() if keyword in text],
        )
        for doc_id, text in docs
    ]
    report_df = queries.document_licenses(spark, medium_data)
    assert sort_rows(report_df.select("doc_id", "licenses").collect()) == sort_rows(
        expected
    )
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|NestedLoop|Cartesian",
        get_query_plan(report_df),
    )
