"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Doc = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """carried content count digest fingerprint ids kept key lang_pred license n_tokens page payload
    root row rows score seed size spans start text_hash words _salt _right_doc_id""".split()

# Characters that tokenizers treat specially, plus samples of every UTF-8 sequence length.
EDGE_CASE_FRAGMENTS = [
    *"ab st'lrevmd19 .!\n\t\r\x0b\x1c\x85\xa0é²́ ▁中😀",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
]


def generate_text(seed: int, num_words: int, vocabulary: int = 100_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def generate_edge_case_texts(count: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(25)))
        for _ in range(count)
    ]


def make_edge_case_docs(first_id: int = 9000) -> list[Doc]:
    """Return documents with null, empty, blank and very long texts, null IDs, duplicate rows, and one ID with two texts."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "x",
        "Ünï ☃ 中文 😀",
        "y" * 70_000,
        generate_text(901, 60_000),
    ]
    duplicate_doc = (first_id + 50, generate_text(902, 50))
    shared_id = first_id + 51
    duplicate_id_docs = [
        duplicate_doc,
        duplicate_doc,
        (shared_id, generate_text(903, 40)),
        (shared_id, generate_text(904, 40)),
    ]
    return [
        *enumerate(texts, first_id),
        *duplicate_id_docs,
        (None, generate_text(905, 40)),
        (None, duplicate_doc[1]),
        (None, None),
    ]


def make_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns whose names collide with the operators' internal ones."""
    column_types = dict(column.split() for column in schema.split(","))
    arrow_schema = pa.schema(
        {
            name: pa.int64() if data_type == "long" else pa.string()
            for name, data_type in column_types.items()
        }
    )
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], arrow_schema
    )
    extra_columns = {
        name: lit(f"own {name}")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in column_types
    }
    return spark.createDataFrame(table).coalesce(3).withColumns(extra_columns)


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return list(zip(*(table[column].to_pylist() for column in columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows as sorted plain tuples, with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )
