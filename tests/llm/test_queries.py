from __future__ import annotations

import inspect
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shareshift.llm import queries, queries_sql
from tests.comparing import assert_matches_sql
from tests.running import LARGE_DATA_CONF

TABLES = (queries.DOCUMENTS, queries.PAGES, queries.BENCHMARK)
JOBS = [
    job
    for name, job in inspect.getmembers(queries, inspect.isfunction)
    if job.__module__ == queries.__name__ and not name.startswith("_")
]
SQL_BY_JOB = {
    queries.exact_duplicate_groups: queries_sql.EXACT_DUPLICATE_GROUPS,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.repeated_passage_removal: queries_sql.REPEATED_PASSAGE_REMOVAL,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
}


def write_null_tables(output_dir: Path, schema_source_dir: str, num_rows: int) -> str:
    for name in TABLES:
        schema = pq.read_schema(Path(schema_source_dir, f"{name}.parquet"))
        pq.write_table(
            pa.Table.from_pylist([{}] * num_rows, schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_jobs_match_reference_sql(request, side_by_side, medium_data, job):
    def check(spark, job):
        assert_matches_sql(job(spark, medium_data), medium_data, SQL_BY_JOB[job])

    side_by_side.run(request, check, LARGE_DATA_CONF)


@pytest.mark.parametrize("rows", [0, 1])
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs_handle_empty_tables_and_all_null_rows(
    request, side_by_side, small_data, tmp_path_factory, job, rows
):
    data_dirs = [
        write_null_tables(tmp_path_factory.mktemp("nulls"), small_data, num_rows)
        for num_rows in (0, 1)
    ]

    def check(spark, job, rows):
        assert len(job(spark, data_dirs[rows]).collect()) == rows

    side_by_side.run(request, check)
