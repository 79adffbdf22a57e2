"""Results stay correct when tasks fail partway through and are retried."""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql.functions import desc

from shareshift.operators.ordering import with_position
from shareshift.sources.stored import StoredTable
from tests.comparing import collect_sorted_rows

N = 4000


def fail_first_task_attempt(df):
    """Return the same rows, but fail each task's first attempt after it emits its first batch."""

    def inject_failure(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("executor lost")

    return df.mapInArrow(inject_failure, df.schema)


def test_stored_table_contains_each_row_exactly_once_after_retry(spark, tmp_path):
    df = spark.range(N, numPartitions=4)
    assert collect_sorted_rows(
        StoredTable(spark, tmp_path).replace(fail_first_task_attempt(df))
    ) == collect_sorted_rows(df)


def test_positions_have_no_gaps_or_duplicates_after_retry(spark, as_if_large):
    numbered_df = with_position(
        fail_first_task_attempt(spark.range(N, numPartitions=4)), [], [desc("id")]
    )
    assert collect_sorted_rows(
        fail_first_task_attempt(numbered_df), "id", "position"
    ) == [(n, N - n) for n in range(N)]
