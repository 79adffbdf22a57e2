"""Shared helpers for the streaming jobs.

Returns and revisions can arrive weeks late and must still be counted, so no stream uses a
watermark. Each stream checkpoints its offsets and state in a directory next to its tables and
resumes from there. Writes are idempotent, so replaying a batch after a restart is safe.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shareshift.scratch import scratch_scope
from shareshift.session import STREAM_SETTINGS, preferring


def start_foreach_batch_with_id(
    stream: DataFrame,
    output_mode: str,
    batch_fn: Callable[[DataFrame, int], object],
    table_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that calls ``batch_fn`` with each micro-batch and its ID.

    The query triggers every ``interval``, such as "1 minute". Without an interval it processes all
    available data and stops. The state store is RocksDB unless the session configures another.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_fn(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.option(
        "checkpointLocation", f"{table_path}.progress"
    ).trigger(**trigger)
    with preferring(stream.sparkSession, STREAM_SETTINGS):
        return writer.outputMode(output_mode).foreachBatch(run_batch).start()


def start_foreach_batch(
    stream: DataFrame,
    output_mode: str,
    batch_fn: Callable[[DataFrame], object],
    table_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Like :func:`start_foreach_batch_with_id`, for callbacks that are idempotent without the batch ID."""
    return start_foreach_batch_with_id(
        stream,
        output_mode,
        lambda batch_df, _: batch_fn(batch_df),
        table_path,
        interval,
    )


def deduplicate_stream(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate on ``key_columns`` over the lifetime of the stream.

    Spark's streaming deduplication has no map-side combine, so a row resent millions of times
    would skew the shuffle onto one task. Duplicates within each Arrow batch are dropped first.
    """
    key_columns = list(key_columns)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_columns)).append_column(
                "_row", pa.array(range(batch.num_rows), pa.int64())
            )
            first_rows = indexed_keys.group_by(
                key_columns, use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        key_columns
    )
