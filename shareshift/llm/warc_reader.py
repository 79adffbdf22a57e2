"""Read WARC archives and assemble their records into captures."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count_if,
    explode,
    flatten,
    get,
    lit,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shareshift.llm.documents import Batches, map_batches
from shareshift.llm.warc_format import RECORD_DELIMITER, PartialRecord
from shareshift.operators.joins import join_lookup, join_skewed
from shareshift.scratch import materialize

CAPTURE_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "header": pa.string(),
        "http_head": pa.string(),
        "fields": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "payload": pa.binary(),
        "intact": pa.bool_(),
    }
)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read ``.warc`` and ``.warc.gz`` files at ``path`` (a file, directory or glob) into one row per record.

    ``payload`` is the record block, excluding the ``http_head`` of an HTTP message; transfer encodings
    are not decoded. ``fields`` holds a parsed metadata or warcinfo block with lowercase names. A record
    that is truncated, or lacks an id or a correct length, is returned with ``intact`` set to false.

    Archives are streamed, so they can be any size, and uncompressed ones are split across tasks. If a
    split boundary falls in a payload that itself contains WARC records, that record is not intact.
    """
    chunks = spark.read.text(path, lineSep=RECORD_DELIMITER.decode()).select(
        "_metadata.file_path", "_metadata.file_block_start", col("value").cast("binary")
    )
    return map_batches(
        chunks, _parse_records, from_arrow_schema(_RECORD_SCHEMA).toDDL()
    )


def assemble_captures(records: DataFrame, skip_damaged: bool = False) -> DataFrame:
    """Group related records into one row per capture.

    The output columns are ``record_id``, ``refers_to``, ``response``, ``requests``, ``metadata`` and ``copies``.

    A companion (request or metadata) record is joined to a response, revisit or resource record if
    either references the other in ``concurrent_to``, even across archives. Each nested record keeps
    all columns of ``records``, so first drop any that need not be shuffled, such as the payload.

    Duplicate records are nested once, and ``copies`` counts how often the capture was archived. A
    capture without companions has empty lists. Orphaned companions are dropped before aggregation,
    so they are never collected, however many reference the same missing id. A record that is not
    intact raises ``ValueError``, unless ``skip_damaged`` is set, in which case it is dropped.
    """
    records = materialize(records)
    if not skip_damaged and (
        damaged := records.where("NOT intact").select("record_id").first()
    ):
        raise ValueError(
            f"the archives hold damaged records, such as {damaged.record_id}"
        )
    records = records.where("intact").select(struct("*").alias("record"))
    records = records.select(
        "record", "record.record_id", "record.record_type", "record.concurrent_to"
    )
    captures = records.where(col("record_type").isin(*CAPTURE_TYPES))
    companions = records.where(col("record_type").isin(*COMPANION_TYPES))

    referencing_companions = companions.select(
        explode("concurrent_to").alias("capture_id"), "record"
    )
    capture_refs = captures.select(
        col("record_id").alias("capture_id"),
        explode("concurrent_to").alias("record_id"),
    )
    # The join key can be skewed: one metadata record may describe a whole crawl and be referenced by every capture.
    referenced_companions = join_skewed(
        materialize(capture_refs.distinct()), companions, ["record_id"], ["capture_id"]
    )
    capture_records = captures.select(col("record_id").alias("capture_id"), "record")
    is_capture = col("record.record_type").isin(*CAPTURE_TYPES)
    capture_ids = capture_records.select("capture_id", lit(True).alias("held")).union(
        referencing_companions.select("capture_id", lit(False))
    )
    missing_ids = (
        capture_ids.groupBy("capture_id")
        .agg(bool_or("held").alias("held"))
        .where("NOT held")
        .drop("held")
    )
    referencing_companions = join_lookup(
        referencing_companions,
        missing_ids,
        ["capture_id"],
        ["record.record_id"],
        "left_anti",
    )
    grouped = (
        capture_records.union(referencing_companions)
        .union(referenced_companions.select("capture_id", "record"))
        .groupBy("capture_id")
        .agg(
            collect_set("record").alias("records"), count_if(is_capture).alias("copies")
        )
    )

    def filter_by_type(*types: str) -> Column:
        return sort_array(
            F.filter("records", lambda record: record["record_type"].isin(*types))
        )

    nested = grouped.select(
        get(filter_by_type(*CAPTURE_TYPES), 0).alias("response"),
        filter_by_type("request").alias("requests"),
        filter_by_type("metadata").alias("metadata"),
        "copies",
    )
    return nested.select("response.record_id", "response.refers_to", "*")


def with_originals(captures: DataFrame) -> DataFrame:
    """Add ``original``: the capture whose ``record_id`` matches a revisit's ``refers_to``, or null if none does."""
    captures = materialize(captures)
    revisits = captures.where("refers_to IS NOT NULL")
    non_revisits = captures.where("refers_to IS NULL")
    originals = non_revisits.select(
        col("record_id").alias("refers_to"), struct("*").alias("original")
    )
    resolved = join_skewed(revisits, originals, ["refers_to"], ["record_id"], "left")
    return resolved.unionByName(non_revisits, allowMissingColumns=True)


def metadata_field(name: str) -> Column:
    """Return the first value of field ``name`` in a capture's metadata records, or null."""
    fields = flatten(transform("metadata", lambda record: record["fields"]))
    return get(F.filter(fields, lambda field: field["name"] == name.lower()), 0)[
        "value"
    ]


def _parse_records(batches: Batches) -> Batches:
    """Parse chunks, which arrive in file order, into records. A record may span batches but not file splits."""
    record, current_split = None, None
    for batch in batches:
        rows = []
        for archive, split_start, chunk in zip(
            *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
        ):
            if (
                record
                and not record.complete
                and current_split == (archive, split_start)
            ):
                record.extend(chunk)
                continue
            if record:
                rows.append({"archive": current_split[0], **record.as_row()})
            record = PartialRecord(chunk)
            current_split = (archive, split_start)
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
    if record:
        yield pa.RecordBatch.from_pylist(
            [{"archive": current_split[0], **record.as_row()}], _RECORD_SCHEMA
        )
