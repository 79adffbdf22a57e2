"""Parse delivered CSV files into typed returns and report rejected files and lines.

Columns are resolved by header name, in any order or case. Values are not trimmed, and only the null
token is parsed as null: an empty ``mode`` is a voting channel, while a null one is not.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    count_if,
    explode,
    get,
    lit,
    nullif,
    posexplode,
    size,
    sort_array,
    translate,
    when,
)

from shareshift.functions.csv import NULL_TOKEN, is_number, split_fields
from shareshift.schema import RETURN_TYPES
from shareshift.sources.deliveries import Deliveries, explode_lines

# Ordered from narrowest to widest. A column gets the widest type that any of its values needs.
INFERRED_TYPES = ("bigint", "double", "string")


def load_returns(deliveries: Deliveries, null_token: str = NULL_TOKEN) -> DataFrame:
    """Load the valid lines of each distinct file as ``file_id, file_name, line_no`` and the nine return columns."""
    return parse_returns(deliveries.first_chunks(), null_token)


def parse_returns(chunks_df: DataFrame, null_token: str = NULL_TOKEN) -> DataFrame:
    """Like :func:`load_returns`, but for chunks of files that are already deduplicated."""
    typed_cols = [
        col(name).try_cast(dtype).alias(name) for name, dtype in RETURN_TYPES.items()
    ]
    lines_df = _validate_lines(chunks_df, null_token)
    return lines_df.filter(col("reason").isNull()).select(
        "file_id", "file_name", "line_no", *typed_cols
    )


def find_rejects(deliveries: Deliveries, null_token: str = NULL_TOKEN) -> DataFrame:
    """Return what :func:`load_returns` rejects, with reasons. A rejected file is one row with ``line_no`` 0."""
    reason = when(col("repeated"), "repeated_file").when(
        ~_has_required_columns(_lowercase_header_names()), "bad_header"
    )
    rejected_files_df = deliveries.marked_files().select(
        "file_id", "file_name", lit(0).alias("line_no"), reason.alias("reason")
    )
    return (
        _validate_lines(deliveries.first_chunks(), null_token)
        .select("file_id", "file_name", "line_no", "reason", "raw_line")
        .unionByName(rejected_files_df, allowMissingColumns=True)
        .filter(col("reason").isNotNull())
    )


def infer_column_types(
    deliveries: Deliveries, null_token: str = NULL_TOKEN
) -> DataFrame:
    """Infer the column types of each file from all of its lines, without sampling."""
    chunks_df = deliveries.chunks.withColumn("names", split_fields(col("header")))
    fields_df = (
        _with_fields(explode_lines(chunks_df, "file_id", "names"))
        .filter(array_size("fields") == array_size("names"))
        .select(
            "file_id", "names", "line_no", posexplode("fields").alias("index", "text")
        )
    )
    # Keep the header row, counted as neither value nor null, so header-only files still report their columns.
    text = col("text")
    is_data_row = col("line_no") > 1
    is_value = is_data_row & (text != null_token)
    type_index = (
        when(is_number(text, "bigint"), 0)
        .when(is_number(text, "double"), 1)
        .otherwise(2)
    )
    widest_type_index = coalesce(F.max(when(is_value, type_index)), lit(2))
    return fields_df.groupBy(
        "file_id",
        (col("index") + 1).alias("column_no"),
        get("names", "index").alias("column_name"),
    ).agg(
        get(lit(list(INFERRED_TYPES)), widest_type_index).alias("inferred_type"),
        count_if(is_value).alias("n_values"),
        count_if(is_data_row & ~is_value).alias("n_nulls"),
    )


def _lowercase_header_names() -> Column:
    return split_fields(translate("header", ascii_uppercase, ascii_lowercase))


def _has_required_columns(header_names: Column) -> Column:
    """Check that the header contains each required column exactly once."""
    matched_names = F.filter(header_names, lambda name: name.isin(*RETURN_TYPES))
    return sort_array(matched_names).eqNullSafe(lit(sorted(RETURN_TYPES)))


def _with_fields(lines_df: DataFrame) -> DataFrame:
    """Split non-empty lines into ``fields``. The one-row explode keeps filter pushdown from repeating the split."""
    fields = explode(array(split_fields(col("raw_line"))))
    return lines_df.filter(col("raw_line") != "").withColumn("fields", fields)


def _validate_lines(chunks_df: DataFrame, null_token: str) -> DataFrame:
    """Parse non-empty data lines of files with a valid header into nine string columns and any reject ``reason``."""
    positions = {
        f"{name}_at": array_position("names", name).cast("int") - 1
        for name in RETURN_TYPES
    }
    valid_chunks_df = (
        chunks_df.withColumn("names", _lowercase_header_names())
        .filter(_has_required_columns(col("names")))
        .withColumns({"width": size("names"), **positions})
    )
    lines_df = explode_lines(
        valid_chunks_df, "file_id", "file_name", "width", *positions
    )
    parsed_df = _with_fields(lines_df.filter(col("line_no") > 1)).withColumns(
        {
            name: nullif(get("fields", f"{name}_at"), lit(null_token))
            for name in RETURN_TYPES
        }
    )
    reason = when(~array_size("fields").eqNullSafe(col("width")), "bad_fields")
    for name, dtype in RETURN_TYPES.items():
        if dtype != "string":
            reason = reason.when(~is_number(col(name), dtype), "bad_number")
    return parsed_df.withColumn("reason", reason)
