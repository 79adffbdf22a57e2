"""Schema of the raw election returns."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Columns required by the marts and their declared types. Sources may have extra columns.
RETURN_TYPES = {
    "year": "int",
    "state": "string",
    "state_po": "string",
    "county_name": "string",
    "candidate": "string",
    "party": "string",
    "mode": "string",
    "candidatevotes": "bigint",
    "totalvotes": "bigint",
}


def require_return_columns(returns_df: DataFrame) -> None:
    """Fail fast with a ``ValueError`` listing all missing required columns, if any."""
    present = {column.lower() for column in returns_df.columns}
    missing = [column for column in RETURN_TYPES if column not in present]
    if missing:
        raise ValueError(f"the raw returns lack the columns: {', '.join(missing)}")
