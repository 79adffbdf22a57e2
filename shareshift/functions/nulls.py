"""Null predicates that, unlike ``dropna``, are pushed down to the Parquet scan."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def all_not_null(*columns: str) -> Column:
    return expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))
