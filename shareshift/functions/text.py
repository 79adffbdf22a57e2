"""String formatting for reports. Null inputs produce null outputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    element_at,
    format_number,
    format_string,
    initcap,
    lit,
    regexp_extract_all,
    replace,
    size,
    transform,
    when,
)

UNKNOWN = "Unknown"
NOT_AVAILABLE = "N/A"


def coalesce_unknown(name: Column) -> Column:
    return coalesce(name, lit(UNKNOWN))


def title_case(name: Column) -> Column:
    """Capitalise every run of letters: ``Miami-Dade``, ``O'Brien``, ``Doña Ana``."""
    tokens = regexp_extract_all(name, lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(tokens, initcap), "")


def signed_percent(value: Column) -> Column:
    """Format a percentage with a sign and two decimals: ``+5.10%``, ``-1.20%``."""
    return when(value.isNotNull(), format_string("%+.2f%%", value))


def short_percent(value: Column, signed: bool = False) -> Column:
    """Format a percentage in fixed-point notation, dropping the second decimal if zero: ``50.0%``, ``46.67%``."""
    formatted = format_string("%+.2f%%" if signed else "%.2f%%", value)
    return when(value.isNotNull(), replace(formatted, lit("0%"), lit("%")))


def thousands(count: Column) -> Column:
    """Format an integer with thousands separators: ``-1,234,567``."""
    return format_number(count, 0)


def format_k_of_n(k: Column, n: Column) -> Column:
    return format_string("%d of %d", k, n)


def prose_list(items: Column) -> Column:
    """Join an array of strings as ``x``, ``x and y`` or ``x, y, and z``."""
    n = size(items)
    long_form = concat(
        array_join(F.slice(items, 1, n - 1), ", "), lit(", and "), element_at(items, -1)
    )
    return when(n > 2, long_form).otherwise(array_join(items, " and "))
