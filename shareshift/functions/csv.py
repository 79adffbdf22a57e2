"""Strict RFC 4180 field parsing, one record per line.

Spark's CSV reader maps columns by position across files, repairs malformed quoting and reads
empty fields as nulls. Ingestion must instead map each file's columns by its header and account
for every line, so it splits lines into fields with these expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)

NULL_TOKEN = "NA"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
FIELD_PATTERN = r'(?:"([^"]*+(?:""[^"]*+)*+)"|([^",]*+))'
RECORD_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"

# Valid string formats for each numeric type; the digit limits prevent overflow.
NUMBER_PATTERNS = {
    "int": r"\A-?[0-9]{1,9}\z",
    "bigint": r"\A-?[0-9]{1,18}\z",
    "double": r"\A-?[0-9]++(?:\.[0-9]++)?\z",
}


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Return null if the line is empty or its quoting is malformed."""
    # Fields never contain a line feed, so it can safely replace the comma as the delimiter.
    delimited = regexp_replace(concat(lit(","), line), f",{FIELD_PATTERN}", "\n$1$2")
    unquoted = replace(substr(delimited, lit(2)), lit('""'), lit('"'))
    return (
        when(line == "", None)
        .when(~line.contains('"'), split(line, ","))
        .when(line.rlike(RECORD_PATTERN), split(unquoted, "\n"))
    )


def is_number(text: Column, data_type: str) -> Column:
    return text.rlike(NUMBER_PATTERNS[data_type])
