"""Strict parsing of raw input text.

Spark's casts trim spaces, round extra decimal places and accept `1e3` or `2025-3-7`. Ingestion must not silently coerce
values, so a string is cast only if it fully matches the format allowed for its type.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    translate,
    trim,
    when,
)
from pyspark.sql.types import DataType

from ordermill.schema import BIGINT, DATE, INT, MONEY, TEXT

_TYPE_PATTERNS = {
    BIGINT: r"-?[0-9]+",
    INT: r"-?[0-9]+",
    MONEY: r"-?[0-9]+(?:[.][0-9]{1,2})?",
    DATE: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}

# Matches one CSV field and its trailing comma. Possessive quantifiers avoid regex recursion on long fields.
_CSV_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def parse_text(text: Column, data_type: DataType) -> Column:
    """Parse `text` as `data_type`, returning null if it is empty, malformed or out of range."""
    if data_type == TEXT:
        return when(text != "", text)
    return when(
        text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )


def cast_lossless(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast `value` to `target_type`, returning null if the cast is lossy, such as 1.5 to an integer."""
    converted = value.try_cast(target_type)
    return when(converted.try_cast(source_type) == value, converted)


def trim_and_lower(text: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters. Other letters are unchanged because their casing is locale-dependent."""
    return translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)


def split_csv_record(record: Column) -> Column:
    """Split one CSV record into an array of fields, preserving quotes.

    `from_csv` is unsuitable when headers vary by row: it requires a fixed schema and does not report the field count.
    """
    quoted = regexp_extract_all(concat(record, lit(",")), lit(_CSV_FIELD), 1)
    return when(record.contains('"'), quoted).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a CSV field and unescape doubled quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)
