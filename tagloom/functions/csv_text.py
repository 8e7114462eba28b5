"""Column expressions for parsing raw CSV text into records and fields.

Spark's CSV reader cannot number a file's records or detect a record truncated inside a quoted field,
and quarantining requires both. These expressions preserve every record exactly as it was delivered.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    when,
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_INSIDE_QUOTES = r'(?>[^"]*)(?:""(?>[^"]*))*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+(?>[^,\r\n]*)'
RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"

_INTEGER = r"\A[+-]?[0-9]++\z"
_SHORT_INTEGER = r"\A[+-]?[0-9]{1,18}\z"
_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_records(csv_text: Column) -> Column:
    """Split CSV text into records at unquoted line breaks, including the header and skipping empty lines."""
    content = when(
        csv_text.startswith(_BYTE_ORDER_MARK), substr(csv_text, lit(2))
    ).otherwise(csv_text)
    return regexp_extract_all(content, lit(RECORD), 0)


def raw_fields(record: Column | str) -> Column:
    """Split a record into fields, preserving their quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)


def has_unclosed_quote(raw_field: Column) -> Column:
    """Check whether a quoted field is missing its closing quote."""
    return raw_field.rlike(rf'\A"{_INSIDE_QUOTES}\z')


def field_value(raw_field: Column) -> Column:
    """Unquote a field without trimming it, returning null if empty. Text after the closing quote is preserved."""
    unescaped = replace(
        regexp_extract(raw_field, rf'\A"({_INSIDE_QUOTES})', 1), lit('""'), lit('"')
    )
    suffix = regexp_replace(raw_field, rf'\A"{_INSIDE_QUOTES}"?', "")
    value = when(raw_field.startswith('"'), concat(unescaped, suffix)).otherwise(
        raw_field
    )
    return when(~raw_field.isin("", '"', '""'), value)


def to_integer(value: Column, kind: str) -> Column:
    """Cast optionally signed ASCII digits to type ``kind``. Return null for any other input or on overflow."""
    return when(value.rlike(_INTEGER), value.try_cast(kind))


def to_whole_number(value: Column, kind: str) -> Column:
    """Like ``to_integer``, but also accept 7.0, which is how DataFrame libraries write 7 in a column with nulls."""
    return regexp_extract(value, r"\A([+-]?[0-9]++)(?:\.0)?\z", 1).try_cast(kind)


def looks_like_integer(value: Column) -> Column:
    """Check whether a value is an integer of at most 18 digits, which always fits in a bigint."""
    return value.rlike(_SHORT_INTEGER)


def looks_like_number(value: Column) -> Column:
    """Check whether a value is a decimal number, with an optional decimal point and exponent."""
    return value.rlike(_NUMBER)
