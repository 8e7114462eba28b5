"""Conversions between label formats: list literals, codes, multi-hot vectors and vector strings.

Values are parsed with regular expressions and never evaluated as code. The patterns use possessive
quantifiers, so they run in linear time and constant stack space on lists of any length.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    concat,
    from_json,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_like,
    sort_array,
    substring_index,
    transform,
    when,
    zip_with,
)

# The top-level subject codes, in the order that label vectors and logits use by default.
SUBJECT_CODES = (
    "A",
    "B",
    "C",
    "D",
    "E",
    "F",
    "G",
    "H",
    "I",
    "J",
    "K",
    "L",
    "M",
    "N",
    "Z",
)

_QUOTED_NAME = r"""(?:'[^'\\\r\n]*+'|"[^"\\\r\n]*+")"""
_LIST_LITERAL = rf"\A *+\[ *+(?:{_QUOTED_NAME} *+(?:, *+{_QUOTED_NAME} *+)*+)?+\] *+\z"
_BETWEEN_QUOTES = r"""['"]((?<=')[^']*|[^"]*)['"]"""


def is_label_list(cell: Column | str) -> Column:
    """Check whether ``cell`` is a list literal of quoted names, like ``['Maladies [C]']``. False for null."""
    return coalesce(regexp_like(cell, lit(_LIST_LITERAL)), lit(False))


def parse_label_names(cell: Column | str) -> Column:
    """Extract label names from a value validated by ``is_label_list``, preserving order and duplicates."""
    return regexp_extract_all(cell, lit(_BETWEEN_QUOTES), 1)


def label_names(cell: Column | str) -> Column:
    """Parse the label names in ``cell``, returning null if it is not a valid list literal."""
    return when(is_label_list(cell), parse_label_names(cell))


def name_code(name: Column | str) -> Column:
    """Extract the code after a name's last ``[``, dropping the final character: ``C`` for ``Maladies [C]``."""
    suffix = substring_index(name, "[", -1)
    return left(suffix, length(suffix) - 1)


def name_codes(names: Column | str) -> Column:
    """Extract the code from each label name."""
    return transform(names, name_code)


def code_set(names: Column | str) -> Column:
    """Return the distinct codes of the label names in ascending order."""
    return sort_array(array_distinct(name_codes(names)))


def join_codes(codes: Column | str) -> Column:
    """Join codes with commas, like ``A,C``. An empty array yields an empty string."""
    return array_join(codes, ",")


def code_array(code_order: Sequence[str]) -> Column:
    """Build a constant array from ``code_order`` using a single literal, regardless of the number of codes."""
    return from_json(lit(json.dumps(list(code_order))), "array<string>")


def multi_hot(codes: Column | str, code_order: Sequence[str]) -> Column:
    """Multi-hot encode ``codes`` in ``code_order``. The expression size is independent of the number of codes."""

    def encode(row_codes: Column) -> Column:
        return transform(
            code_array(code_order),
            lambda code: array_contains(row_codes, code).cast("int"),
        )

    # Bind ``codes`` to a lambda variable so it is evaluated once per row instead of once per bit.
    return transform(array(codes), encode)[0]


def multi_hot_to_codes(bits: Column | str, code_order: Sequence[str]) -> Column:
    """Return the codes in ``code_order`` whose bit is 1. This is the inverse of ``multi_hot``."""
    return array_compact(
        zip_with(bits, code_array(code_order), lambda bit, code: when(bit == 1, code))
    )


def decode_labels(bits: Column | str, code_order: Sequence[str]) -> Column:
    """Decode a multi-hot vector into comma-separated codes in ``code_order``."""
    return join_codes(multi_hot_to_codes(bits, code_order))


def print_names(names: Column | str) -> Column:
    """Format label names as a list literal that ``label_names`` can parse."""

    def quote_name(name: Column) -> Column:
        quote = when(name.contains("'"), '"').otherwise("'")
        return concat(quote, name, quote)

    return concat(lit("["), array_join(transform(names, quote_name), ", "), lit("]"))


def print_label_vector(bits: Column) -> Column:
    """Format a multi-hot vector of any length as a single-line string, like ``[0 1 0]``."""
    return concat(lit("["), array_join(bits.cast("array<string>"), " "), lit("]"))


def is_label_vector(cell: Column | str, n_labels: int) -> Column:
    """Check whether ``cell`` has exactly ``n_labels`` whitespace-separated bits, ignoring surrounding ``'[]``."""
    bits_pattern = rf"[01](?:\s++[01]){{{n_labels - 1}}}+" if n_labels else ""
    pattern = rf"(?U)\A['\[\]]*+\s*+{bits_pattern}\s*+['\[\]]*+\z"
    return coalesce(regexp_like(cell, lit(pattern)), lit(False))


def vector_bits(cell: Column | str) -> Column:
    """Parse a vector string validated by ``is_label_vector`` into an array of bits."""
    return regexp_extract_all(cell, lit("[01]"), 0).cast("array<int>")
