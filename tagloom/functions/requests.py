"""Parsing and validation of prediction requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    transform,
    when,
    xxhash64,
)

OK, EMPTY, MISSING = "ok", "empty", "missing"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def request_text(body: Column | str) -> Column:
    """Extract the top-level string field ``texts`` from a strict JSON object, or return null.

    ``from_json`` alone would ignore trailing text and coerce numbers to strings. The body is therefore
    parsed as the first element of a two-element array, followed by a sentinel (``seal``) holding the
    body's hash. The sentinel is in the expected position only if the body is exactly one JSON value.
    Parsing ``texts`` as a variant preserves its type.
    """
    sentinel = xxhash64(body)
    wrapped_body = concat(
        lit("["), body, lit(',{"seal":'), sentinel.cast("string"), lit("}]")
    )
    items = from_json(
        wrapped_body, "array<struct<texts: variant, seal: bigint>>", _STRICT_JSON
    )

    def extract_text(parsed: Column) -> Column:
        is_single_value = (size(parsed) == 2) & (get(parsed, 1)["seal"] == sentinel)
        texts_field = get(parsed, 0)["texts"]
        return when(
            is_single_value & (schema_of_variant(texts_field) == "STRING"),
            texts_field.cast("string"),
        )

    # Bind the result to a lambda variable so each body is parsed once, however often it is referenced.
    return transform(array(items), extract_text)[0]


def text_status(text: Column) -> Column:
    """Return ``missing`` for null, ``empty`` for an empty string, and ``ok`` otherwise, even if only whitespace."""
    return when(text.isNull(), MISSING).when(text == "", EMPTY).otherwise(OK)
