"""Parse raw CSV records into typed columns. Shared by deliveries, corpora and prepared splits."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    format_string,
    get,
    isnull,
    lit,
    rtrim,
    size,
    transform,
    when,
)

from tagloom.functions import csv_text
from tagloom.functions.arrays import with_pushdown_barrier


def with_fields(records: DataFrame, n_columns: int) -> DataFrame:
    """Split each ``raw_record`` into ``fields``, setting ``reason`` for an unclosed quote or a wrong field count."""
    raw_fields = col("raw_fields")
    reason = coalesce(
        when(
            csv_text.has_unclosed_quote(element_at(raw_fields, -1)),
            "ends inside a quote",
        ),
        when(
            size(raw_fields) != n_columns,
            format_string(f"has %d fields, not {n_columns}", size(raw_fields)),
        ),
    )
    return (
        records.withColumn("raw_fields", csv_text.raw_fields("raw_record"))
        .withColumns(
            {"fields": transform(raw_fields, csv_text.field_value), "reason": reason}
        )
        .drop("raw_fields")
    )


def with_typed_columns(
    records: DataFrame,
    schema: Mapping[str, str],
    to_number: Callable[[Column, str], Column] = csv_text.to_integer,
    null_markers: Sequence[str] = (),
    required: Collection[str] = (),
) -> DataFrame:
    """Replace ``fields`` with the ``schema`` columns, matched by position, and set ``reason`` if a cast fails.

    Fields matching one of the ``null_markers`` become null, which is an error only in ``required`` numeric columns.
    """
    columns, cast_errors = {}, []
    for index, (name, data_type) in enumerate(schema.items()):
        field = get("fields", index)
        columns[name] = field = (
            when(~field.isin(*null_markers), field) if null_markers else field
        )
        if data_type != "string":
            columns[name] = to_number(field, data_type)
            expects_value = lit(True) if name in required else field.isNotNull()
            cast_errors.append(
                when(expects_value & isnull(name), f"{name} is not of type {data_type}")
            )
    typed_df = records.withColumns(columns)
    return typed_df.withColumn(
        "reason", with_pushdown_barrier(coalesce("reason", *cast_errors))
    ).drop("fields")


def clear_raw_record_if_valid(records: DataFrame) -> DataFrame:
    """Set ``raw_record`` to null for records with no quarantine ``reason``.

    Trailing newlines are trimmed, because a record truncated inside a quote includes the file's final newline, if any.
    """
    return records.withColumn(
        "raw_record", when(col("reason").isNotNull(), rtrim("raw_record", lit("\r\n")))
    )
