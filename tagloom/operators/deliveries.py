"""Parsing of deliveries: CSV files of raw records, stored one file per row as ``file_id`` and ``csv_text``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, posexplode, when

from tagloom.functions import csv_text
from tagloom.operators.records import (
    clear_raw_record_if_valid,
    with_fields,
    with_typed_columns,
)
from tagloom.runtime import create_summary_frame
from tagloom.sources.tables import RECORD_COLUMNS

DELIVERY_ORDER = ("file_id", "record_no")


def cut_records(deliveries_df: DataFrame) -> DataFrame:
    """Split files into one row per record, skipping the header, with ``record_no``, ``raw_record`` and ``fields``.

    ``reason`` explains why a record is malformed, and is null for well-formed records.
    """
    exploded_records = posexplode(csv_text.split_records(col("csv_text"))).alias(
        "record_no", "raw_record"
    )
    return with_fields(
        deliveries_df.select("file_id", exploded_records).filter(col("record_no") > 0),
        len(RECORD_COLUMNS),
    )


def parse_records(deliveries_df: DataFrame) -> DataFrame:
    """Parse each record into typed columns, setting ``reason`` if it is malformed or a value does not fit its type."""
    return with_typed_columns(cut_records(deliveries_df), RECORD_COLUMNS)


def typed_records(raw: DataFrame) -> DataFrame:
    """Like ``parse_records``, but for one ``raw_record`` per row. Only invalid rows retain their ``raw_record``."""
    return clear_raw_record_if_valid(
        with_typed_columns(with_fields(raw, len(RECORD_COLUMNS)), RECORD_COLUMNS)
    )


def ok_records(records_df: DataFrame) -> DataFrame:
    """Return the valid records from ``parse_records`` with their typed columns."""
    return records_df.filter(col("reason").isNull()).select(
        *DELIVERY_ORDER, *RECORD_COLUMNS
    )


def bad_records(records_df: DataFrame) -> DataFrame:
    """Return the records rejected by ``parse_records`` with their raw text and rejection reason."""
    return records_df.filter(col("reason").isNotNull()).select(
        *DELIVERY_ORDER, "reason", "raw_record"
    )


def infer_column_types(deliveries_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits every value of each column, using all well-formed records."""
    value = col("value")
    counts_df = (
        cut_records(deliveries_df)
        .select(
            posexplode(when(col("reason").isNull(), col("fields"))).alias(
                "position", "value"
            )
        )
        .groupBy("position")
        .agg(
            count(value).alias("n_values"),
            count_if(csv_text.looks_like_integer(value)).alias("n_integers"),
            count_if(csv_text.looks_like_number(value)).alias("n_numbers"),
        )
    )
    n_values = col("n_values")
    inferred_type = (
        when(n_values == 0, "string")
        .when(n_values == col("n_integers"), "bigint")
        .when(n_values == col("n_numbers"), "double")
        .otherwise("string")
    )
    columns_df = create_summary_frame(
        deliveries_df.sparkSession,
        enumerate(RECORD_COLUMNS),
        "position int, column_name string",
    )
    return (
        columns_df.join(counts_df, "position", "left")
        .fillna(0)
        .select(
            "position",
            "column_name",
            inferred_type.alias("inferred_type"),
            "n_values",
            "n_integers",
            "n_numbers",
        )
    )
