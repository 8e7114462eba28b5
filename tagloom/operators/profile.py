"""Table profiling: shape, null counts, distinct counts, numeric summaries and per-source statistics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    get,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnan,
    isnotnull,
    lit,
    min_by,
    posexplode,
    stddev_samp,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tagloom.functions.labels import is_label_list
from tagloom.functions.text import text_digest, word_count
from tagloom.operators.quantiles import exact_percentiles, choose_refinement_steps
from tagloom.runtime import materialize, create_summary_frame

# 65,536 registers give a standard error of 0.4%.
_SKETCH_BITS = 16


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], build_aggs: Callable[[str], list[Column]]
) -> DataFrame:
    """Compute the aggregates ``build_aggs(column)`` for all columns in a single pass."""
    column_stats = [
        struct(lit(name).alias("column_name"), *build_aggs(name)) for name in columns
    ]
    return df.agg(array(*column_stats).alias("rows")).select(inline("rows"))


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_columns``."""
    return df.agg(count("*").alias("n_rows"), lit(len(df.columns)).alias("n_columns"))


def column_info(df: DataFrame) -> DataFrame:
    """Return the position, data type, non-null count and null count of each column."""
    names, types = zip(*df.dtypes)
    counts = df.agg(
        count("*").alias("n_rows"), array(*map(count, names)).alias("filled")
    )
    return counts.select(
        "n_rows", posexplode("filled").alias("position", "n_non_null")
    ).select(
        get(lit(list(names)), "position").alias("column_name"),
        "position",
        get(lit(list(types)), "position").alias("data_type"),
        "n_non_null",
        (col("n_rows") - col("n_non_null")).alias("n_null"),
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact number of distinct non-null values in each text column."""
    digests = df.select(
        *[when(isnotnull(name), text_digest(name)).alias(name) for name in columns]
    )
    return _aggregate_per_column(
        digests, columns, lambda name: [count_distinct(name).alias("n_distinct")]
    )


def approx_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate ``distinct_counts`` with HyperLogLog sketches to avoid shuffling the values."""

    def build_aggs(name: str) -> list[Column]:
        # Hash the values first, because the sketch skips empty strings.
        sketch = hll_sketch_agg(
            when(col(name).isNotNull(), xxhash64(name)), _SKETCH_BITS
        )
        return [
            count(name).alias("n_non_null"),
            hll_sketch_estimate(sketch).alias("n_distinct"),
        ]

    return _aggregate_per_column(df, columns, build_aggs)


def describe_numeric(df: DataFrame) -> DataFrame:
    """Return count, mean, sample stddev, min, max and exact quartiles per numeric column, ignoring null and NaN."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    unpivot_expr = posexplode(
        array(*[col(name).cast("double") for name in numeric_cols])
    ).alias("place", "value")
    values = df.select(unpivot_expr).filter(col("value").isNotNull() & ~isnan("value"))

    moments = values.groupBy("place").agg(
        count("*").alias("n"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("std"),
    )
    value_counts = materialize(
        values.groupBy("place", "value").agg(count("*").alias("n"))
    )
    percentiles = exact_percentiles(
        value_counts,
        [0, 25, 50, 75, 100],
        ["place"],
        choose_refinement_steps(value_counts.count()),
    )
    return (
        create_summary_frame(
            df.sparkSession, enumerate(numeric_cols), "place int, column_name string"
        )
        .join(moments.join(percentiles, "place"), "place", "left")
        .fillna({"n": 0})
        .withColumnsRenamed({"p0": "min_value", "p100": "max_value"})
        .drop("place")
    )


def profile_sources(
    articles: DataFrame,
    source_col: str = "journal",
    text_col: str = "abstract_text",
    id_col: str = "row_id",
    list_col: str = "meshroot",
) -> DataFrame:
    """Return row and distinct text counts per source, plus rows, invalid lists and mean word count after deduplication.

    A single aggregation uses two grouping sets. Grouping by text finds the row that survives deduplication
    across all sources (the lowest id); grouping by text and source finds each source's distinct texts.
    """
    hashed_df = articles.select(
        id_col,
        source_col,
        text_digest(text_col).alias("digest"),
        struct(
            col(source_col).alias("source"), is_label_list(list_col).alias("has_list")
        ).alias("row"),
        word_count(text_col).alias("n_words"),
    )
    grouped_df = hashed_df.groupingSets(
        [["digest"], ["digest", source_col]], "digest", source_col
    ).agg(
        (grouping(source_col) == 1).alias("is_kept"),
        count("*").alias("n_rows"),
        min_by("row", id_col).alias("first"),
        F.max("n_words").alias("n_words"),
    )
    is_kept = col("is_kept")
    n_words = col("n_words")
    return grouped_df.groupBy(col("first.source").alias(source_col)).agg(
        F.sum(when(~is_kept, col("n_rows"))).alias("n_rows"),
        count_if(~is_kept & n_words.isNotNull()).alias("n_texts"),
        count_if(is_kept).alias("n_kept"),
        count_if(is_kept & ~col("first.has_list")).alias("n_bad_lists"),
        avg(when(is_kept, n_words)).alias("mean_words"),
    )
