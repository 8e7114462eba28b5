"""Approximate frequent items (heavy hitters) of a high-cardinality column.

Exact counting would shuffle every distinct value. Instead, each task builds a fixed-size, mergeable sketch
(Spark's built-in frequent-items sketch, from Anderson et al., 2017), and only the sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    pmod,
    spark_partition_id,
)

from tagloom.runtime import shuffle_partitions

# Sketches are merged in two stages, so that the final task receives at most this many.
_FINAL_MERGE_SIZE = 1024


def frequent_values(
    df: DataFrame, column: str, inverse_support: int, inverse_error: int | None = None
) -> DataFrame:
    """Return the values of ``column`` in at least ``1 / inverse_support`` of the rows, with an estimated ``count``.

    For N rows, estimates never undercount and overcount by at most ``N / inverse_error`` (default: half the threshold).
    Values below the threshold by less than that may also be returned. With few distinct values, all counts are exact.
    """
    # A sketch tracking k items has an error of at most 2.625 N / k, regardless of merge order.
    max_items = lit(4 * (inverse_error or 2 * inverse_support))
    merge_bucket = pmod(
        spark_partition_id(),
        lit(min(shuffle_partitions(df.sparkSession), _FINAL_MERGE_SIZE)),
    )
    return (
        df.select(column, merge_bucket.alias("share"))
        .groupBy("share")
        .agg(
            call_function("approx_top_k_accumulate", column, max_items).alias("sketch"),
            count("*").alias("n"),
        )
        # Without a grouping key, even empty partitions would have to emit a sketch, which fails in Spark.
        .groupBy(lit("all"))
        .agg(
            call_function("approx_top_k_combine", "sketch", max_items).alias("sketch"),
            F.sum("n").alias("n"),
        )
        .select(
            inline(call_function("approx_top_k_estimate", "sketch", max_items)), "n"
        )
        .filter(col("count") * inverse_support >= col("n"))
        .select(col("item").alias(column), "count")
    )
