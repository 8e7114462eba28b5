"""Row numbering and running totals over groups of any size.

A window over a whole group would run in one task. Instead, rows are range-partitioned into small
*buckets* along the sort order. Windows run within each bucket, and only the bucket totals pass
through a window over the whole group. Keys must not be null.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    floor,
    from_json,
    least,
    lit,
    log2,
    row_number,
    shiftright,
    signum,
    spark_partition_id,
    try_element_at,
    when,
    xxhash64,
)

from tagloom.runtime import materialize, shuffle_partitions

BUCKET_COL = "cell"

# The seed for shuffling and splitting a corpus.
DEFAULT_SEED = 42

_BUCKETS_PER_PARTITION = 8
_MAX_RANGE_BUCKETS = 10_000
# Exceeds the absolute exponent of any double, so the shifted logarithm is always positive.
_EXPONENT_SHIFT = 1100


def _bucket_count(spark: SparkSession) -> int:
    return _BUCKETS_PER_PARTITION * shuffle_partitions(spark)


def _as_non_nullable(bucket: Column) -> Column:
    """Make a join key non-nullable, since a null filter pushed to only one side of the join prevents shuffle reuse."""
    return coalesce(bucket, lit(0))


def seeded_hash(seed: int, namespace: str, *key_cols: Column | str) -> Column:
    """Hash the key columns to a pseudorandom bigint that, unlike ``rand``, is independent of partitioning and row order."""
    return xxhash64(lit(seed).cast("bigint"), lit(namespace), *key_cols)


def hash_bucket(spark: SparkSession, row_hash: Column) -> Column:
    """Bucket a ``seeded_hash`` value by its leading bits, which are uniformly distributed."""
    return shiftright(row_hash, 64 - _bucket_count(spark).bit_length())


def log_scale_bucket(value: Column, bits: int) -> Column:
    """Bucket numbers of unknown range on a log scale, with ``2 ** bits`` buckets per power of two."""
    magnitude = coalesce(log2(F.abs(value.cast("double"))) + _EXPONENT_SHIFT, lit(0.0))
    return _as_non_nullable(
        floor(signum(value) * least(magnitude, lit(2.0 * _EXPONENT_SHIFT)) * 2**bits)
    )


def compute_range_boundaries(df: DataFrame, column: str) -> list[float]:
    """Return bucket boundaries that give roughly equal row counts, regardless of the distribution of ``column``."""
    n_buckets = min(_bucket_count(df.sparkSession), _MAX_RANGE_BUCKETS)
    quantiles = df.approxQuantile(
        column, [bucket / n_buckets for bucket in range(1, n_buckets)], 0.5 / n_buckets
    )
    return sorted(set(quantiles))


def with_range_bucket(
    df: DataFrame, column: str, boundaries: Sequence[float]
) -> DataFrame:
    """Add ``BUCKET_COL`` as the number of boundaries at or below the value of ``column``, using binary search."""
    boundary_array = from_json(lit(json.dumps(list(boundaries))), "array<double>")
    strides = lit([2**bit for bit in range(len(boundaries).bit_length(), -1, -1)])

    def advance(bucket: Column, stride: Column) -> Column:
        return when(
            try_element_at(boundary_array, bucket + stride) <= col(column),
            bucket + stride,
        ).otherwise(bucket)

    return df.withColumn(
        BUCKET_COL, _as_non_nullable(aggregate(strides, lit(0), advance))
    )


def exclusive_running_sum(
    value: Column | str, keys: Sequence[str], order_by: Column | str
) -> Column:
    """Sum ``value`` over the preceding rows of each group. Groups must be small."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(preceding_window), lit(0))


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Replace ``BUCKET_COL`` with the zero-based ``position`` in each group. Buckets must ascend with ``order_by``."""
    bucket_counts = df.groupBy(*keys, BUCKET_COL).count()
    offsets = bucket_counts.select(
        *keys,
        BUCKET_COL,
        exclusive_running_sum("count", keys, BUCKET_COL).alias("rows_before"),
    )
    position_in_bucket = (
        row_number().over(Window.partitionBy(*keys, BUCKET_COL).orderBy(*order_by)) - 1
    )
    return (
        df.withColumn("position", position_in_bucket)
        .join(offsets, [*keys, BUCKET_COL])
        .withColumn("position", col("rows_before") + col("position"))
        .drop(BUCKET_COL, "rows_before")
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Column, value_cols: Sequence[str]
) -> DataFrame:
    """Add the inclusive running sum ``running_x`` and the group total ``total_x`` for each value column ``x``."""
    bucket_totals = df.groupBy(*keys, BUCKET_COL).agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    offsets = bucket_totals.select(
        *keys,
        BUCKET_COL,
        *[
            exclusive_running_sum(name, keys, BUCKET_COL).alias(f"before_{name}")
            for name in value_cols
        ],
        *[
            F.sum(name).over(Window.partitionBy(*keys)).alias(f"total_{name}")
            for name in value_cols
        ],
    )
    running_window = (
        Window.partitionBy(*keys, BUCKET_COL)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.join(offsets, [*keys, BUCKET_COL])
        .withColumns(
            {
                f"running_{name}": col(f"before_{name}")
                + F.sum(name).over(running_window)
                for name in value_cols
            }
        )
        .drop(BUCKET_COL, *[f"before_{name}" for name in value_cols])
    )


def seeded_shuffle(
    df: DataFrame,
    id_col: str = "row_id",
    seed: int = DEFAULT_SEED,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each row's ``position`` in a reproducible random order, independent for each ``within`` group."""
    row_hash = seeded_hash(seed, "shuffle", *within, id_col)
    return with_position(
        df.withColumn(BUCKET_COL, hash_bucket(df.sparkSession, row_hash)),
        within,
        [row_hash, id_col],
    )


def random_holdout(
    df: DataFrame, percent: int, id_col: str = "row_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each row's id and ``side``, holding out ``percent`` of the rows (to within one row), sampled by id only."""
    is_held_out = col("position") * percent % 100 >= 100 - percent
    split_name = when(is_held_out, "holdout").otherwise("train")
    return seeded_shuffle(df.select(id_col), id_col, seed).select(
        id_col, split_name.alias("side")
    )


def with_position_by_id(df: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Add a consecutive ``position`` in ascending id order, even if the ids have gaps."""
    return with_position(
        with_range_bucket(df, id_col, compute_range_boundaries(df, id_col)),
        [],
        [id_col],
    )


def with_sorted_buckets(df: DataFrame, *columns: str) -> DataFrame:
    """Add ``BUCKET_COL`` by range-partitioning on columns of any type, and materialize to keep the buckets stable."""
    partitioned_df = df.repartitionByRange(
        shuffle_partitions(df.sparkSession), *columns
    )
    return materialize(partitioned_df.withColumn(BUCKET_COL, spark_partition_id()))


def with_position_by_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Add each row's ``position``, ordered by columns of any type."""
    return with_position(with_sorted_buckets(df, *columns), [], columns)
