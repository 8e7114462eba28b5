"""Exact percentiles from value counts.

Spark's built-in ``percentile`` collects all distinct values in one task. This module refines a histogram
instead: each step counts the values in finer buckets and keeps the bucket containing the target rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, least, lit, when

from tagloom.operators.ranking import (
    BUCKET_COL,
    log_scale_bucket,
    exclusive_running_sum,
)

# These steps limit each window partition to a few million rows, for any finite doubles.
DEFAULT_REFINEMENT_STEPS = (8, 30)

# Lower cardinality needs fewer steps, since a window partition has at most one row per distinct value.
_STEPS_BY_MAX_CARDINALITY = {100_000: (), 4_000_000: (10,)}


def choose_refinement_steps(n_distinct: int) -> Sequence[int]:
    """Return the ``steps`` that ``exact_percentiles`` needs for the given cardinality."""
    return next(
        (
            steps
            for limit, steps in _STEPS_BY_MAX_CARDINALITY.items()
            if n_distinct <= limit
        ),
        DEFAULT_REFINEMENT_STEPS,
    )


def exact_percentiles(
    value_counts: DataFrame,
    percents: Sequence[int],
    keys: Sequence[str] = (),
    steps: Sequence[int] = DEFAULT_REFINEMENT_STEPS,
) -> DataFrame:
    """Return one row per group with a linearly interpolated column, such as ``p50``, for each percentile.

    ``value_counts`` contains ``keys``, a non-null ``value`` and its row count ``n``. ``steps`` gives the bucket
    resolution, in bits, of each refinement step; low-cardinality input needs none. The number of groups must be
    small, such as one per table column, because two rows per group and percentile are broadcast. Without ``keys``
    the result always has one row, with nulls if there are no values.
    """
    bucket_exprs = [log_scale_bucket(col("value"), bits) for bits in steps] + [
        col("value")
    ]
    target_keys = [*keys, "pct", "is_upper", "hundredths"]

    rank_buckets = _locate_rank_bucket(
        _with_target_ranks(
            value_counts.withColumn(BUCKET_COL, bucket_exprs[0]), percents, keys
        ),
        target_keys,
    )
    for coarse, fine in zip(bucket_exprs, bucket_exprs[1:]):
        candidates = (
            value_counts.withColumn(BUCKET_COL, coarse)
            .join(broadcast(rank_buckets), [*keys, BUCKET_COL])
            .withColumn(BUCKET_COL, fine)
        )
        bucket_counts = candidates.groupBy(*target_keys, "rank", BUCKET_COL).agg(
            F.sum("n").alias("n")
        )
        rank_buckets = _locate_rank_bucket(
            bucket_counts.withColumn(
                "before", exclusive_running_sum("n", target_keys, BUCKET_COL)
            ),
            target_keys,
        )

    interpolated_df = rank_buckets.groupBy(*keys, "pct").agg(
        expr(
            f"min({BUCKET_COL}) + (max({BUCKET_COL}) - min({BUCKET_COL})) * double(max(hundredths)) / 100"
        ).alias("value")
    )
    percentile_cols = [
        F.max(when(col("pct") == pct, col("value"))).alias(f"p{pct}")
        for pct in percents
    ]
    return interpolated_df.groupBy(*keys).agg(*percentile_cols)


def _with_target_ranks(
    value_counts: DataFrame, percents: Sequence[int], keys: Sequence[str]
) -> DataFrame:
    """Pair every bucket with the zero-based lower and upper ranks of each percentile."""
    max_rank = F.sum("n").over(Window.partitionBy(*keys)) - 1
    scaled_rank = col("last") * col("pct")
    return (
        value_counts.groupBy(*keys, BUCKET_COL)
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {"before": exclusive_running_sum("n", keys, BUCKET_COL), "last": max_rank}
        )
        .withColumn("pct", explode(lit(list(percents))))
        .withColumn("is_upper", explode(lit([0, 1])))
        .withColumn("hundredths", scaled_rank % 100)
        .withColumn("rank", least(expr("last * pct div 100 + is_upper"), col("last")))
    )


def _locate_rank_bucket(buckets: DataFrame, target_keys: Sequence[str]) -> DataFrame:
    """Select the bucket containing each target rank, and make the rank relative to the start of that bucket."""
    rank_in_bucket = col("rank") - col("before")
    return buckets.filter((rank_in_bucket >= 0) & (rank_in_bucket < col("n"))).select(
        *target_keys, BUCKET_COL, rank_in_bucket.alias("rank")
    )
