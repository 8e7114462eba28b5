"""Running loss and macro-averaged metrics for training runs, computed from a stream of logged logits."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, get, lit, struct

from tagloom.functions.arrays import posexplode_unfiltered
from tagloom.functions.labels import SUBJECT_CODES
from tagloom.functions.scores import cross_entropy, is_predicted
from tagloom.operators.metrics import (
    PHASE_KEYS,
    macro_averages,
    mean_loss,
    filter_valid_log_rows,
    true_labels,
)
from tagloom.runtime import Scratch, cached
from tagloom.sources import files
from tagloom.sources.versions import KeyedTable
from tagloom.streaming.runner import (
    StreamJob,
    StreamOptions,
    is_batch_applied,
    deduplicate_by_id,
)

# Each task builds a hash table from one label bucket and probes it with any number of log rows.
_ROWS_PER_BUCKET = 1 << 18
_MAX_BUCKETS = 100_000
_MAX_FILTER_IDS = 1000

_PHASE_SCHEMA = "run_name string, epoch int, phase string"
_TOTALS_SCHEMA = (
    f"{_PHASE_SCHEMA}, label_idx int, n bigint, tp bigint, fp bigint, fn bigint, "
    "loss_sum double, last_logged_at timestamp"
)
_METRICS_SCHEMA = (
    f"{_PHASE_SCHEMA}, n_rows bigint, last_logged_at timestamp, loss double, "
    "macro_precision double, macro_recall double, macro_f1 double"
)


def track_macro_metrics(
    examples: DataFrame,
    input_folder: str,
    output_folder: str,
    n_labels: int = len(SUBJECT_CODES),
    options: StreamOptions = StreamOptions(),
) -> StreamJob:
    """Maintain ``metrics`` for each run, epoch and phase, using the static ``examples`` as ground truth.

    The labels are written once, bucketed by id and without the texts. Each batch is shuffled to match the buckets, so
    the labels are never shuffled, sorted or broadcast, regardless of logging order. The stream itself only
    deduplicates rows, and each batch's counts are added to ``label_totals`` exactly once.
    """
    spark = examples.sparkSession
    labels_df = build_bucketed_labels(examples, n_labels)
    label_keys = [*PHASE_KEYS, "label_idx"]
    totals = KeyedTable(
        spark, files.join(output_folder, "label_totals"), _TOTALS_SCHEMA, label_keys
    )
    metrics = KeyedTable(
        spark, files.join(output_folder, "metrics"), _METRICS_SCHEMA, PHASE_KEYS
    )
    latest = F.max("last_logged_at").alias("last_logged_at")

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Deduplication state is committed only when the batch is fully consumed, which a join does not guarantee.
            if batch_df.count() and not is_batch_applied(totals, batch_id):
                deltas = compute_batch_totals(batch_df, labels_df, n_labels)
                sums = [
                    F.sum(name).alias(name)
                    for name in ("n", "tp", "fp", "fn", "loss_sum")
                ]
                totals.replace(
                    totals.read()
                    .unionByName(deltas)
                    .groupBy(*label_keys)
                    .agg(*sums, latest),
                    batch_id=batch_id,
                )
        metric_exprs = (
            F.max("n").alias("n_rows"),
            latest,
            mean_loss(),
            *macro_averages(),
        )
        metrics.upsert(totals.read().groupBy(*PHASE_KEYS).agg(*metric_exprs))

    source = options.open(spark, input_folder, "logit_log")
    log_df = deduplicate_by_id(filter_valid_log_rows(source.rows, n_labels), "log_id")
    return source.run(
        log_df.writeStream.foreachBatch(apply_batch), output_folder, metrics.read
    )


def build_bucketed_labels(
    examples: DataFrame, n_labels: int = len(SUBJECT_CODES)
) -> DataFrame:
    """Stage the ``labels`` of valid examples, bucketed by ``example_id``, for the lifetime of the application."""
    spark = examples.sparkSession
    n_buckets = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(examples.count() / _ROWS_PER_BUCKET),
    )
    scratch = Scratch(spark, "true-labels")
    return scratch.stage_bucketed(
        true_labels(examples, n_labels), "example_id", min(n_buckets, _MAX_BUCKETS)
    )


def compute_batch_totals(
    log_df: DataFrame, labels_df: DataFrame, n_labels: int = len(SUBJECT_CODES)
) -> DataFrame:
    """Aggregate valid log rows into totals per phase and label. ``labels_df`` comes from ``build_bucketed_labels``.

    Each example's rows are pre-aggregated for both label values before the shuffle, so a hot key cannot skew a bucket.
    A batch with few examples uses bucket pruning; otherwise all labels are scanned without a shuffle.
    """

    def aggregate_logit(logit: Column) -> Column:
        losses = array(*[F.sum(cross_entropy(logit, lit(y_true))) for y_true in (0, 1)])
        return struct(
            count_if(is_predicted(logit)).alias("n_yes"), losses.alias("losses")
        )

    per_example = log_df.groupBy(*PHASE_KEYS, "example_id").agg(
        count("*").alias("n"),
        F.max("logged_at").alias("logged_at"),
        array(
            *[
                aggregate_logit(get("logits", label_idx))
                for label_idx in range(n_labels)
            ]
        ).alias("tallies"),
    )
    ids = (
        log_df.select("example_id")
        .dropna()
        .distinct()
        .limit(_MAX_FILTER_IDS + 1)
        .toArrow()["example_id"]
        .to_pylist()
    )
    if 0 < len(ids) <= _MAX_FILTER_IDS:
        labels_df = labels_df.filter(f"example_id IN ({', '.join(map(str, ids))})")

    y_true = get("labels", "label_idx")
    n_predicted = col("tally.n_yes")
    return (
        per_example.join(labels_df.hint("shuffle_hash"), "example_id")
        .select(
            *PHASE_KEYS,
            "n",
            "logged_at",
            "labels",
            posexplode_unfiltered("tallies").alias("label_idx", "tally"),
        )
        .groupBy(*PHASE_KEYS, "label_idx")
        .agg(
            F.sum("n").alias("n"),
            F.sum(n_predicted * y_true).alias("tp"),
            F.sum(n_predicted * (1 - y_true)).alias("fp"),
            F.sum((col("n") - n_predicted) * y_true).alias("fn"),
            F.sum(get("tally.losses", y_true)).alias("loss_sum"),
            F.max("logged_at").alias("last_logged_at"),
        )
    )
