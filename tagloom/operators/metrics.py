"""Losses and macro metrics for scored examples.

A *scored* DataFrame has ``logits`` and ``labels`` arrays in the same code order. Scores are first
aggregated into counts per group and label, which are additive across tasks and micro-batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    get,
    lit,
    row_number,
    try_divide,
    when,
    zip_with,
)

from tagloom.functions.arrays import posexplode_unfiltered
from tagloom.functions.labels import (
    SUBJECT_CODES,
    code_array,
    decode_labels,
    vector_bits,
)
from tagloom.functions.scores import (
    DEFAULT_THRESHOLD,
    cross_entropy,
    decisions,
    is_finite_vector,
    is_predicted,
    mean_cross_entropy,
)
from tagloom.operators.examples import TRAIN, VAL, is_valid_example

EPOCH_KEYS = ("run_name", "epoch")
PHASE_KEYS = (*EPOCH_KEYS, "phase")

# Scores equal to this many decimals count as ties, so floating-point summation order cannot affect rankings.
TIE_DECIMALS = 9


def filter_valid_log_rows(
    log_df: DataFrame, n_labels: int = len(SUBJECT_CODES)
) -> DataFrame:
    """Return the rows of a logit log that have exactly ``n_labels`` finite logits."""
    return log_df.filter(is_finite_vector("logits", n_labels))


def true_labels(
    examples_df: DataFrame, n_labels: int = len(SUBJECT_CODES)
) -> DataFrame:
    """Return the ``example_id`` and ground-truth ``labels`` of the valid examples."""
    return examples_df.filter(is_valid_example(n_labels)).select(
        "example_id", vector_bits("label_vector").alias("labels")
    )


def with_true_labels(
    log_df: DataFrame, examples_df: DataFrame, n_labels: int = len(SUBJECT_CODES)
) -> DataFrame:
    """Join the ground-truth ``labels`` onto the log, dropping rows without a valid example.

    This is a plain equi-join, so adaptive query execution handles the skew if one example dominates the log.
    """
    return log_df.join(true_labels(examples_df, n_labels), "example_id")


def prepare_scored_log(
    log_df: DataFrame, examples_df: DataFrame, n_labels: int = len(SUBJECT_CODES)
) -> DataFrame:
    """Return the valid rows of a logit log, deduplicated by ``log_id``, with their ground-truth ``labels``."""
    # ``dropDuplicates`` would prevent Spark from reusing downstream shuffles when the result is used twice.
    first_aggs = [
        first(name).alias(name) for name in log_df.columns if name != "log_id"
    ]
    return with_true_labels(
        filter_valid_log_rows(log_df, n_labels).groupBy("log_id").agg(*first_aggs),
        examples_df,
        n_labels,
    )


def explode_label_scores(scored_df: DataFrame) -> DataFrame:
    """Explode each scored row into one row per label, with ``label_idx``, ``logit`` and the ground-truth ``bit``."""
    exploded_df = scored_df.select(
        "*", posexplode_unfiltered("logits").alias("label_idx", "logit")
    )
    return exploded_df.withColumn("bit", get("labels", "label_idx")).drop(
        "logits", "labels"
    )


def outcome_counts(threshold: float = DEFAULT_THRESHOLD) -> list[Column]:
    """Return the aggregate expressions over ``explode_label_scores`` from which all metrics are derived."""
    predicted = is_predicted(col("logit"), threshold)
    actual = col("bit") == 1
    return [
        count("*").alias("n"),
        count_if(predicted & actual).alias("tp"),
        count_if(predicted & ~actual).alias("fp"),
        count_if(~predicted & actual).alias("fn"),
        F.sum(cross_entropy(col("logit"), col("bit"))).alias("loss_sum"),
    ]


def label_outcomes(
    scored_df: DataFrame, keys: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute ``n``, ``tp``, ``fp``, ``fn`` and ``loss_sum`` for each group and label."""
    return (
        explode_label_scores(scored_df)
        .groupBy(*keys, "label_idx")
        .agg(*outcome_counts(threshold))
    )


def precision_recall_f1() -> dict[str, Column]:
    """Return precision, recall and F1 expressions over ``tp``, ``fp`` and ``fn``; a zero denominator yields 0."""
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    fractions = {
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f1": (2 * tp, 2 * tp + fp + fn),
    }
    return {
        name: coalesce(try_divide(*operands), lit(0.0))
        for name, operands in fractions.items()
    }


def macro_averages(prefix: str = "macro", where: Column | None = None) -> list[Column]:
    """Return macro-average expressions. Macro F1 is the mean per-label F1, not a mean of macro precision and recall."""
    condition = lit(True) if where is None else where
    return [
        avg(when(condition, metric)).alias(f"{prefix}_{name}")
        for name, metric in precision_recall_f1().items()
    ]


def mean_loss() -> Column:
    """Return the aggregate expression over ``label_outcomes`` for the mean loss per row and label."""
    return (F.sum("loss_sum") / F.sum("n")).alias("loss")


def confusion_counts(
    scored_df: DataFrame,
    keys: Sequence[str] = PHASE_KEYS,
    codes: Sequence[str] = SUBJECT_CODES,
) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 for each group and code."""
    return label_outcomes(scored_df, keys).select(
        *keys,
        get(code_array(codes), "label_idx").alias("code"),
        "tp",
        "fp",
        "fn",
        expr("n - tp - fp - fn").alias("tn"),
        *[
            metric.alias(f"label_{name}")
            for name, metric in precision_recall_f1().items()
        ],
    )


def macro_metrics(
    scored_df: DataFrame,
    keys: Sequence[str] = PHASE_KEYS,
    count_as: str = "n_rows",
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute the row count and macro precision, recall and F1 for each group."""
    return (
        label_outcomes(scored_df, keys, threshold)
        .groupBy(*keys)
        .agg(F.max("n").alias(count_as), *macro_averages())
    )


def bce_loss(scored_df: DataFrame, keys: Sequence[str] = PHASE_KEYS) -> DataFrame:
    """Compute binary cross-entropy averaged over the rows and labels of each group."""
    is_first_label = col("label_idx") == 0
    loss = avg(cross_entropy(col("logit"), col("bit")))
    return (
        explode_label_scores(scored_df)
        .groupBy(*keys)
        .agg(count_if(is_first_label).alias("n_rows"), loss.alias("loss"))
    )


def epoch_loss(scored_df: DataFrame, keys: Sequence[str] = PHASE_KEYS) -> DataFrame:
    """Compute the loss as a training loop reports it: the mean of the batch losses, not weighted by batch size."""
    batch_losses_df = bce_loss(scored_df, [*keys, "batch_id"])
    return batch_losses_df.groupBy(*keys).agg(
        count("*").alias("n_batches"), avg("loss").alias("loss")
    )


def epoch_history(scored_df: DataFrame) -> DataFrame:
    """Compute train loss, val loss and val macro metrics per run and epoch; null where a phase is missing.

    A single pass aggregates all scores by batch, and val scores also by label.
    """
    phase = col("phase")
    by_label = col("by_label")
    outcomes_df = (
        explode_label_scores(scored_df.filter(phase.isin(TRAIN, VAL)))
        .withColumn(
            "by_label",
            explode(when(phase == VAL, lit([False, True])).otherwise(lit([False]))),
        )
        .groupBy(
            *PHASE_KEYS,
            by_label,
            when(by_label, col("label_idx")).otherwise(col("batch_id")),
        )
        .agg(*outcome_counts())
    )
    batch_loss = when(~by_label, col("loss_sum") / col("n"))
    return outcomes_df.groupBy(*EPOCH_KEYS).agg(
        *[
            avg(when(phase == name, batch_loss)).alias(f"{name}_loss")
            for name in (TRAIN, VAL)
        ],
        *macro_averages(VAL, where=by_label),
    )


def select_best_epochs(scored_val_df: DataFrame) -> DataFrame:
    """Select each run's epoch with the highest macro F1 (the earliest on ties) and rank the runs by that score."""
    f1_desc = F.round("val_f1", TIE_DECIMALS).desc()
    return (
        macro_metrics(scored_val_df, EPOCH_KEYS)
        .select(*EPOCH_KEYS, col("macro_f1").alias("val_f1"))
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("run_name").orderBy(f1_desc, "epoch")),
        )
        .filter(col("place") == 1)
        .select(
            *EPOCH_KEYS,
            "val_f1",
            row_number().over(Window.orderBy(f1_desc, "run_name")).alias("run_rank"),
        )
    )


def hardest_examples(
    scored_df: DataFrame,
    n: int = 100,
    keys: Sequence[str] = EPOCH_KEYS,
    codes: Sequence[str] = SUBJECT_CODES,
) -> DataFrame:
    """Return the ``n`` highest-loss log rows per group, with their false negative and false positive codes.

    Each task keeps only its local top ``n`` rows per group before the shuffle.
    """
    loss_window = Window.partitionBy(*keys).orderBy(
        F.round("loss", TIE_DECIMALS).desc(), "log_id"
    )

    def decode_difference(left_bits: Column, right_bits: Column) -> Column:
        return decode_labels(
            zip_with(left_bits, right_bits, lambda left, right: left - right), codes
        )

    actual = col("labels")
    predicted = decisions("logits")
    return (
        scored_df.withColumn("loss", mean_cross_entropy("logits", "labels"))
        .withColumn("loss_rank", row_number().over(loss_window))
        .filter(col("loss_rank") <= n)
        .select(
            *keys,
            "loss_rank",
            "log_id",
            "example_id",
            "loss",
            decode_difference(actual, predicted).alias("missed_codes"),
            decode_difference(predicted, actual).alias("extra_codes"),
        )
    )
