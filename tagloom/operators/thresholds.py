"""Decision threshold sweeps and per-label threshold tuning for scored examples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, get, lit, posexplode, struct

from tagloom.functions.labels import SUBJECT_CODES, code_array
from tagloom.functions.scores import threshold_logit
from tagloom.operators.metrics import EPOCH_KEYS, explode_label_scores, macro_averages
from tagloom.operators.ranking import BUCKET_COL, log_scale_bucket, with_running_totals

SWEEP_PERCENTS = tuple(range(5, 100, 5))

# Limits each bucket to about 400,000 distinct single-precision logits.
_BUCKET_BITS = 5


def threshold_sweep(
    scored_df: DataFrame,
    keys: Sequence[str] = EPOCH_KEYS,
    percents: Sequence[int] = SWEEP_PERCENTS,
) -> DataFrame:
    """Compute macro precision, recall and F1 per group at each probability threshold, given in percent.

    Logits are pre-aggregated by the number of thresholds they exceed, so only the counts are exploded per threshold.
    """
    percents = sorted(percents)
    n_exceeded = sum(
        (col("logit") > threshold_logit(pct / 100)).cast("int") for pct in percents
    )
    histogram = (
        explode_label_scores(scored_df)
        .groupBy(*keys, "label_idx", n_exceeded.alias("passed"))
        .agg(F.sum("bit").alias("n_true"), F.sum(1 - col("bit")).alias("n_false"))
    )
    predicted = (col("passed") > col("place")).cast("int")
    return (
        histogram.select("*", posexplode(lit(percents)).alias("place", "threshold_pct"))
        .groupBy(*keys, "threshold_pct", "label_idx")
        .agg(
            F.sum(predicted * col("n_true")).alias("tp"),
            F.sum(predicted * col("n_false")).alias("fp"),
            F.sum((1 - predicted) * col("n_true")).alias("fn"),
        )
        .groupBy(*keys, "threshold_pct")
        .agg(*macro_averages())
    )


def tune_label_thresholds(
    scored_df: DataFrame,
    keys: Sequence[str] = EPOCH_KEYS,
    codes: Sequence[str] = SUBJECT_CODES,
) -> DataFrame:
    """Find the inclusive logit threshold that maximizes F1 for each group and code.

    Every distinct logit is a candidate, and ties are broken by the highest logit.
    """
    label_keys = [*keys, "label_idx"]
    candidates = (
        explode_label_scores(scored_df)
        .groupBy(*label_keys, "logit")
        .agg(count("*").alias("rows"), F.sum("bit").alias("true"))
        .withColumn(BUCKET_COL, log_scale_bucket(-col("logit"), _BUCKET_BITS))
    )
    f1 = 2 * col("running_true") / (col("running_rows") + col("total_true"))
    candidate_metrics = struct(
        f1.alias("f1"), col("logit").cast("double").alias("cut"), "running_rows"
    )
    return (
        with_running_totals(candidates, label_keys, desc("logit"), ["rows", "true"])
        .groupBy(*label_keys)
        .agg(F.max(candidate_metrics).alias("best"))
        .select(
            *keys,
            get(code_array(codes), "label_idx").alias("code"),
            col("best.cut").alias("cut_logit"),
            col("best.f1").alias("best_f1"),
            col("best.running_rows").alias("n_predicted"),
        )
    )
