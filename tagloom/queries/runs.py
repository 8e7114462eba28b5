"""Losses and metrics of logged training runs, computed from their logits and the true labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagloom.operators import metrics, thresholds
from tagloom.operators.examples import TRAIN, VAL
from tagloom.queries.inputs import (
    CHECKED_EXAMPLES_SQL,
    CODE_ORDER_SQL,
    MACRO_SQL,
    OUTCOMES_SQL,
)
from tagloom.sources.tables import read_table

LOGGED_SCORES_SQL = f"""{CHECKED_EXAMPLES_SQL},
counted AS (
    SELECT DISTINCT ON (log_id) log.*, labels FROM logit_log log JOIN usable USING (example_id)
    WHERE len(logits) = 15 AND len([1 FOR z IN logits IF isfinite(z)]) = 15),
scores AS (
    SELECT *, 0 AS cut, greatest(logit, 0) + ln(1 + exp(-abs(logit))) - bit * logit AS loss
    FROM (SELECT * EXCLUDE (logits, labels), unnest({CODE_ORDER_SQL}) AS code,
                 unnest(logits)::DOUBLE AS logit, unnest(labels) AS bit
          FROM counted)),
outcomes AS (SELECT run_name, epoch, phase, code, {OUTCOMES_SQL} FROM scores GROUP BY run_name, epoch, phase, code),
macros AS (SELECT run_name, epoch, phase, max(n) AS n_rows, {MACRO_SQL} FROM outcomes GROUP BY ALL),
batch_means AS (
    SELECT run_name, epoch, phase, count(*) AS n_batches, avg(loss) AS loss
    FROM (SELECT run_name, epoch, phase, batch_id, avg(loss) AS loss FROM scores GROUP BY ALL) GROUP BY ALL)"""


def _read_scored_log(spark: SparkSession, data_dir: str, *phases: str) -> DataFrame:
    logit_log = read_table(spark, data_dir, "logit_log")
    if phases:
        logit_log = logit_log.filter(col("phase").isin(*phases))
    return metrics.prepare_scored_log(
        logit_log, read_table(spark, data_dir, "split_examples")
    )


def bce_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binary cross-entropy per run, epoch and phase, averaged over rows and labels."""
    return metrics.bce_loss(_read_scored_log(spark, data_dir))


BCE_LOSS_SQL = f"""
WITH {LOGGED_SCORES_SQL}
SELECT run_name, epoch, phase, count(DISTINCT log_id) AS n_rows, avg(loss) AS loss FROM scores GROUP BY ALL"""


def epoch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted mean of batch losses per run, epoch and phase."""
    return metrics.epoch_loss(_read_scored_log(spark, data_dir))


EPOCH_LOSS_SQL = f"WITH {LOGGED_SCORES_SQL} SELECT * FROM batch_means"


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 per run, epoch, phase and label."""
    return metrics.confusion_counts(_read_scored_log(spark, data_dir))


CONFUSION_COUNTS_SQL = f"""
WITH {LOGGED_SCORES_SQL}
SELECT run_name, epoch, phase, code, tp, fp, fn, n - tp - fp - fn AS tn, label_precision, label_recall, label_f1
FROM outcomes"""


def macro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro precision, recall and F1 per run, epoch and phase."""
    return metrics.macro_metrics(_read_scored_log(spark, data_dir))


MACRO_METRICS_SQL = f"WITH {LOGGED_SCORES_SQL} SELECT * FROM macros"


def macro_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro precision per run, epoch and phase."""
    return macro_metrics(spark, data_dir).select(*metrics.PHASE_KEYS, "macro_precision")


MACRO_PRECISION_SQL = (
    f"SELECT run_name, epoch, phase, macro_precision FROM ({MACRO_METRICS_SQL})"
)


def macro_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro recall per run, epoch and phase."""
    return macro_metrics(spark, data_dir).select(*metrics.PHASE_KEYS, "macro_recall")


MACRO_RECALL_SQL = (
    f"SELECT run_name, epoch, phase, macro_recall FROM ({MACRO_METRICS_SQL})"
)


def macro_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro F1 per run, epoch and phase."""
    return macro_metrics(spark, data_dir).select(*metrics.PHASE_KEYS, "macro_f1")


MACRO_F1_SQL = f"SELECT run_name, epoch, phase, macro_f1 FROM ({MACRO_METRICS_SQL})"


def epoch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training loss, validation loss and validation metrics per run and epoch."""
    return metrics.epoch_history(_read_scored_log(spark, data_dir, TRAIN, VAL))


EPOCH_HISTORY_SQL = f"""
WITH {LOGGED_SCORES_SQL}
SELECT run_name, epoch, max(loss) FILTER (phase = 'train') AS train_loss, max(loss) FILTER (phase = 'val') AS val_loss,
       max(macro_precision) FILTER (phase = 'val') AS val_precision,
       max(macro_recall) FILTER (phase = 'val') AS val_recall, max(macro_f1) FILTER (phase = 'val') AS val_f1
FROM batch_means JOIN macros USING (run_name, epoch, phase) WHERE phase IN ('train', 'val') GROUP BY ALL"""


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's best epoch by validation macro F1 and rank the runs."""
    return metrics.select_best_epochs(_read_scored_log(spark, data_dir, VAL))


BEST_EPOCH_SQL = f"""
WITH {LOGGED_SCORES_SQL}
SELECT *, row_number() OVER (ORDER BY round(val_f1, 9) DESC, run_name)::INT AS run_rank
FROM (SELECT run_name, epoch, macro_f1 AS val_f1 FROM macros WHERE phase = 'val'
      QUALIFY row_number() OVER (PARTITION BY run_name ORDER BY round(macro_f1, 9) DESC, epoch) = 1)"""


def hardest_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-loss validation rows per run and epoch, with false negatives and false positives."""
    return metrics.hardest_examples(_read_scored_log(spark, data_dir, VAL))


HARDEST_EXAMPLES_SQL = f"""
WITH {LOGGED_SCORES_SQL}
SELECT run_name, epoch,
       row_number() OVER (PARTITION BY run_name, epoch ORDER BY round(avg(s.loss), 9) DESC, log_id)::INT AS loss_rank,
       log_id, example_id, avg(s.loss) AS loss,
       coalesce(string_agg(code, ',' ORDER BY code) FILTER (bit = 1 AND logit <= 0), '') AS missed_codes,
       coalesce(string_agg(code, ',' ORDER BY code) FILTER (bit = 0 AND logit > 0), '') AS extra_codes
FROM scores s WHERE phase = 'val' GROUP BY run_name, epoch, log_id, example_id QUALIFY loss_rank <= 100"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation macro metrics at probability thresholds from 5% to 95%."""
    return thresholds.threshold_sweep(_read_scored_log(spark, data_dir, VAL))


THRESHOLD_SWEEP_SQL = f"""
WITH {LOGGED_SCORES_SQL},
tried AS (
    SELECT * REPLACE (ln(threshold_pct / (100 - threshold_pct)) AS cut)
    FROM (SELECT *, unnest(range(5, 100, 5))::INT AS threshold_pct FROM scores WHERE phase = 'val'))
SELECT run_name, epoch, threshold_pct, {MACRO_SQL}
FROM (SELECT run_name, epoch, threshold_pct, {OUTCOMES_SQL} FROM tried GROUP BY run_name, epoch, threshold_pct, code)
GROUP BY ALL"""


def tune_label_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each label's threshold for validation F1, since a global threshold performs poorly on rare labels."""
    return thresholds.tune_label_thresholds(_read_scored_log(spark, data_dir, VAL))


TUNE_LABEL_THRESHOLDS_SQL = f"""
WITH {LOGGED_SCORES_SQL},
candidates AS (
    SELECT run_name, epoch, code, logit AS cut_logit,
           2 * sum(bit) OVER above / (count(*) OVER above + sum(bit) OVER label) AS best_f1,
           count(*) OVER above AS n_predicted
    FROM scores WHERE phase = 'val'
    WINDOW label AS (PARTITION BY run_name, epoch, code),
           above AS (PARTITION BY run_name, epoch, code ORDER BY logit DESC))
SELECT * FROM candidates
QUALIFY row_number() OVER (PARTITION BY run_name, epoch, code ORDER BY best_f1 DESC, cut_logit DESC) = 1"""
