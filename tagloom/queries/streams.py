"""Queries that run the streaming jobs on the standard tables until all available files are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.queries.deliveries import RECORDS_SQL
from tagloom.queries.inputs import (
    JUDGED_REQUESTS_SQL,
    SERVED_EPOCH,
    provided_checkpoint,
    label_lists_sql,
    scores_sql,
)
from tagloom.queries.runs import LOGGED_SCORES_SQL
from tagloom.runtime import work_folder
from tagloom.sources.tables import read_table, get_table_path
from tagloom.streaming import corpus, metrics, requests


def _stream_paths(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str]:
    return get_table_path(data_dir, table), work_folder(spark, f"{table}-stream")


def predict_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one response per request from the served model."""
    paths = _stream_paths(spark, data_dir, "predict_requests")
    return (
        requests.predict_stream(spark, *paths, provided_checkpoint(data_dir))
        .result()
        .drop("body")
    )


PREDICT_STREAM_SQL = f"""
WITH RECURSIVE {JUDGED_REQUESTS_SQL}, {scores_sql("accepted")}
SELECT request_id, caller, status, prediction
FROM judged LEFT JOIN (FROM answers WHERE epoch = {SERVED_EPOCH}) USING (abstract_text)"""


def stream_request_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, empty and malformed requests per hour."""
    return requests.track_request_status(
        spark, *_stream_paths(spark, data_dir, "predict_requests")
    ).result()


STREAM_REQUEST_STATUS_SQL = f"""
WITH {JUDGED_REQUESTS_SQL}
SELECT date_trunc('hour', sent_at AT TIME ZONE 'UTC') AS hour_start, count(*) FILTER (status = 'ok') AS n_ok,
       count(*) FILTER (status = 'empty') AS n_empty, count(*) FILTER (status = 'missing') AS n_missing
FROM judged GROUP BY ALL"""


def stream_predicted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily frequency of each label predicted by the served model."""
    paths = _stream_paths(spark, data_dir, "predict_requests")
    return requests.track_predicted_labels(
        spark, *paths, provided_checkpoint(data_dir)
    ).result()


STREAM_PREDICTED_LABELS_SQL = f"""
WITH RECURSIVE {JUDGED_REQUESTS_SQL}, {scores_sql("accepted")}
SELECT (sent_at AT TIME ZONE 'UTC')::DATE AS sent_day, code, count(*) AS n_requests,
       count(*) FILTER (logit > 0) AS n_predicted, n_predicted / n_requests AS share
FROM accepted JOIN scores USING (abstract_text) WHERE epoch = {SERVED_EPOCH} GROUP BY sent_day, code"""


def stream_dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate articles by abstract, returning the first row and occurrence count for each."""
    job = corpus.track_first_copies(spark, *_stream_paths(spark, data_dir, "articles"))
    return job.result().select("row_id", "title", "meshroot", "n_copies")


STREAM_DEDUP_KEEP_FIRST_SQL = """
SELECT row_id, title, meshroot, count(*) OVER copies AS n_copies
FROM articles WINDOW copies AS (PARTITION BY abstract_text) QUALIFY row_id = min(row_id) OVER copies"""


def stream_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deduplicated corpus records with and without each label."""
    return corpus.track_label_distribution(
        spark, *_stream_paths(spark, data_dir, "corpus_files")
    ).result()


STREAM_LABEL_DISTRIBUTION_SQL = f"""
WITH {RECORDS_SQL},
kept AS (FROM ok_records QUALIFY row_number() OVER (PARTITION BY abstract_text ORDER BY file_id, record_no) = 1),
{label_lists_sql("kept")}
SELECT code, (SELECT count(*) FROM labelled) - count(*) AS n_zero, count(*) AS n_one
FROM (SELECT unnest(code_set) AS code FROM labelled) GROUP BY code"""


def stream_macro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running loss and macro-averaged metrics per run, epoch and phase."""
    examples = read_table(spark, data_dir, "split_examples")
    return metrics.track_macro_metrics(
        examples, *_stream_paths(spark, data_dir, "logit_log")
    ).result()


STREAM_MACRO_METRICS_SQL = f"""
WITH {LOGGED_SCORES_SQL}
SELECT run_name, epoch, phase, n_rows, max(logged_at) AT TIME ZONE 'UTC' AS last_logged_at, avg(loss) AS loss,
       macro_precision, macro_recall, macro_f1
FROM scores JOIN macros USING (run_name, epoch, phase) GROUP BY ALL"""
