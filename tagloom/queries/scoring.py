"""Scoring, prediction and checkpoint evaluation for the provided models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from tagloom.functions import labels
from tagloom.functions.scores import decisions, sigmoid
from tagloom.operators import scoring
from tagloom.operators.examples import TEST, VAL, validate_examples, filter_by_split
from tagloom.plans import compare, evaluate, predict
from tagloom.plans.apply import apply_model
from tagloom.queries.inputs import (
    CHECKED_EXAMPLES_SQL,
    EARLIER_EPOCH,
    JUDGED_REQUESTS_SQL,
    MACRO_SQL,
    OUTCOMES_SQL,
    SERVED_EPOCH,
    STATUS_SQL,
    decoded_sql,
    examples_to_encode,
    provided_checkpoint,
    provided_encoder,
    provided_run,
    read_repartitioned,
    scores_sql,
)
from tagloom.queries.splits import SOUND_VECTORS_SQL
from tagloom.runtime import work_folder
from tagloom.sources.checkpoints import load_dense_head
from tagloom.sources.tables import read_table, get_table_path

_HELD_OUT_SCORES_SQL = f"""RECURSIVE {CHECKED_EXAMPLES_SQL},
held_out AS (SELECT * FROM usable WHERE split_name IN ('val', 'tst')), {scores_sql("held_out")},
judged AS (SELECT *, labels[place] AS bit, 0 AS cut FROM held_out JOIN scores USING (abstract_text))"""


def score_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's per-label logit and probability for each example with non-null text."""
    examples = read_repartitioned(spark, data_dir, "split_examples")
    scored, codes = apply_model(examples, provided_checkpoint(data_dir), "example_id")
    return scoring.explode_logits(scored, ["example_id"], codes).withColumn(
        "probability", sigmoid(col("logit"))
    )


SCORE_LOGITS_SQL = f"""
WITH RECURSIVE {scores_sql("split_examples")}
SELECT example_id, code, logit, 1 / (1 + exp(-logit)) AS probability
FROM split_examples JOIN scores USING (abstract_text) WHERE epoch = {SERVED_EPOCH}"""


def score_dense_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved linear head's logits for each valid encoder embedding."""
    head = load_dense_head(spark, get_table_path(data_dir, "dense_head"))
    return scoring.score_dense_logits(
        read_table(spark, data_dir, "encoder_vectors"), head
    )


SCORE_DENSE_LOGITS_SQL = f"""
WITH {SOUND_VECTORS_SQL}
SELECT example_id, head.code, head.bias + list_dot_product(embedding::DOUBLE[], head.weights::DOUBLE[]) AS logit
FROM (SELECT *, unnest((SELECT list(h) FROM dense_head h
                        WHERE len(weights) = 32 AND len([1 FOR x IN weights IF isfinite(x)]) = 32)) AS head
      FROM sound)"""


def threshold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold logged logits into binary predictions and comma-separated codes; null if the logit count is wrong."""
    codes = labels.SUBJECT_CODES
    logit_log = read_table(spark, data_dir, "logit_log").dropDuplicates(["log_id"])
    thresholded = logit_log.select(
        "log_id", when(size("logits") == len(codes), decisions("logits")).alias("bits")
    )
    return thresholded.withColumn("prediction", labels.decode_labels("bits", codes))


THRESHOLD_PREDICTIONS_SQL = f"""
SELECT log_id,
       CASE WHEN len(logits) = 15 THEN [coalesce(z > 0 AND NOT isnan(z), false)::INT FOR z IN logits] END AS bits,
       {decoded_sql("bits")} AS prediction
FROM (SELECT DISTINCT ON (log_id) * FROM logit_log)"""


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each example's true labels into comma-separated codes, matching the prediction format."""
    examples = validate_examples(read_table(spark, data_dir, "split_examples"))
    return examples.select(
        "example_id",
        labels.decode_labels("labels", labels.SUBJECT_CODES).alias("true_codes"),
    )


DECODE_LABELS_SQL = f"""
WITH {CHECKED_EXAMPLES_SQL}
SELECT example_id, {decoded_sql("labels")} AS true_codes FROM checked"""


def validate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the prediction requests, quarantine invalid ones and return each request's status and text."""
    validated = predict.write_validated_requests(
        read_table(spark, data_dir, "predict_requests"), work_folder(spark, "requests")
    )
    return validated.select("request_id", "status", "texts")


VALIDATE_TEXTS_SQL = f"WITH {JUDGED_REQUESTS_SQL} SELECT request_id, status, abstract_text AS texts FROM judged"


def predict_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run batch inference on all articles with the served model and write the predictions."""
    articles_path = get_table_path(data_dir, "articles")
    return predict.predict_texts(
        spark,
        articles_path,
        work_folder(spark, "predictions"),
        provided_checkpoint(data_dir),
    )


PREDICT_TEXTS_SQL = f"""
WITH RECURSIVE {scores_sql("articles")}
SELECT row_id, {STATUS_SQL} AS status, prediction
FROM articles LEFT JOIN (FROM answers WHERE epoch = {SERVED_EPOCH} AND abstract_text <> '') USING (abstract_text)"""


def predict_with_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run batch inference on all articles with the provided fine-tuned encoder and write the predictions."""
    articles_path = get_table_path(data_dir, "articles")
    encoder = provided_encoder(data_dir, "finetuned")
    return predict.predict_texts(
        spark, articles_path, work_folder(spark, "encoder-predictions"), encoder
    )


def embed_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pretrained encoder's embedding for each example that has text."""
    examples_path = get_table_path(data_dir, "split_examples")
    encoder = provided_encoder(data_dir, "pretrained")
    return predict.embed_texts(
        spark, examples_path, work_folder(spark, "embeddings"), encoder
    )


def evaluate_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro precision, recall and F1 for the epoch 2 checkpoint on the validation and test splits."""
    checkpoint = provided_checkpoint(data_dir, EARLIER_EPOCH)
    splits_path = get_table_path(data_dir, "split_examples")
    report = evaluate.evaluate_checkpoint(
        spark, splits_path, checkpoint, [VAL, TEST], label_col="label_vector"
    )
    return report.filter(col("n_examples") > 0).drop("n_skipped")


EVALUATE_CHECKPOINT_SQL = f"""
WITH {_HELD_OUT_SCORES_SQL}
SELECT split_name, max(n) AS n_examples, {MACRO_SQL}
FROM (SELECT split_name, {OUTCOMES_SQL} FROM judged WHERE epoch = {EARLIER_EPOCH} GROUP BY split_name, code)
GROUP BY split_name"""


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fine-tuned encoder and the served model, reporting F1 and disagreements per held-out split and code."""
    models = {
        "encoder": provided_encoder(data_dir, "finetuned"),
        "linear": provided_checkpoint(data_dir),
    }
    splits_path = get_table_path(data_dir, "split_examples")
    output_dir = work_folder(spark, "comparison")
    return compare.compare_checkpoints(
        spark, splits_path, models, output_dir, label_col="label_vector"
    ).per_code


def publish_best_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all provided checkpoints on the validation split and publish the best."""
    splits_path = get_table_path(data_dir, "split_examples")
    output_dir = work_folder(spark, "published")
    return evaluate.publish_best_checkpoint(
        spark, splits_path, provided_run(data_dir), output_dir, label_col="label_vector"
    )


PUBLISH_BEST_CHECKPOINT_SQL = f"""
WITH {_HELD_OUT_SCORES_SQL}
SELECT epoch, coalesce(avg(label_f1), 0) AS val_f1,
       row_number() OVER (ORDER BY round(val_f1, 9) DESC, epoch) = 1 AS is_best
FROM (SELECT DISTINCT epoch FROM checkpoint_weights)
LEFT JOIN (SELECT epoch, {OUTCOMES_SQL} FROM judged WHERE split_name = 'val' GROUP BY epoch, code) USING (epoch)
GROUP BY epoch"""


def metrics_by_text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's held-out metrics by token length bucket to compare truncated and untruncated texts."""
    held_out = filter_by_split(examples_to_encode(spark, data_dir), VAL, TEST)
    scored, _ = apply_model(
        held_out, provided_checkpoint(data_dir), "example_id", count_tokens=True
    )
    return scoring.metrics_by_text_length(scored, provided_run(data_dir).max_length)


METRICS_BY_TEXT_LENGTH_SQL = f"""
WITH {_HELD_OUT_SCORES_SQL}
SELECT length_band, max(n) AS n_examples, {MACRO_SQL}
FROM (SELECT CASE WHEN len(tokens) <= 98 THEN 'fits' WHEN len(tokens) <= 510 THEN 'truncated' ELSE 'over_limit' END
                 AS length_band, {OUTCOMES_SQL}
      FROM judged JOIN tokenized USING (abstract_text) WHERE epoch = {SERVED_EPOCH} GROUP BY length_band, code)
GROUP BY length_band"""
