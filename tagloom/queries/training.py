"""Queries that run training jobs on the standard tables with default settings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, log10, posexplode

from tagloom.functions.labels import decode_labels
from tagloom.functions.tokens import encode_text
from tagloom.models.tokenizers import DEFAULT_MAX_LENGTH, MODEL_LENGTH_LIMIT
from tagloom.operators.examples import TEST, TRAIN, VAL, filter_by_split
from tagloom.operators.scoring import (
    predicted_codes,
    explode_logits,
    score_with_models,
    with_logits,
)
from tagloom.plans import headings, train, workflow
from tagloom.plans.apply import apply_model
from tagloom.queries.inputs import (
    CHECKED_EXAMPLES_SQL,
    EARLIER_EPOCH,
    decoded_sql,
    examples_to_encode,
    provided_checkpoint,
    provided_encoder,
    scores_sql,
)
from tagloom.runtime import create_summary_frame, work_folder
from tagloom.sources.checkpoints import (
    Epoch,
    load_epochs,
    load_model,
    save_model,
    weights_frame,
)
from tagloom.sources.tables import read_table, get_table_path
from tagloom.training.trainer import read_history

RATE_EXPONENTS = (-5, -4, -3, -2)
STOP_AFTER_PASS = 2
BATCHED_SETTINGS = replace(train.LINEAR_SETTINGS, epochs=2, steps_per_epoch=12)


def _training_data(data_dir: str) -> train.TrainingData:
    path = get_table_path(data_dir, "split_examples")
    return train.TrainingData(path, path, label_col="label_vector")


def _read_split_examples(
    spark: SparkSession, data_dir: str, *split_names: str
) -> DataFrame:
    return filter_by_split(examples_to_encode(spark, data_dir), *split_names)


def _train_and_save(spark: SparkSession, data_dir: str, **options) -> str:
    output_dir = work_folder(spark, "classifier")
    train.train_classifier(
        spark,
        _training_data(data_dir),
        get_table_path(data_dir, "wordpieces"),
        output_dir,
        **options,
    )
    return output_dir


def _val_logits_per_epoch(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    checkpoints = load_epochs(spark, _train_and_save(spark, data_dir, **options))
    return score_with_models(
        _read_split_examples(spark, data_dir, VAL), checkpoints, "epoch", ["example_id"]
    )


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train for five epochs, then score the validation examples with each epoch's reloaded checkpoint."""
    return _val_logits_per_epoch(spark, data_dir)


def train_in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and score like ``train_classifier``, using two epochs of 12 steps that each read only one mini-batch."""
    return _val_logits_per_epoch(spark, data_dir, settings=BATCHED_SETTINGS)


def train_sharded_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train for one epoch with the weights sharded across executors, and score the validation examples."""
    settings = replace(train.LINEAR_SETTINGS, epochs=1)
    checkpoint = Epoch(
        _train_and_save(spark, data_dir, settings=settings, broadcast_limit=0), 1
    )
    scored, codes = apply_model(
        _read_split_examples(spark, data_dir, VAL), checkpoint, "example_id"
    )
    return explode_logits(scored, ["example_id"], codes)


def checkpoint_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train for five epochs and list the saved checkpoints with their losses and metrics."""
    return read_history(spark, _train_and_save(spark, data_dir))


def checkpoint_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the epoch 2 weights as a checkpoint, reload it and return true and predicted labels for the test split."""
    checkpoint_dir = work_folder(spark, "imported")
    save_model(
        spark,
        load_model(spark, provided_checkpoint(data_dir, EARLIER_EPOCH)),
        checkpoint_dir,
    )
    model = load_model(spark, checkpoint_dir)
    return _read_split_examples(spark, data_dir, TEST).select(
        "example_id",
        decode_labels("labels", model.codes).alias("true_codes"),
        predicted_codes("abstract_text", model).alias("prediction"),
    )


CHECKPOINT_SCAN_SQL = f"""
WITH RECURSIVE {CHECKED_EXAMPLES_SQL}, tested AS (FROM usable WHERE split_name = 'tst'), {scores_sql("tested")}
SELECT example_id, {decoded_sql("labels")} AS true_codes, prediction
FROM tested JOIN answers USING (abstract_text) WHERE epoch = {EARLIER_EPOCH}"""


def finetune_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the epoch 2 checkpoint for five full-batch epochs and return per-epoch metrics."""
    checkpoint = provided_checkpoint(data_dir, EARLIER_EPOCH)
    output_dir = work_folder(spark, "finetuned")
    train.finetune_checkpoint(spark, _training_data(data_dir), checkpoint, output_dir)
    history = read_history(spark, output_dir)
    return history.select(
        col("epoch").alias("pass_no"), "train_loss", "val_loss", "val_f1"
    ).dropna()


def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop fine-tuning after two epochs, resume from storage and return the weights of tokens seen in training."""
    args = (
        spark,
        _training_data(data_dir),
        provided_checkpoint(data_dir, EARLIER_EPOCH),
        work_folder(spark, "resumed"),
    )
    train.finetune_checkpoint(
        *args, replace(train.FINETUNE_SETTINGS, epochs=STOP_AFTER_PASS)
    )
    model = train.finetune_checkpoint(*args, resume=True).model
    input_ids = encode_text("abstract_text", model.tokenizer, model.max_length)[
        "input_ids"
    ]
    seen_ids = (
        _read_split_examples(spark, data_dir, TRAIN)
        .select(explode(input_ids).alias("token_id"))
        .distinct()
    )
    return (
        weights_frame(spark, model)
        .join(seen_ids, "token_id", "left_semi")
        .select("code", "token_id", "weight")
    )


def learning_rate_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the epoch 2 checkpoint at four learning rates and keep the best."""
    checkpoint = provided_checkpoint(data_dir, EARLIER_EPOCH)
    rates = [10.0**exponent for exponent in RATE_EXPONENTS]
    trials = train.search_learning_rate(
        spark,
        _training_data(data_dir),
        checkpoint,
        rates,
        work_folder(spark, "best-rate"),
    )
    exponent = F.round(log10("learning_rate")).cast("int")
    return trials.select(
        exponent.alias("rate_exponent"), "val_loss", "val_f1", "is_best"
    )


def max_length_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train at the configured sequence length and at the model's limit, and score the validation split with both."""
    vocab_path = get_table_path(data_dir, "wordpieces")
    lengths = (DEFAULT_MAX_LENGTH, MODEL_LENGTH_LIMIT)
    runs = train.compare_max_lengths(
        spark,
        _training_data(data_dir),
        vocab_path,
        work_folder(spark, "lengths"),
        lengths,
    )
    models = {length: run.model for length, run in runs.items()}
    return score_with_models(
        _read_split_examples(spark, data_dir, VAL), models, "max_length", ["example_id"]
    )


def train_tfidf_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on TF-IDF features of untruncated abstracts and score the held-out splits with the reloaded model."""
    output_dir = work_folder(spark, "tfidf")
    run = train.train_tfidf_classifier(spark, _training_data(data_dir), output_dir)
    model = load_model(spark, Epoch(output_dir, len(run.history)))
    held_out = with_logits(_read_split_examples(spark, data_dir, VAL, TEST), model)
    scores = explode_logits(held_out, ["example_id", "split_name"], model.codes)
    return scores.select("example_id", "code", "split_name", "logit")


def train_dense_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear layer on the stored encoder vectors; the last ``feature_idx`` of each label is its bias."""
    tables = read_table(spark, data_dir, "split_examples"), read_table(
        spark, data_dir, "encoder_vectors"
    )
    head = train.train_dense_head(*tables, work_folder(spark, "dense-head"))
    weight_rows = zip(head.codes, head.coefficients.T.tolist()) if head else []
    weights = create_summary_frame(
        spark, weight_rows, "code string, weights array<double>"
    )
    return weights.select("code", posexplode("weights").alias("feature_idx", "weight"))


def train_heading_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on fine-grained headings, a large label space with many rare labels, and predict for every article."""
    return headings.train_heading_classifier(
        read_table(spark, data_dir, "articles"), work_folder(spark, "headings")
    )


def tune_encoder_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the pooler and a classifier with the pretrained encoder blocks frozen, and return per-epoch metrics."""
    output_dir = work_folder(spark, "encoder")
    train.tune_encoder_head(
        spark,
        _training_data(data_dir),
        provided_encoder(data_dir, "pretrained"),
        output_dir,
    )
    return read_history(spark, output_dir)


def corpus_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: prepare the articles, train, publish and test the best epoch, and predict labels."""
    config = workflow.Workflow(
        get_table_path(data_dir, "articles"), get_table_path(data_dir, "wordpieces")
    )
    return workflow.corpus_to_predictions(spark, config, work_folder(spark, "workflow"))
