"""Batch inference: validate requests, label or embed tables, and refresh stored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tagloom.functions.scores import DEFAULT_THRESHOLD
from tagloom.functions.tokens import embedding
from tagloom.models.encoder import EncoderModel
from tagloom.operators.requests import is_accepted, parse_requests, validate_requests
from tagloom.operators.scoring import with_predictions
from tagloom.plans.apply import apply_model
from tagloom.plans.outputs import write_table
from tagloom.runtime import materialize, repartition_if_needed
from tagloom.sources.checkpoints import ModelLocation, load_model
from tagloom.sources.csv_files import read_parquet_or_csv
from tagloom.sources.versions import KeyedTable


def predict_texts(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    model: ModelLocation,
    threshold: float = DEFAULT_THRESHOLD,
    text_col: str = "abstract_text",
    id_col: str = "row_id",
) -> DataFrame:
    """Write and return ``predictions``: the id, ``status`` and ``prediction`` of every input row."""
    scored, codes = apply_model(
        repartition_if_needed(read_parquet_or_csv(spark, input_path), id_col),
        model,
        id_col,
        text_col,
    )
    predictions = with_predictions(scored, codes, text_col, threshold)
    return write_table(
        predictions.select(id_col, "status", "prediction"), output_folder, "predictions"
    )


def embed_texts(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    model: ModelLocation,
    text_col: str = "abstract_text",
    id_col: str = "example_id",
) -> DataFrame:
    """Write and return ``encoder_vectors``: the id and encoder ``embedding`` of every row with non-null text."""
    encoder = load_model(spark, model)
    if not isinstance(encoder, EncoderModel):
        raise ValueError(f"{model} holds a {encoder.kind} model, not an encoder")
    texts = repartition_if_needed(
        read_parquet_or_csv(spark, input_path), id_col
    ).filter(col(text_col).isNotNull())
    vectors = texts.select(
        col(id_col).cast("bigint"), embedding(text_col, encoder).alias("embedding")
    )
    return write_table(vectors, output_folder, "encoder_vectors")


def write_validated_requests(requests: DataFrame, output_folder: str) -> DataFrame:
    """Write and return deduplicated ``requests``, partitioned by ``status``. Only rejected ones keep their raw body."""
    validated = validate_requests(requests).withColumn(
        "body", when(~is_accepted(), col("body"))
    )
    return write_table(validated, output_folder, "requests", partition_by=["status"])


def prediction_store(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table of predictions for accepted requests, keyed by ``request_id``."""
    return KeyedTable(
        spark, location, "request_id bigint, prediction string", ["request_id"]
    )


def refresh_predictions(
    requests: DataFrame,
    store: KeyedTable,
    model: ModelLocation,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score all accepted requests with ``model`` and upsert new or changed predictions.

    Returns each ``prediction`` with the ``old_prediction`` and the ``action``: inserted, updated or unchanged.
    """
    # Deduplicate after scoring to shuffle predictions rather than request bodies.
    scored, codes = apply_model(
        parse_requests(requests).filter(is_accepted()), model, "request_id", "texts"
    )
    predictions = with_predictions(scored, codes, "texts", threshold).dropDuplicates(
        ["request_id"]
    )
    stored = store.read().withColumnRenamed("prediction", "old_prediction")
    new = col("prediction")
    old = col("old_prediction")
    action = (
        when(old.isNull(), "inserted")
        .when(old != new, "updated")
        .otherwise("unchanged")
    )
    joined = predictions.join(stored, "request_id", "left")
    changes = materialize(joined.select("request_id", new, old, action.alias("action")))
    store.upsert(
        changes.filter(col("action") != "unchanged").select("request_id", "prediction")
    )
    return changes
