"""Evaluate saved models and publish the best checkpoint for prediction."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, posexplode_outer, when

from tagloom.functions.scores import DEFAULT_THRESHOLD
from tagloom.operators.examples import VAL, validate_examples, filter_valid_examples
from tagloom.operators.metrics import macro_averages, outcome_counts
from tagloom.plans.apply import apply_model
from tagloom.runtime import TooLargeError, create_summary_frame
from tagloom.sources.checkpoints import (
    Epoch,
    ModelLocation,
    WeightTable,
    load_epochs,
    load_model,
    save_model,
    save_weight_table,
    list_saved_epochs,
    resolve_weight_table,
)
from tagloom.sources.splits import read_examples
from tagloom.training.dataset import EncodedExamples
from tagloom.training.validation import place_of_best, validate

logger = logging.getLogger(__name__)


def evaluate_checkpoint(
    spark: SparkSession,
    splits_path: str,
    checkpoint: ModelLocation,
    split_names: Sequence[str] = (VAL,),
    text_col: str = "abstract_text",
    label_col: str = "labels",
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute macro precision, recall and F1 of a saved model on each split. Fails if the model does not exist.

    ``n_examples`` counts scored examples; ``n_skipped`` counts those with no text or an invalid label vector.
    """
    examples = read_examples(spark, splits_path, split_names, text_col, label_col)
    scored_df, codes = apply_model(examples, checkpoint, "example_id")

    # Keep each invalid example as one row with a null label index, so it is counted in the same pass.
    valid_logits = when(col("usable"), col("logits"))
    has_label = col("label_idx").isNotNull()
    return (
        validate_examples(scored_df, len(codes))
        .select(
            "split_name",
            "labels",
            posexplode_outer(valid_logits).alias("label_idx", "logit"),
        )
        .withColumn("bit", get("labels", "label_idx"))
        .groupBy("split_name", "label_idx")
        .agg(*outcome_counts(threshold))
        .groupBy("split_name")
        .agg(
            F.max(when(has_label, col("n")).otherwise(0)).alias("n_examples"),
            F.max(when(~has_label, col("n")).otherwise(0)).alias("n_skipped"),
            *macro_averages(where=has_label),
        )
    )


def publish_best_checkpoint(
    spark: SparkSession,
    val_path: str,
    run: str | WeightTable,
    model_location: str,
    text_col: str = "abstract_text",
    label_col: str = "labels",
) -> DataFrame:
    """Score all epochs of ``run`` on the validation split in one pass and publish the best by macro F1 (earliest on ties).

    Epochs that are too large to broadcast together are scored one by one, and a weight table of that size is
    published as a table. The existing model at ``model_location`` stays loadable until the new one is complete.
    """
    try:
        models = load_epochs(spark, run)
    except TooLargeError:
        models, f1_scores = {}, {}
        for epoch in (
            run.epochs(spark)
            if isinstance(run, WeightTable)
            else list_saved_epochs(spark, run)
        ):
            metrics = evaluate_checkpoint(
                spark, val_path, Epoch(run, epoch), [VAL], text_col, label_col
            ).first()
            f1_scores[epoch] = (metrics and metrics.macro_f1) or 0.0
    else:
        first_model = next(iter(models.values()))
        val_df = filter_valid_examples(
            read_examples(spark, val_path, [VAL], text_col, label_col),
            len(first_model.codes),
        )
        epoch_scores = validate(
            list(models.values()), EncodedExamples(val_df, first_model)
        )
        f1_scores = {epoch: scores.f1 for epoch, scores in zip(models, epoch_scores)}

    best_epoch = list(f1_scores)[place_of_best(list(f1_scores.values()))]
    if not models and (
        table_epoch := resolve_weight_table(spark, Epoch(run, best_epoch))
    ):
        save_weight_table(
            spark,
            table_epoch.run,
            best_epoch,
            model_location,
            val_f1=f1_scores[best_epoch],
        )
    else:
        model = models.get(best_epoch) or load_model(spark, Epoch(run, best_epoch))
        save_model(
            spark, model, model_location, epoch=best_epoch, val_f1=f1_scores[best_epoch]
        )
    logger.info(
        "Published epoch %d with val macro F1 %.4f at %s",
        best_epoch,
        f1_scores[best_epoch],
        model_location,
    )
    rows = [(epoch, f1, epoch == best_epoch) for epoch, f1 in f1_scores.items()]
    return create_summary_frame(
        spark, rows, "epoch int, val_f1 double, is_best boolean"
    )
