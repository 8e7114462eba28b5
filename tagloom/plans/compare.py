"""Compare two saved models on the same examples to decide which one to serve."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, get, inline, lit, struct, when

from tagloom.functions.arrays import posexplode_unfiltered
from tagloom.functions.labels import code_array
from tagloom.functions.scores import DEFAULT_THRESHOLD, is_predicted
from tagloom.operators.examples import TEST, VAL, filter_valid_examples
from tagloom.operators.metrics import (
    precision_recall_f1,
    macro_averages,
    outcome_counts,
)
from tagloom.plans.apply import Scorer
from tagloom.plans.outputs import write_tables
from tagloom.runtime import Scratch, repartition_if_needed
from tagloom.sources.checkpoints import ModelLocation
from tagloom.sources.splits import read_examples


class ModelComparison(NamedTuple):
    """``per_code`` has each model's F1 and count of examples only it predicts correctly; ``macro_metrics`` has macro averages."""

    per_code: DataFrame
    macro_metrics: DataFrame


def compare_checkpoints(
    spark: SparkSession,
    splits_path: str,
    checkpoints: Mapping[str, ModelLocation],
    output_folder: str,
    split_names: Sequence[str] = (VAL, TEST),
    text_col: str = "abstract_text",
    label_col: str = "labels",
    threshold: float = DEFAULT_THRESHOLD,
) -> ModelComparison:
    """Score the valid examples of the given splits with two named ``checkpoints`` in one pass, and write the comparison.

    For a model named x, ``per_code`` has the columns ``x_f1`` and ``n_x_only``. Every code is listed for every split
    that has a valid example. Fails before reading any examples if a model does not exist or the models' codes differ.
    """
    if len(checkpoints) != 2:
        raise ValueError(f"a comparison takes two checkpoints, not {len(checkpoints)}")
    names = list(checkpoints)
    scorers = [Scorer(spark, location) for location in checkpoints.values()]
    if (codes := tuple(scorers[0].codes)) != tuple(scorers[1].codes):
        raise ValueError(f"{names[0]} and {names[1]} predict different codes")

    examples = read_examples(spark, splits_path, split_names, text_col, label_col)
    scored_df = filter_valid_examples(
        repartition_if_needed(examples, "example_id"), len(codes)
    )
    for model_idx, scorer in enumerate(scorers):
        scored_df = scorer.apply(
            scored_df, "example_id", "abstract_text"
        ).withColumnRenamed("logits", f"logits_{model_idx}")

    logits = [get(f"logits_{model_idx}", "label_idx") for model_idx in range(2)]
    model_structs = [
        struct(
            lit(name).alias("model"),
            model_logit.alias("logit"),
            other_logit.alias("rival"),
        )
        for name, model_logit, other_logit in zip(names, logits, logits[::-1])
    ]
    is_correct = [
        is_predicted(col(logit_col), threshold) == (col("bit") == 1)
        for logit_col in ("logit", "rival")
    ]
    outcomes = (
        scored_df.select(
            "split_name",
            "logits_0",
            "logits_1",
            posexplode_unfiltered("labels").alias("label_idx", "bit"),
        )
        .select("split_name", "label_idx", "bit", inline(array(*model_structs)))
        .groupBy("split_name", "label_idx", "model")
        .agg(
            *outcome_counts(threshold),
            count_if(is_correct[0] & ~is_correct[1]).alias("n_only"),
        )
    )
    with Scratch(spark, "comparison") as scratch:
        counts = scratch.stage(outcomes)
        n_examples = F.max("n").alias("n_examples")
        is_model = {name: col("model") == name for name in names}
        per_code_df = counts.groupBy(
            "split_name", get(code_array(codes), "label_idx").alias("code")
        ).agg(
            n_examples,
            F.max(col("tp") + col("fn")).alias("n_positive"),
            *[
                F.max(when(is_model[name], precision_recall_f1()["f1"])).alias(
                    f"{name}_f1"
                )
                for name in names
            ],
            *[
                F.max(when(is_model[name], col("n_only"))).alias(f"n_{name}_only")
                for name in names
            ],
        )
        macro_df = counts.groupBy("split_name", "model").agg(
            n_examples, *macro_averages()
        )
        return ModelComparison(
            **write_tables(
                {"per_code": per_code_df, "macro_metrics": macro_df}, output_folder
            )
        )
