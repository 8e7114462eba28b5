"""Label vector validation, label balance and training order for prepared examples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, get, lit, sequence, when

from tagloom.functions.arrays import posexplode_unfiltered
from tagloom.functions.labels import (
    SUBJECT_CODES,
    code_array,
    is_label_vector,
    vector_bits,
)
from tagloom.operators.ranking import with_position_by_id, seeded_shuffle
from tagloom.runtime import materialize

TRAIN, VAL, TEST = SPLIT_NAMES = ("train", "val", "tst")

# Seed for shuffling training examples; splitting uses a separate seed.
TRAINING_SEED = 1


def is_valid_example(n_labels: int = len(SUBJECT_CODES)) -> Column:
    """Return whether an example has non-null (possibly empty) text and a valid label vector."""
    return col("abstract_text").isNotNull() & is_label_vector("label_vector", n_labels)


def validate_examples(
    examples_df: DataFrame, n_labels: int = len(SUBJECT_CODES)
) -> DataFrame:
    """Add the parsed ``labels`` (null if ``label_vector`` is invalid) and a ``usable`` flag."""
    labels = when(
        is_label_vector("label_vector", n_labels), vector_bits("label_vector")
    )
    return examples_df.withColumns(
        {"labels": labels, "usable": is_valid_example(n_labels)}
    )


def filter_valid_examples(
    examples_df: DataFrame, n_labels: int = len(SUBJECT_CODES)
) -> DataFrame:
    """Return the valid examples, replacing the ``label_vector`` string with the parsed ``labels``."""
    return (
        examples_df.filter(is_valid_example(n_labels))
        .withColumn("labels", vector_bits("label_vector"))
        .drop("label_vector")
    )


def filter_by_split(examples_df: DataFrame, *split_names: str) -> DataFrame:
    """Return the examples in the given splits."""
    return examples_df.filter(col("split_name").isin(*split_names))


def split_label_balance(
    examples_df: DataFrame, codes: Sequence[str] = SUBJECT_CODES
) -> DataFrame:
    """Count the positives per split and code, alongside the count expected from the split's size."""
    counts_df = (
        examples_df.select(
            "split_name", posexplode_unfiltered("labels").alias("label_idx", "bit")
        )
        .groupBy("split_name", "label_idx")
        .agg(count("*").alias("n_examples"), F.sum("bit").alias("n_positive"))
    )
    n_examples = col("n_examples")
    n_positive = col("n_positive")
    label_window = Window.partitionBy("label_idx")
    n_expected = (
        F.sum(n_positive).over(label_window).cast("double")
        * n_examples
        / F.sum(n_examples).over(label_window)
    )
    return counts_df.select(
        "split_name",
        get(code_array(codes), "label_idx").alias("code"),
        n_examples,
        n_positive,
        (n_positive / n_examples).alias("positive_share"),
        n_expected.alias("ideal_positive"),
    )


def epoch_batches(
    examples_df: DataFrame,
    epochs: int = 5,
    batch_size: int = 2,
    seed: int = TRAINING_SEED,
) -> DataFrame:
    """Assign a ``position`` and ``batch_id`` to every train and val example in each epoch.

    Train examples are reshuffled each epoch; val examples stay in file order.
    """
    if epochs < 1 or batch_size < 1:
        raise ValueError("epochs and batch_size must be at least 1")
    ids_df = materialize(
        filter_by_split(examples_df, TRAIN, VAL).select("example_id", "split_name")
    )
    epoch = explode(sequence(lit(1), lit(epochs)))
    train_df = seeded_shuffle(
        filter_by_split(ids_df, TRAIN).withColumn("epoch", epoch),
        "example_id",
        seed,
        within=["epoch"],
    )
    val_df = with_position_by_id(filter_by_split(ids_df, VAL), "example_id").withColumn(
        "epoch", epoch
    )
    batch_id = expr(f"position div {batch_size:d}").alias("batch_id")
    return train_df.unionByName(val_df).select(
        "epoch", "example_id", "split_name", "position", batch_id
    )
