"""Multi-label stratified splits that preserve label proportions, for any number of labels and rows.

Iterative stratification (Sechidis et al., 2011) assigns one row at a time and cannot be
parallelized. Sampling each label combination fails too, since many occur only once. Instead:

1. Rows are assigned to buckets of bounded size. Rows sharing a rare label are co-located, so that it
   is balanced locally; common labels and combinations are spread over all tasks.
2. Each bucket is split at random and then rebalanced: rows move between splits as long as that brings
   the labels closer to their target counts, with rare labels weighted highest.

Only ids and labels are shuffled. The result depends on them and the seed, not on the physical layout.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, explode, pmod, struct, xxhash64

from tagloom.models.ragged import Ragged
from tagloom.operators.examples import TEST, TRAIN, VAL
from tagloom.operators.ranking import DEFAULT_SEED, seeded_hash
from tagloom.runtime import broadcast_if_small, materialize, ship_package, task_count

HOLDOUT_SHARES = {TRAIN: 0.85, "holdout": 0.15}
ROWS_PER_BUCKET = 50_000

# A label is rare if random assignment would give each bucket fewer than this many of its rows.
_RARE_LABEL_ROWS_PER_BUCKET = 100
_CHUNKS_PER_BUCKET = 16
_MOVES_PER_SWEEP = 512
_MIN_GAIN = 1e-9
_SIZE_TOLERANCE = 2


def train_val_test_shares(
    val_share: float = 0.1, test_share: float = 0.05
) -> dict[str, float]:
    """Return the train, validation and test shares, assigning the remainder to train."""
    if not (val_share > 0 and test_share > 0 and val_share + test_share < 1):
        raise ValueError(
            f"shares of {val_share} for val and {test_share} for tst leave a split no room"
        )
    return {TRAIN: 1 - val_share - test_share, VAL: val_share, TEST: test_share}


def stratified_split(
    df: DataFrame,
    shares: Mapping[str, float],
    id_col: str = "row_id",
    labels_col: str = "codes",
    seed: int = DEFAULT_SEED,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Return the id and ``split_name`` of every row. ``labels_col`` is an array of the row's distinct labels."""
    if min(shares.values()) <= 0 or not math.isclose(sum(shares.values()), 1):
        raise ValueError(f"shares must be positive and add up to 1, not {dict(shares)}")
    labels_df = materialize(
        df.select(col(id_col).alias("id"), col(labels_col).alias("labels"))
    )
    n_buckets = max(1, math.ceil(labels_df.count() / rows_per_bucket))
    split_names = np.array(list(shares))
    fractions = np.array(list(shares.values()))

    def split_bucket(key: tuple[pa.Scalar, ...], bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([("drawn", "ascending"), ("id", "ascending")])
        label_lists = bucket["labels"].combine_chunks()
        labels = Ragged(
            label_lists.offsets.to_numpy(),
            label_lists.flatten().dictionary_encode().indices.to_numpy(),
        )
        # Each bucket rounds its target counts with a different offset, so rounding errors cancel instead of adding up.
        assignments = _assign_balanced_splits(
            labels, fractions, dither=(key[0].as_py() + 0.5) / n_buckets
        )
        return pa.table({"id": bucket["id"], "split_name": split_names[assignments]})

    ship_package(df.sparkSession)
    return (
        _with_bucket(labels_df, n_buckets, rows_per_bucket, seed)
        .withColumn("drawn", seeded_hash(seed, "split", "id"))
        .repartitionById(task_count(df.sparkSession, n_buckets), "bucket")
        .groupBy("bucket")
        .applyInArrow(
            split_bucket, f"id {dict(labels_df.dtypes)['id']}, split_name string"
        )
        .withColumnRenamed("id", id_col)
    )


def _with_bucket(
    df: DataFrame, n_buckets: int, rows_per_bucket: int, seed: int
) -> DataFrame:
    """Assign rows to buckets by hash, co-locating rows with a rare label in chunks that share their rarest label."""
    bucket_key = seeded_hash(seed, "bucket", "id")
    if n_buckets > 1:
        exploded_df = df.select("id", explode("labels").alias("label"))
        rare_labels = materialize(
            exploded_df.groupBy("label")
            .count()
            .filter(col("count") < _RARE_LABEL_ROWS_PER_BUCKET * n_buckets)
        )
        if not rare_labels.isEmpty():
            matched_df = exploded_df.join(broadcast_if_small(rare_labels), "label")
            df = df.join(
                matched_df.groupBy("id").agg(
                    F.min(struct("count", "label")).alias("rarest")
                ),
                "id",
                "left",
            )
            n_chunks = ceil(col("rarest.count") * _CHUNKS_PER_BUCKET / rows_per_bucket)
            bucket_key = coalesce(
                pmod(xxhash64("rarest.label"), n_buckets) + pmod(bucket_key, n_chunks),
                bucket_key,
            )
    return df.select(
        "id", "labels", pmod(bucket_key, n_buckets).cast("int").alias("bucket")
    )


def _assign_balanced_splits(
    labels: Ragged, shares: np.ndarray, dither: float
) -> np.ndarray:
    """Return the split index of each row in a bucket. The rows must already be in random order."""
    # Add a synthetic label to every row to track the split sizes.
    labels = labels.appended(int(labels.values.max(initial=-1)) + 1)
    label_counts = np.bincount(labels.values)
    boundaries = np.floor(label_counts[:, None] * np.cumsum(shares)[:-1] + dither)
    assignments = np.searchsorted(boundaries[-1], np.arange(len(labels)), side="right")

    excess = -np.diff(boundaries, prepend=0, append=label_counts[:, None])
    np.add.at(excess, (labels.values, assignments[labels.row_of_values()]), 1)
    weights = 1 / np.sqrt(label_counts)
    _rebalance_splits(labels, assignments, excess, weights)
    # Very rare labels all favor the largest split, so split sizes may need more weight to stay within tolerance.
    while np.abs(excess[-1]).max() > _SIZE_TOLERANCE:
        weights[-1] *= 2
        _rebalance_splits(labels, assignments, excess, weights)
    return assignments


def _rebalance_splits(
    labels: Ragged, assignments: np.ndarray, excess: np.ndarray, weights: np.ndarray
) -> None:
    """Greedily reassign rows in place to reduce the weighted squared ``excess`` (rows over target per label and split)."""
    move_cost = labels.sum_lookups(weights[:, None])[:, 0]
    moved = True
    while moved:
        moved = False
        weighted_excess = labels.sum_lookups(weights[:, None] * excess)
        gains = (
            weighted_excess[np.arange(len(labels)), assignments]
            - weighted_excess.min(axis=1)
            - move_cost
        )
        candidates = np.flatnonzero(gains > _MIN_GAIN)
        # Each move changes the gains of other rows, so a sweep samples candidates evenly across the ranking.
        ranking = candidates[np.argsort(-gains[candidates], kind="stable")]
        for row in ranking[:: 1 + len(ranking) // _MOVES_PER_SWEEP]:
            row_labels = labels.values[labels.offsets[row] : labels.offsets[row + 1]]
            row_excess = weights[row_labels] @ excess[row_labels]
            if (
                row_excess[assignments[row]] - row_excess.min() - move_cost[row]
                > _MIN_GAIN
            ):
                excess[row_labels, assignments[row]] -= 1
                assignments[row] = row_excess.argmin()
                excess[row_labels, assignments[row]] += 1
                moved = True
