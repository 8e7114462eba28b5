"""A toxicity classifier: logistic regression trained with FTRL-Proximal (McMahan et al., 2013).

Features are hashed unigrams, bigrams and 1-skip bigrams, plus word stems so that the model generalizes across
inflected forms. Per-coordinate learning rates let it learn a rare insult from a few examples. L1 regularization
keeps nearly all weights at exactly zero, and the non-zero weights are broadcast to score a corpus without a
shuffle.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    explode,
    lit,
    make_valid_utf8,
    sequence,
)
from xxhash import xxh3_64_intdigest

from tagloom.functions.tokens import map_batches
from tagloom.llm.batches import (
    HASH_FACTOR,
    chunk_bounds,
    prepare_session,
    run_bounds,
    iter_values,
)
from tagloom.operators.ranking import seeded_hash
from tagloom.runtime import (
    Scratch,
    broadcast_if_small,
    collect_with_limit,
    shuffle_partitions,
)

# Words, bigrams and stems are hashed into separate ranges, so the many bigrams cannot collide with a toxic word.
_HASH_BITS = 22
_FIRST_PAIR = 1 << _HASH_BITS
_FIRST_STEM = 2 << _HASH_BITS
_BIAS = 3 << _HASH_BITS
N_FEATURES = _BIAS + 1

# The value of an active feature, by type: word, bigram, stem, bias.
_FEATURE_VALUES = np.array([1.0, 0.25, 1.0, 4.0], np.float32)
# Stems are fixed-length byte prefixes, which keeps stemming language-independent.
_STEM_BYTES = (4, 6, 8)

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_WIDE_SEPARATORS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_NORMALIZE_BATCH_BYTES = 4 << 20
_NEGLIGIBLE_ERROR = 1e-3
# A negative prior makes a model with all-zero weights classify every text as clean.
_PRIOR_LOGIT = -2.0


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct feature indices of each full text. Null or empty texts have only the bias feature."""
    texts = texts.fill_null("")
    for start, stop in chunk_bounds(
        pc.binary_length(texts).to_numpy(), _NORMALIZE_BATCH_BYTES
    ):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts[start:stop]), _WIDE_SEPARATORS, " "
        )
        for text in iter_values(normalized.cast(pa.large_binary())):
            yield _word_features(text.translate(_PUNCTUATION_TO_SPACE).split())


def _word_features(words: list[bytes]) -> np.ndarray:
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    left_hashes = hashes * HASH_FACTOR
    bigrams = np.concatenate(
        [left_hashes[:-1] + hashes[1:], ~left_hashes[:-2] + hashes[2:]]
    )
    feature_groups = (
        _buckets(hashes),
        _FIRST_PAIR + _buckets(bigrams),
        _FIRST_STEM + _buckets(_stems(words)),
    )
    features = np.sort(np.concatenate([*feature_groups, np.int32([_BIAS])]))
    return features[run_bounds(features)[:-1]]


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes * HASH_FACTOR >> 64 - _HASH_BITS).astype(np.int32)


def _stems(words: list[bytes]) -> np.ndarray:
    """Encode each distinct stem as a big-endian integer. A repeated stem also emits its bitwise complement."""
    prefixes = np.sort(np.array(words, "S8").view(">u8").astype(np.uint64))
    stems = np.concatenate([prefixes >> 64 - 8 * n_bytes for n_bytes in _STEM_BYTES])
    # A trailing zero byte is padding, meaning the word is shorter than the stem length.
    stems = stems[stems & 0xFF != 0]
    bounds = run_bounds(stems)
    distinct = stems[bounds[:-1]]
    return np.concatenate([distinct, ~distinct[np.diff(bounds) > 1]])


def _probability(evidence: float) -> float:
    return 0.5 + 0.5 * math.tanh(0.5 * (_PRIOR_LOGIT + evidence))


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A sparse logistic regression model, stored as non-zero weights and their feature indices."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_frame(cls, weights: DataFrame) -> Self:
        """Load a model from a DataFrame of ``feature`` and ``weight`` with at most one row per hash bucket."""
        table = collect_with_limit(weights, N_FEATURES, "the toxicity model")
        return cls(table["feature"].to_numpy(), table["weight"].to_numpy())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a DataFrame that can be saved and reloaded with ``from_frame``."""
        return spark.createDataFrame(
            pa.table({"feature": self.features, "weight": self.weights})
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null is scored as an empty string."""
        prepare_session(SparkSession.active())
        return map_batches(
            make_valid_utf8(text), self, ToxicityModel.probabilities, "double"
        )

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Compute toxicity probabilities for one Arrow batch of texts."""
        margins = (
            self._contributions[features].sum(dtype=np.float64)
            for features in text_features(texts)
        )
        return pa.array(map(_probability, margins), pa.float64())

    @cached_property
    def _contributions(self) -> np.ndarray:
        dense = np.zeros(N_FEATURES, np.float32)
        dense[self.features] = (
            self.weights * _FEATURE_VALUES[self.features >> _HASH_BITS]
        )
        return dense


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with ``l1`` and ``l2`` regularization.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.

    Updates are sequential, so examples stream through a single learner. Training uses a seeded sample of at most
    ``max_examples`` labelled documents, whose features are computed across the cluster. Up to half of the sample
    is reserved for the minority class, so clean examples cannot crowd out toxic ones. Scores therefore reflect the
    class balance of the sample.
    """

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.01
    passes: int = 2
    max_examples: int = 30_000
    seed: int = 42

    def weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Compute closed-form weights from the accumulators ``z`` and ``sqrt_n`` (root of summed squared gradients)."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )

    def learn(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Train on the examples sequentially and yield the final non-zero weights."""
        z_acc, sqrt_n_acc = np.zeros((2, N_FEATURES), np.float32)
        for batch in batches:
            for feature_list, is_toxic in zip(
                batch["features"], batch["is_toxic"].to_pylist()
            ):
                features = feature_list.values.to_numpy()
                values = _FEATURE_VALUES[features >> _HASH_BITS]
                z = z_acc[features]
                sqrt_n = sqrt_n_acc[features]
                weights = self.weights(z, sqrt_n)
                if (
                    abs(error := _probability(weights @ values) - is_toxic)
                    > _NEGLIGIBLE_ERROR
                ):
                    sqrt_n_acc[features] = new_sqrt_n = np.hypot(sqrt_n, error * values)
                    z_acc[features] = (
                        z
                        + error * values
                        - (new_sqrt_n - sqrt_n) / self.alpha * weights
                    )
        active = np.flatnonzero(np.abs(z_acc) > self.l1).astype(np.int32)
        yield pa.record_batch(
            {
                "feature": active,
                "weight": self.weights(z_acc[active], sqrt_n_acc[active]),
            }
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, ftrl: Ftrl = Ftrl()
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels(doc_id, toxic)``.

    Null labels and labels with no matching document are ignored. A document with several labels is toxic if any of
    them is. Rows are deduplicated by id, keeping the lexicographically greatest text. Texts are never truncated, and
    other columns are ignored regardless of name. With no examples, the model classifies every text as clean. The
    result depends on the seed, but not on row order or partitioning.
    """
    spark = docs.sparkSession
    prepare_session(spark)

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_features(texts)), pa.list_(pa.int32()))

    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int") > 0).alias("is_toxic"))
        .dropna()
    )
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    with Scratch(spark, "toxicity") as scratch:
        sample = scratch.stage(
            _balanced_sample(
                scratch.stage(matched_labels), ftrl.max_examples, ftrl.seed
            )
        )
        texts = docs.select("doc_id", "text").join(broadcast_if_small(sample), "doc_id")
        examples = (
            texts.repartition(shuffle_partitions(spark), "doc_id")
            .groupBy("doc_id", "is_toxic")
            .agg(make_valid_utf8(F.max("text")).alias("text"))
            .withColumn("features", arrow_udf(extract_features, "array<int>")("text"))
            .select("doc_id", "is_toxic", "features")
        )
        ordered = (
            examples.repartition(1)
            .withColumn("pass", explode(sequence(lit(1), lit(ftrl.passes))))
            .sortWithinPartitions(
                "pass", seeded_hash(ftrl.seed, "order", "pass", "doc_id")
            )
        )
        return ToxicityModel.from_frame(
            scratch.stage(ordered.mapInArrow(ftrl.learn, "feature int, weight float"))
        )


def _balanced_sample(labels: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` labels, half per class. If one class has too few, the other makes up the difference."""
    is_toxic = col("is_toxic")
    sort_key = seeded_hash(seed, "sample", "doc_id")
    n_toxic, n_clean = labels.agg(count_if(is_toxic), count_if(~is_toxic)).first()
    n_toxic_sampled = min(n_toxic, max(size // 2, size - n_clean))
    toxic = labels.filter(is_toxic).orderBy(sort_key)
    clean = labels.filter(~is_toxic).orderBy(sort_key)
    return toxic.limit(n_toxic_sampled).union(clean.limit(size - n_toxic_sampled))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose full ``text`` scores below the threshold, preserving all columns regardless of name.

    Rows are scored independently, including duplicates, and null text is treated as an empty string. Empty input
    produces empty output.
    """
    return docs.filter(model.score("text") < threshold)
