"""Column expressions that convert logits to probabilities, predictions and losses."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    coalesce,
    exp,
    greatest,
    isnan,
    lit,
    log1p,
    size,
    transform,
    zip_with,
)

DEFAULT_THRESHOLD = 0.5


def is_finite_vector(values: Column | str, length: int) -> Column:
    """Check whether an array has exactly ``length`` elements, none of them null, NaN or infinite."""
    # NaN sorts above infinity, and array_contains returns null if there is no match and the array has a null.
    all_finite = (array_max(values) < math.inf) & ~array_contains(
        values, lit(-math.inf).cast("float")
    )
    return coalesce((size(values) == length) & all_finite, lit(False))


def sigmoid(logit: Column) -> Column:
    """Convert a logit to a probability."""
    return 1 / (1 + exp(-logit))


def threshold_logit(threshold: float) -> float:
    """Convert a probability threshold to a logit. Comparing logits avoids precision loss near 0."""
    if not 0 < threshold < 1:
        raise ValueError(f"the threshold must lie between 0 and 1, not {threshold}")
    return math.log(threshold / (1 - threshold))


def is_predicted(logit: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Check whether the probability is strictly above the threshold. False for null and NaN."""
    return logit.isNotNull() & ~isnan(logit) & (logit > threshold_logit(threshold))


def decisions(logits: Column | str, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Threshold logits into a multi-hot vector of predicted labels."""
    return transform(logits, lambda logit: is_predicted(logit, threshold).cast("int"))


def cross_entropy(logit: Column, bit: Column) -> Column:
    """Compute binary cross-entropy ``ln(1 + e^z) - y z`` in a numerically stable form that avoids overflow."""
    logit = logit.cast("double")
    return greatest(logit, lit(0.0)) - logit * bit + log1p(exp(-F.abs(logit)))


def mean_cross_entropy(logits: Column | str, targets: Column | str) -> Column:
    """Compute a row's cross-entropy, averaged over its labels."""
    losses = zip_with(logits, targets, cross_entropy)
    return aggregate(losses, lit(0.0), lambda acc, loss: acc + loss) / size(logits)
