"""Mix sources to target weights using systematic sampling (Madow, 1949).

Within each source, a running total of expected copy counts, shifted by a single random offset, assigns each document
an interval. A document is emitted once per integer in its interval, so its copy count is the expected count rounded
up or down. Documents are ordered by size, so the number of words sampled from a source differs from its target by
at most the length of its longest document.
"""

import random
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    floor,
    inline,
    lit,
    regexp_count,
    struct,
)

from tagloom.operators.ranking import (
    DEFAULT_SEED,
    seeded_hash,
    compute_range_boundaries,
    with_range_bucket,
    with_running_totals,
)
from tagloom.runtime import Scratch, collect_with_limit, create_summary_frame, stage

MAX_SOURCES = 1_000_000

Source = str | None
Weights = Mapping[Source, float]

# Expected copy counts are decimals with this scale, so running totals are exact regardless of summation order.
_DECIMAL_SCALE = 14
_RATE_SCHEMA = (
    "rate_source string, source_no int, source_size bigint, target double, "
    f"expected decimal(18, {_DECIMAL_SCALE}), offset decimal(18, {_DECIMAL_SCALE})"
)


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def source_targets(
    sizes: Mapping[Source, int], weights: Weights, total: Fraction, max_repeats: int
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight. Cap each source at ``max_repeats`` times its size and redistribute the excess."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            total * active_weights[source] / remaining_weight,
            Fraction(max_repeats * sizes[source]),
        )
        total = total - targets[source]
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    scale: float = 1.0,
    max_repeats: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each document's ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies``.

    The mix targets ``scale`` times the word count of ``docs``. ``weights`` may be a callable, which receives the
    sources in code point order with null last. Null is treated as a regular source. Sources with no weight or no
    words are not sampled. Rows with the same id and source, including null ids, are aggregated into one document
    by summing their sizes. Empty input gives an empty plan. Text is never truncated, and other columns are ignored,
    regardless of name. The plan depends on the seed, which also breaks ties in size, but not on partitioning or
    row order.
    """
    if scale < 0 or not 0 < max_repeats < 10 ** (18 - _DECIMAL_SCALE):
        raise ValueError(
            f"cannot mix to {scale} times the words with up to {max_repeats} repeats"
        )
    spark = docs.sparkSession
    with Scratch(spark, "mixing") as scratch:
        word_counts = docs.select(
            "doc_id", col("source").cast("string"), word_count("text").alias("size")
        )
        sizes = word_counts.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
        # Add a random fraction as a tiebreaker, so even large groups of equal size can be split across range buckets.
        sizes = scratch.stage(
            sizes.withColumn(
                "place", col("size") + seeded_hash(seed, "mix", "doc_id") / 2.0**64
            )
        )
        totals = collect_with_limit(
            sizes.groupBy("source").agg(F.sum("size").alias("size")),
            MAX_SOURCES,
            "the mix",
        )
        source_sizes = dict(zip(*totals.sort_by("source").to_pydict().values()))
        weights = weights(list(source_sizes)) if callable(weights) else weights
        targets = source_targets(
            source_sizes,
            weights,
            Fraction(scale) * sum(source_sizes.values()),
            max_repeats,
        )

        rates = create_summary_frame(
            spark, _rate_rows(source_sizes, targets, seed), _RATE_SCHEMA
        )
        sizes_with_rates = sizes.join(
            broadcast(rates), col("source").eqNullSafe(col("rate_source"))
        )
        bucketed = with_range_bucket(
            sizes_with_rates, "place", compute_range_boundaries(sizes, "place")
        )
        cumulative = with_running_totals(
            bucketed, ["source_no"], struct("place", "doc_id"), ["expected"]
        )
        interval_end = col("running_expected").cast(
            f"decimal(32, {_DECIMAL_SCALE})"
        ) + col("offset")
        copies = (
            (floor(interval_end) - floor(interval_end - col("expected")))
            .cast("int")
            .alias("copies")
        )
        return stage(
            cumulative.select(
                "doc_id", "source", "size", "source_size", "target", copies
            ),
            "mix-plan",
        )


def _rate_rows(
    sizes: Mapping[Source, int], targets: Mapping[Source, Fraction], seed: int
) -> list[tuple]:
    rows = []
    for source_no, (source, size) in enumerate(sizes.items()):
        expected = round(targets[source] / size * 10**_DECIMAL_SCALE) if size else 0
        offset = random.Random(f"{seed} {source!r}").randrange(10**_DECIMAL_SCALE)
        fixed_point = [
            Decimal(unscaled).scaleb(-_DECIMAL_SCALE) for unscaled in (expected, offset)
        ]
        rows.append((source, source_no, size, float(targets[source]), *fixed_point))
    return rows


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its ``copies`` in the plan, preserving all columns regardless of name.

    The join on id and source is null-safe. Rows with a duplicate key are each replicated, and rows missing from the
    plan are dropped. Text passes through unchanged, even if null or long. Empty input gives an empty result.
    """
    rows = docs.select(
        struct("doc_id", col("source").cast("string").alias("source")).alias("key"),
        struct("*"),
    )
    copy_counts = plan.filter(col("copies") > 0).select(
        struct("doc_id", "source").alias("key"), "copies"
    )
    return (
        rows.toDF("key", "row")
        .join(copy_counts, "key")
        .select(inline(array_repeat("row", "copies")))
    )
