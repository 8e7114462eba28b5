"""Text length statistics and truncation at a given model input length.

The summaries operate on counts per distinct length. Cardinality stays low: a corpus needs ``k ** 2 / 2``
characters to have ``k`` distinct lengths.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    percentile_approx,
    posexplode,
    sequence,
    struct,
    try_element_at,
    when,
)

from tagloom.functions.text import char_count, word_count
from tagloom.functions.tokens import token_counts
from tagloom.models.tokenizers import (
    DEFAULT_MAX_LENGTH,
    MODEL_LENGTH_LIMIT,
    Tokenizer,
    max_content_tokens,
)
from tagloom.operators.quantiles import exact_percentiles

# The percentiles of the length report, and the number of histogram bins for each measure.
PERCENTS = (50, 75, 90, 95, 99, 100)
HISTOGRAM_BINS = {"chars": 50, "words": 10, "tokens": 50}

# The relative rank error of ``percentile_approx`` is at most 1 / accuracy.
_SKETCH_ACCURACY = 10_000


def with_text_lengths(df: DataFrame, text_col: str = "abstract_text") -> DataFrame:
    """Add ``n_chars`` and ``n_words``. Call this before deduplicating to shuffle the counts instead of the text."""
    return df.withColumns(
        {"n_chars": char_count(text_col), "n_words": word_count(text_col)}
    )


def with_token_counts(
    df: DataFrame, tokenizer: Tokenizer, text_col: str = "abstract_text"
) -> DataFrame:
    """Add ``n_tokens`` and ``n_unknown`` for the untruncated text, excluding special tokens."""
    return df.withColumn("counts", token_counts(text_col, tokenizer)).select(
        *df.columns, "counts.*"
    )


def _count_texts_by_length(lengths_df: DataFrame, length_col: str) -> DataFrame:
    # Filter on the aggregate: a filter on the length itself would be pushed down and tokenize each text twice.
    counts_df = lengths_df.groupBy(col(length_col).alias("value")).agg(
        count(length_col).alias("n")
    )
    return counts_df.filter(col("n") > 0)


def length_percentiles(
    lengths_df: DataFrame,
    length_col: str = "n_tokens",
    percentiles: Sequence[int] = PERCENTS,
) -> DataFrame:
    """Return one row per ``pct`` with the exact, interpolated length percentile, or null if there are no texts."""
    wide_df = exact_percentiles(
        _count_texts_by_length(lengths_df, length_col), percentiles, steps=()
    )
    pct_structs = [
        struct(lit(pct).alias("pct"), col(f"p{pct}").alias(length_col))
        for pct in percentiles
    ]
    return wide_df.select(inline(array(*pct_structs)))


def recommend_max_length(
    lengths_df: DataFrame, limit: int = MODEL_LENGTH_LIMIT
) -> DataFrame:
    """Return the input length that covers 95% of the texts, capped at ``limit``, and the number of longer texts."""
    counts_df = _count_texts_by_length(lengths_df, "n_tokens")
    p95 = col("p95")
    max_length = least(ceil(p95), lit(limit)).cast("int")
    return counts_df.withColumn(
        "p95", exact_percentiles(counts_df, [95], steps=()).scalar()
    ).agg(
        coalesce(F.sum("n"), lit(0)).alias("n_texts"),
        F.max(p95).alias("p95_tokens"),
        F.max(max_length).alias("max_length"),
        coalesce(F.sum(when(col("value") > max_length, col("n"))), lit(0)).alias(
            "n_longer"
        ),
    )


def length_histograms(
    lengths_df: DataFrame, bins: Mapping[str, int] = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram of ``n_<measure>`` for each measure in ``bins``, including empty bins.

    The last bin includes its upper edge. If all lengths are equal, the range extends 0.5 on either side.
    """
    length_structs = [
        struct(
            lit(measure).alias("measure"),
            lit(n_bins).alias("n_bins"),
            col(f"n_{measure}").alias("length"),
        )
        for measure, n_bins in bins.items()
    ]
    counts_df = (
        lengths_df.select(inline(array(*length_structs)))
        .dropna()
        .groupBy("measure", "n_bins", "length")
        .count()
    )

    # Double the lengths so that the 0.5 margins and bin assignment use integer arithmetic.
    doubled = 2 * col("length").cast("bigint")
    minimum, maximum = (
        agg_fn(doubled).over(Window.partitionBy("measure")) for agg_fn in (F.min, F.max)
    )
    margin = (minimum == maximum).cast("int")
    nonempty_bins_df = (
        counts_df.withColumns(
            {
                "doubled": doubled,
                "start": minimum - margin,
                "span": maximum - minimum + 2 * margin,
            }
        )
        .withColumn(
            "bin", expr("int(least((doubled - start) * n_bins div span, n_bins - 1))")
        )
        .groupBy("measure", "n_bins", "start", "span", "bin")
        .agg(F.sum("count").alias("n_articles"))
        .groupBy("measure", "n_bins", "start", "span")
        .agg(
            map_from_entries(collect_list(struct("bin", "n_articles"))).alias("filled")
        )
    )
    bin_idx = col("bin")
    lower, upper = (
        (col("start") + col("span") * edge / col("n_bins")) / 2
        for edge in (bin_idx, bin_idx + 1)
    )
    return nonempty_bins_df.withColumn(
        "bin", explode(sequence(lit(0), col("n_bins") - 1))
    ).select(
        "measure",
        "bin",
        lower.alias("lower_edge"),
        upper.alias("upper_edge"),
        coalesce(try_element_at("filled", bin_idx), lit(0)).alias("n_articles"),
    )


def _lengths_by_code(lengths_df: DataFrame) -> DataFrame:
    return lengths_df.select(
        "n_tokens",
        explode(when(col("n_tokens").isNotNull(), col("codes"))).alias("code"),
    )


def truncation_by_label(
    lengths_df: DataFrame,
    max_lengths: Sequence[int] = (DEFAULT_MAX_LENGTH, MODEL_LENGTH_LIMIT),
) -> DataFrame:
    """Count the truncated texts and lost tokens per input length and code. Requires ``codes`` and ``n_tokens``."""
    limits = [
        struct(lit(n).alias("max_length"), lit(max_content_tokens(n)).alias("room"))
        for n in max_lengths
    ]
    lost_tokens = greatest(col("n_tokens") - col("room"), lit(0))
    return (
        _lengths_by_code(lengths_df)
        .select("*", inline(array(*limits)))
        .groupBy("max_length", "code")
        .agg(
            count("*").alias("n_articles"),
            count_if(lost_tokens > 0).alias("n_truncated"),
            F.sum("n_tokens").alias("total_tokens"),
            F.sum(lost_tokens).alias("lost_tokens"),
        )
    )


def approx_percentiles_by_label(
    lengths_df: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate token-count percentiles per code; p100 is the exact maximum. Requires ``codes`` and ``n_tokens``."""
    stats_df = (
        _lengths_by_code(lengths_df)
        .groupBy("code")
        .agg(
            count("*").alias("n_articles"),
            percentile_approx(
                "n_tokens", [pct / 100 for pct in percentiles], _SKETCH_ACCURACY
            ).alias("estimates"),
            F.max("n_tokens").alias("longest"),
        )
    )
    estimate = when(col("pct") == 100, col("longest")).otherwise(
        get("estimates", "place")
    )
    return stats_df.select(
        "*", posexplode(lit(list(percentiles))).alias("place", "pct")
    ).select("code", "pct", "n_articles", estimate.alias("n_tokens"))
