"""Profile a raw corpus, computing all text lengths in a single scan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    percentile,
    posexplode,
    struct,
    to_json,
    when,
)

from tagloom.functions.labels import is_label_list
from tagloom.functions.text import text_digest
from tagloom.models.tokenizers import Tokenizer
from tagloom.operators import labels, lengths
from tagloom.operators.dedup import DIGEST_COL, deduplicate_by_digest
from tagloom.operators.profile import column_info
from tagloom.plans.outputs import at_once, write_table, write_tables
from tagloom.runtime import (
    Scratch,
    materialize,
    create_summary_frame,
    repartition_if_needed,
)
from tagloom.sources.checkpoints import load_tokenizer
from tagloom.sources.csv_files import read_corpus

_LENGTHS = ("n_chars", "n_words", "n_tokens")
_SUMMARY_SCHEMA = (
    "n_rows bigint, n_columns int, n_null_cells bigint, n_titles bigint, n_texts bigint, n_kept bigint, "
    "n_surplus bigint, n_bad_lists bigint, n_label_names bigint, n_labelsets bigint, n_singleton_labelsets bigint, "
    "mean_words double, p95_tokens double"
)


@dataclass(frozen=True)
class CorpusProfile:
    """The single-row ``summary`` and its detail tables, each stored under its field name."""

    summary: DataFrame
    columns: DataFrame
    label_counts: DataFrame
    labelset_frequencies: DataFrame
    length_histograms: DataFrame
    malformed_records: DataFrame


def profile_corpus(
    spark: SparkSession,
    corpus_path: str,
    vocabulary_path: str,
    output_folder: str,
    null_markers: Sequence[str] = (),
) -> CorpusProfile:
    """Profile a CSV or Parquet corpus: size, missing values, duplicates, labels, label sets and lengths.

    Malformed CSV records are excluded from the statistics and listed in ``malformed_records``.
    """
    with Scratch(spark, "profile") as scratch:
        corpus = read_corpus(spark, corpus_path, scratch, null_markers)
        dtypes = [dtype for _, dtype in corpus.articles().dtypes]
        articles = repartition_if_needed(corpus.articles(DIGEST_COL), "row_id")
        features = scratch.stage(
            _compute_row_features(articles, load_tokenizer(spark, vocabulary_path))
        )
        deduped = materialize(
            deduplicate_by_digest(features).select("row_id", "meshroot", *_LENGTHS)
        )
        label_list_counts = materialize(labels.aggregate_label_lists(deduped))
        details = {
            "columns": column_info(features.select("present.*")).withColumn(
                "data_type", get(lit(dtypes), "position")
            ),
            "label_counts": labels.label_distribution(label_list_counts),
            "labelset_frequencies": labels.labelset_frequencies(label_list_counts),
            "length_histograms": lengths.length_histograms(deduped),
            "malformed_records": corpus.malformed(),
        }
        tables, row_stats, text_stats, label_stats = at_once(
            spark,
            lambda: write_tables(details, output_folder),
            lambda: _compute_row_stats(features),
            lambda: _compute_text_stats(deduped),
            lambda: _compute_label_stats(label_list_counts),
        )
    summary_row = (
        *(
            row_stats.n_rows,
            len(dtypes),
            row_stats.n_null_cells or 0,
            row_stats.n_titles,
        ),
        *(
            text_stats.n_texts,
            text_stats.n_kept,
            row_stats.n_rows - text_stats.n_kept,
            text_stats.n_bad_lists,
        ),
        *(*label_stats, text_stats.mean_words, text_stats.p95_tokens),
    )
    summary = write_table(
        create_summary_frame(spark, [summary_row], _SUMMARY_SCHEMA),
        output_folder,
        "summary",
    )
    return CorpusProfile(summary, **tables)


def _compute_row_features(articles: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Reduce each row to the compact set of features needed for profiling."""
    columns = articles.drop(DIGEST_COL).columns
    # Each presence flag is null wherever its source column is null, which preserves the null counts.
    present = struct(
        *[when(isnotnull(name), True).alias(name) for name in columns]
    ).alias("present")
    n_nulls = sum(isnull(name).cast("int") for name in columns).alias("n_nulls")
    title_digest = when(isnotnull("title"), text_digest("title")).alias("title_digest")
    with_lengths = lengths.with_token_counts(
        lengths.with_text_lengths(articles), tokenizer
    )
    return with_lengths.select(
        "row_id", DIGEST_COL, title_digest, present, n_nulls, "meshroot", *_LENGTHS
    )


def _compute_row_stats(features: DataFrame) -> Row:
    return features.agg(
        count("*").alias("n_rows"),
        F.sum("n_nulls").alias("n_null_cells"),
        count_distinct("title_digest").alias("n_titles"),
    ).first()


def _compute_text_stats(deduped: DataFrame) -> Row:
    """Compute counts and length statistics for the deduplicated texts.

    The exact ``percentile`` is cheap here: it keeps one count per distinct length, and lengths have low cardinality.
    """
    return deduped.agg(
        count("*").alias("n_kept"),
        count("n_chars").alias("n_texts"),
        count_if(~is_label_list("meshroot")).alias("n_bad_lists"),
        avg("n_words").alias("mean_words"),
        percentile("n_tokens", 0.95).alias("p95_tokens"),
    ).first()


def _compute_label_stats(label_list_counts: DataFrame) -> Row:
    """Count distinct label names, distinct label sets, and label sets that occur in only one article."""
    items = array_prepend("names", to_json("codes"))
    item_counts = (
        label_list_counts.select("n_articles", posexplode(items).alias("place", "item"))
        .groupBy((col("place") == 0).alias("is_set"), "item")
        .agg(F.sum("n_articles").alias("n"))
    )
    is_set = col("is_set")
    return item_counts.agg(
        count_if(~is_set), count_if(is_set), count_if(is_set & (col("n") == 1))
    ).first()
