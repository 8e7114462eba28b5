"""Exploratory profiling of the raw corpus: shape, null counts, summary statistics, sources and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators import dedup, profile, rows
from tagloom.plans import profile as profile_job
from tagloom.queries.inputs import (
    KEPT_SQL,
    WORD_COUNT_SQL,
    label_lists_sql,
    read_repartitioned,
    tokens_sql,
)
from tagloom.runtime import work_folder
from tagloom.sources.tables import (
    FLAG_COLUMNS,
    RECORD_COLUMNS,
    read_table,
    get_table_path,
)

# The two articles whose raw labels are spot-checked during profiling.
INSPECTED_ROW_IDS = (48, 49914)

_PREVIEW = ("title", "abstract_text", "meshroot")
_TEXT_COLUMNS = ("title", "abstract_text")


def _read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "articles")


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five articles in file order."""
    return rows.head_rows(_read_articles(spark, data_dir)).select(
        "row_id", "position", *_PREVIEW
    )


HEAD_ROWS_SQL = """
SELECT row_id, (row_number() OVER (ORDER BY row_id) - 1)::INT AS position, title, abstract_text, meshroot
FROM articles ORDER BY row_id LIMIT 5"""


def row_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up selected articles by ID to inspect their raw labels."""
    return rows.lookup_rows(_read_articles(spark, data_dir), INSPECTED_ROW_IDS).select(
        "row_id", *_PREVIEW
    )


ROW_LOOKUP_SQL = f"SELECT row_id, title, abstract_text, meshroot FROM articles WHERE row_id IN {INSPECTED_ROW_IDS}"


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all articles with the stale indicator columns dropped."""
    return rows.drop_flags(_read_articles(spark, data_dir))


DROP_COLUMNS_SQL = "SELECT row_id, title, abstract_text, headings, accession, journal, meshroot FROM articles"


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the corpus."""
    return profile.table_shape(_read_articles(spark, data_dir))


TABLE_SHAPE_SQL = """
SELECT count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE articles))::INT AS n_columns FROM articles"""


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type, non-null count and null count."""
    return profile.column_info(_read_articles(spark, data_dir))


COLUMN_INFO_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, {position} AS position, '{data_type}' AS data_type, "
    f"count({name}) AS n_non_null, count(*) - count({name}) AS n_null FROM articles"
    for position, (name, data_type) in enumerate(
        {"row_id": "bigint", **RECORD_COLUMNS}.items()
    )
)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column."""
    return column_info(spark, data_dir).select("column_name", "n_null")


NULL_COUNTS_SQL = f"SELECT column_name, n_null FROM ({COLUMN_INFO_SQL})"


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each numeric column except ``row_id``."""
    return profile.describe_numeric(_read_articles(spark, data_dir).drop("row_id"))


DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value, "
    "quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value "
    f"FROM (SELECT {name}::DOUBLE AS x FROM articles)"
    for name in ("accession", *FLAG_COLUMNS)
)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of titles and abstracts."""
    return profile.distinct_counts(_read_articles(spark, data_dir), _TEXT_COLUMNS)


DISTINCT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, count(DISTINCT {name}) AS n_distinct FROM articles"
    for name in _TEXT_COLUMNS
)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of titles and abstracts in a single scan."""
    return profile.approx_distinct_counts(
        _read_articles(spark, data_dir), _TEXT_COLUMNS
    )


def journal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile duplicates, malformed label lists and abstract length by journal."""
    return profile.profile_sources(read_repartitioned(spark, data_dir, "articles"))


JOURNAL_PROFILE_SQL = f"""
WITH {label_lists_sql("articles")}
SELECT journal, count(*) AS n_rows, count(DISTINCT abstract_text) AS n_texts, count(*) FILTER (is_kept) AS n_kept,
       count(*) FILTER (is_kept AND names IS NULL) AS n_bad_lists, avg({WORD_COUNT_SQL}) FILTER (is_kept) AS mean_words
FROM (SELECT *, row_id = min(row_id) OVER (PARTITION BY abstract_text) AS is_kept FROM parsed)
GROUP BY journal"""


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the stale flags and deduplicate by abstract, keeping the first row; fail if duplicates remain."""
    return dedup.deduplicate_texts(
        rows.drop_flags(_read_articles(spark, data_dir)), verify=True
    )


DEDUP_KEEP_FIRST_SQL = f"""
WITH {KEPT_SQL}
SELECT row_id, title, abstract_text, headings, accession, journal, meshroot FROM kept"""


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, excluding first occurrences, and the abstracts that have duplicates."""
    return dedup.duplicate_count(_read_articles(spark, data_dir))


DUPLICATE_COUNT_SQL = """
SELECT coalesce(sum(n), 0)::BIGINT AS n_rows, coalesce(sum(n - 1), 0)::BIGINT AS n_surplus,
       count(*) FILTER (n > 1) AS n_repeated_texts
FROM (SELECT count(*) AS n FROM articles GROUP BY abstract_text)"""


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each duplicate row to the row ID of its first occurrence."""
    return dedup.duplicate_rows(_read_articles(spark, data_dir))


DUPLICATE_ROWS_SQL = """
SELECT row_id, min(row_id) OVER (PARTITION BY abstract_text) AS first_row_id
FROM articles QUALIFY row_id > first_row_id"""


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows in each group of duplicate abstracts, numbered in file order."""
    return dedup.duplicate_groups(_read_articles(spark, data_dir))


DUPLICATE_GROUPS_SQL = """
SELECT row_id, min(row_id) OVER copies AS group_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY row_id) AS member_no
FROM articles WHERE abstract_text IS NOT NULL
WINDOW copies AS (PARTITION BY abstract_text) QUALIFY group_size > 1"""


def duplicate_label_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the labels lost when deduplication keeps only the first row for each abstract."""
    return dedup.duplicate_label_losses(read_repartitioned(spark, data_dir, "articles"))


DUPLICATE_LABEL_LOSSES_SQL = f"""
WITH {label_lists_sql("articles")},
copies AS (
    SELECT min(row_id) AS kept_row_id, count(*) AS n_copies,
           list_sort(list_distinct(arg_min(coalesce(codes, []), row_id))) AS of_first,
           list_sort(list_distinct(flatten(list(codes)))) AS of_all
    FROM parsed GROUP BY abstract_text)
SELECT kept_row_id, n_copies, array_to_string(of_first, ',') AS kept_codes,
       array_to_string([code FOR code IN of_all IF NOT list_contains(of_first, code)], ',') AS lost_codes
FROM copies WHERE of_first <> of_all"""


def profile_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full profiling job and return its one-row summary."""
    paths = get_table_path(data_dir, "articles"), get_table_path(data_dir, "wordpieces")
    return profile_job.profile_corpus(
        spark, *paths, work_folder(spark, "profile")
    ).summary


PROFILE_CORPUS_SQL = f"""
WITH RECURSIVE {KEPT_SQL}, {label_lists_sql("kept")}, {tokens_sql("kept")},
labelsets AS (SELECT count(*) AS n FROM labelled GROUP BY code_set)
SELECT count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE articles))::INT AS n_columns,
       (SELECT sum(n_null) FROM ({COLUMN_INFO_SQL}))::BIGINT AS n_null_cells,
       count(DISTINCT title) AS n_titles, count(DISTINCT abstract_text) AS n_texts,
       (SELECT count(*) FROM kept) AS n_kept, count(*) - (SELECT count(*) FROM kept) AS n_surplus,
       (SELECT count(*) FROM parsed WHERE names IS NULL) AS n_bad_lists,
       (SELECT count(DISTINCT name) FROM (SELECT unnest(names) AS name FROM labelled)) AS n_label_names,
       (SELECT count(*) FROM labelsets) AS n_labelsets,
       (SELECT count(*) FROM labelsets WHERE n = 1) AS n_singleton_labelsets,
       (SELECT avg({WORD_COUNT_SQL}) FROM kept) AS mean_words,
       (SELECT quantile_cont(len(tokens), 0.95) FROM tokenized) AS p95_tokens
FROM articles"""
