"""Label queries on the deduplicated corpus: vocabulary, distribution and co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove, col, size

from tagloom.functions.labels import print_label_vector
from tagloom.operators import labels
from tagloom.operators.dedup import deduplicate_texts
from tagloom.operators.rows import flag_columns
from tagloom.plans.prepare import relabel_corpus
from tagloom.queries.inputs import KEPT_SQL, label_lists_sql
from tagloom.runtime import materialize, work_folder
from tagloom.sources.tables import FLAG_COLUMNS, read_table

_LABELLED_SQL = f"{KEPT_SQL}, {label_lists_sql('kept')}"
_TAGGED_SQL = f"{_LABELLED_SQL}, tagged AS (SELECT row_id, unnest(code_set) AS code FROM labelled)"
_VECTORS_SQL = f"""{_TAGGED_SQL},
vectors AS (
    SELECT row_id, [list_contains(code_set, code)::INT FOR code IN code_order] AS labels, len(code_set)::INT AS n_labels
    FROM (SELECT *, (SELECT coalesce(list(DISTINCT code ORDER BY code), []) FROM tagged) AS code_order
          FROM labelled))"""


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_texts(read_table(spark, data_dir, "articles"))


def _read_label_list_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.aggregate_label_lists(_kept(spark, data_dir))


def label_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each article's label list into names and codes, flagging malformed lists."""
    parsed = labels.parse_label_lists(read_table(spark, data_dir, "articles"))
    return parsed.select("row_id", "is_bad", "names", "codes")


LABEL_LISTS_SQL = f"WITH {label_lists_sql('articles')} SELECT row_id, names IS NULL AS is_bad, names, codes FROM parsed"


def label_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct label name with its article count."""
    return labels.label_vocabulary(_read_label_list_counts(spark, data_dir))


LABEL_VOCABULARY_SQL = f"""
WITH {_LABELLED_SQL}
SELECT name, (row_number() OVER (ORDER BY name) - 1)::INT AS name_idx, count(DISTINCT row_id) AS n_articles
FROM (SELECT row_id, unnest(names) AS name FROM labelled) GROUP BY name"""


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup table from code to name and vector index, shared by data preparation and prediction."""
    return labels.label_dictionary(_read_label_list_counts(spark, data_dir))


LABEL_DICTIONARY_SQL = f"""
WITH {_LABELLED_SQL}
SELECT code, (row_number() OVER (ORDER BY code) - 1)::INT AS label_idx, max(one) AS name
FROM (SELECT unnest(codes) AS code, unnest(names) AS one FROM labelled) GROUP BY code"""


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deduplicated articles with and without each label."""
    return labels.label_distribution(_read_label_list_counts(spark, data_dir))


LABEL_DISTRIBUTION_SQL = f"""
WITH {_TAGGED_SQL}
SELECT code, (SELECT count(*) FROM labelled) - count(*) AS n_zero, count(*) AS n_one FROM tagged GROUP BY code"""


def missing_label_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that occur in the label lists but have no indicator column."""
    deduplicated = _kept(spark, data_dir)
    return labels.missing_label_columns(
        labels.aggregate_label_lists(deduplicated), flag_columns(deduplicated)
    )


MISSING_LABEL_COLUMNS_SQL = f"""
WITH {_TAGGED_SQL}
SELECT code, count(*) AS n_articles, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM tagged WHERE code NOT IN {tuple(name[-1].upper() for name in FLAG_COLUMNS)} GROUP BY code"""


def stale_indicator_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches and mismatches between each source indicator column and the label lists."""
    return labels.audit_stale_indicators(_kept(spark, data_dir))


STALE_INDICATOR_AUDIT_SQL = f"WITH {_LABELLED_SQL}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{name[-1].upper()}' AS code,
       count(*) FILTER (flag = 1 AND listed) AS n_both, count(*) FILTER (flag = 1 AND NOT listed) AS n_flag_only,
       count(*) FILTER (flag = 0 AND listed) AS n_list_only, count(*) FILTER (flag = 0 AND NOT listed) AS n_neither,
       count(*) FILTER (flag IS NULL OR flag NOT IN (0, 1)) AS n_unknown
FROM (SELECT {name} AS flag, list_contains(codes, '{name[-1].upper()}') AS listed FROM labelled)"""
    for name in FLAG_COLUMNS
)


def filter_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated articles with label K, which has no indicator column."""
    articles = read_table(spark, data_dir, "articles").select(
        "row_id", "title", "abstract_text", "meshroot"
    )
    return labels.deduplicate_and_filter_by_code(articles, "K")


FILTER_BY_LABEL_SQL = f"""
WITH {_LABELLED_SQL}
SELECT row_id, title, abstract_text, meshroot FROM labelled WHERE list_contains(codes, 'K')"""


def multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus with a rebuilt 0/1 indicator column per code and return each article's multi-hot vector."""
    relabelled = relabel_corpus(
        read_table(spark, data_dir, "articles"), work_folder(spark, "relabelled")
    )
    return relabelled.select(
        "row_id", "labels", size(array_remove("labels", 0)).alias("n_labels")
    )


MULTI_HOT_SQL = f"WITH {_VECTORS_SQL} SELECT * FROM vectors"


def label_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each article's label vector in the format used by the prepared CSV files."""
    deduplicated = materialize(_kept(spark, data_dir).select("row_id", "meshroot"))
    relabelled = labels.relabel(
        deduplicated, list(labels.discover_labels(deduplicated))
    )
    return relabelled.select(
        "row_id", print_label_vector(col("labels")).alias("label_vector")
    )


LABEL_VECTOR_SQL = f"""
WITH {_VECTORS_SQL}
SELECT row_id, '[' || array_to_string(labels, ' ') || ']' AS label_vector FROM vectors"""


def labelset_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of articles for each label set."""
    return labels.labelset_frequencies(_read_label_list_counts(spark, data_dir))


LABELSET_FREQUENCIES_SQL = f"""
WITH {_LABELLED_SQL}
SELECT array_to_string(code_set, ',') AS labelset, count(*) AS n_articles,
       count(*) / (SELECT count(*) FROM labelled) AS share
FROM labelled GROUP BY labelset"""


def singleton_labelsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find label sets that occur only once and therefore prevent a split stratified by label set."""
    return labels.singleton_labelsets(_read_label_list_counts(spark, data_dir))


SINGLETON_LABELSETS_SQL = f"""
WITH {_LABELLED_SQL}
SELECT array_to_string(code_set, ',') AS labelset, row_id, len(code_set)::INT AS n_labels
FROM labelled QUALIFY count(*) OVER (PARTITION BY labelset) = 1"""


def frequent_heading_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fine-grained heading sets found in at least 0.1% of articles, with approximate counts."""
    return labels.frequent_labelsets(_kept(spark, data_dir), "headings")


FREQUENT_HEADING_SETS_SQL = f"""
WITH {KEPT_SQL}, {label_lists_sql("kept", "headings")}
SELECT array_to_string(code_set, ',') AS labelset, count(*) AS n_articles
FROM labelled GROUP BY labelset HAVING 1000 * count(*) >= (SELECT count(*) FROM labelled)"""


def label_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count and lift for each label pair."""
    return labels.label_cooccurrence(_read_label_list_counts(spark, data_dir))


LABEL_COOCCURRENCE_SQL = f"""
WITH {_TAGGED_SQL},
counted AS (SELECT *, count(*) OVER (PARTITION BY code) AS n FROM tagged)
SELECT a.code AS code_a, b.code AS code_b, a.n AS n_a, b.n AS n_b, count(*) AS n_both,
       count(*) * (SELECT count(*) FROM labelled) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.row_id = b.row_id AND a.code < b.code GROUP BY 1, 2, 3, 4"""
