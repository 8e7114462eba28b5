"""Label discovery, counting and encoding.

The counting operators take the output of ``aggregate_label_lists``, which has one row per distinct list literal.
Many articles share a literal, so each one is parsed and exploded once and weighted by its article count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    get,
    posexplode,
    size,
    struct,
    when,
)

from tagloom.functions.arrays import explode_unfiltered, posexplode_unfiltered
from tagloom.functions.labels import (
    code_array,
    code_set,
    is_label_list,
    join_codes,
    label_names,
    parse_label_names,
    multi_hot,
    name_code,
    name_codes,
)
from tagloom.operators.dedup import DIGEST_COL, deduplicate_by_digest, with_digest
from tagloom.operators.frequent import frequent_values
from tagloom.operators.ranking import with_position_by_columns
from tagloom.operators.rows import drop_flags, flag_columns
from tagloom.runtime import collect_with_limit, create_summary_frame

# Every code becomes a column and a model output, which bounds the size of a usable label space.
MAX_CODES = 100_000

_SAFE_NAME_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9]*")


def parse_label_lists(df: DataFrame, list_col: str = "meshroot") -> DataFrame:
    """Add ``names``, ``codes`` and ``is_bad``; ``names`` and ``codes`` are null for an invalid label list."""
    parsed_df = df.withColumn("names", label_names(list_col))
    return parsed_df.withColumns(
        {"is_bad": col("names").isNull(), "codes": name_codes("names")}
    )


def with_code_sets(df: DataFrame, list_col: str = "meshroot") -> DataFrame:
    """Keep the rows with a valid label list and add its distinct ``codes`` in ascending order."""
    return df.filter(is_label_list(list_col)).withColumn(
        "codes", code_set(parse_label_names(list_col))
    )


def aggregate_label_lists(
    articles_df: DataFrame, list_col: str = "meshroot", id_col: str = "row_id"
) -> DataFrame:
    """Return one row per distinct valid label list, with ``names``, ``codes``, ``n_articles`` and min and max id."""
    label_lists_df = articles_df.groupBy(list_col).agg(
        count("*").alias("n_articles"),
        F.min(id_col).alias("first_id"),
        F.max(id_col).alias("last_id"),
    )
    parsed_df = label_lists_df.filter(is_label_list(list_col)).withColumn(
        "names", parse_label_names(list_col)
    )
    return parsed_df.withColumn("codes", code_set("names")).drop(list_col)


def _total_article_count(counts_df: DataFrame) -> Column:
    """Return the total article count as a scalar subquery that reuses the shuffle of ``counts_df``."""
    return counts_df.agg(F.sum("n_articles")).scalar()


def _count_articles_by(label_lists_df: DataFrame, key: Column) -> DataFrame:
    keyed_df = label_lists_df.select(key, "n_articles")
    return keyed_df.groupBy(keyed_df.columns[0]).agg(
        F.sum("n_articles").alias("n_articles")
    )


def label_vocabulary(label_lists_df: DataFrame) -> DataFrame:
    """Return each label ``name`` with its index in sorted order and its article count."""
    names_df = _count_articles_by(
        label_lists_df, explode(array_distinct("names")).alias("name")
    )
    return with_position_by_columns(names_df, "name").select(
        "name", col("position").cast("int").alias("name_idx"), "n_articles"
    )


def label_dictionary(label_lists_df: DataFrame) -> DataFrame:
    """Return each ``code`` with its index in the label vector and its lexicographically greatest name."""
    indexed_df = with_position_by_columns(_code_name_lookup(label_lists_df), "code")
    return indexed_df.select(
        "code", col("position").cast("int").alias("label_idx"), "name"
    )


def _code_name_lookup(label_lists_df: DataFrame) -> DataFrame:
    names_df = label_lists_df.select(explode_unfiltered("names").alias("name"))
    return names_df.groupBy(name_code("name").alias("code")).agg(
        F.max("name").alias("name")
    )


def collect_labels(dictionary_df: DataFrame) -> dict[str, str]:
    """Collect a label dictionary into a code-to-name mapping, in label vector order (sorted by code)."""
    table = collect_with_limit(
        dictionary_df, MAX_CODES, "the label dictionary"
    ).sort_by("code")
    return dict(zip(table["code"].to_pylist(), table["name"].to_pylist()))


def discover_labels(
    articles_df: DataFrame, list_col: str = "meshroot"
) -> dict[str, str]:
    """Return a code-to-name mapping of all codes found in the articles, in label vector order."""
    return collect_labels(
        _code_name_lookup(aggregate_label_lists(articles_df, list_col))
    )


def label_distribution(label_lists_df: DataFrame) -> DataFrame:
    """Count the articles without (``n_zero``) and with (``n_one``) each code."""
    n_positive = col("n_articles")
    return _count_articles_by(
        label_lists_df, explode_unfiltered("codes").alias("code")
    ).select(
        "code",
        (_total_article_count(label_lists_df) - n_positive).alias("n_zero"),
        n_positive.alias("n_one"),
    )


def missing_label_columns(
    label_lists_df: DataFrame, indicator_codes: Iterable[str]
) -> DataFrame:
    """Return the codes that have no indicator column, with their article count and first and last row id."""
    return (
        label_lists_df.withColumn("code", explode_unfiltered("codes"))
        .filter(~col("code").isin(list(indicator_codes)))
        .groupBy("code")
        .agg(
            F.sum("n_articles").alias("n_articles"),
            F.min("first_id").alias("first_row_id"),
            F.max("last_id").alias("last_row_id"),
        )
    )


def labelset_frequencies(label_lists_df: DataFrame) -> DataFrame:
    """Return each label set (combination of codes) with its article count and share of all articles."""
    labelsets_df = _count_articles_by(
        label_lists_df, join_codes("codes").alias("labelset")
    )
    return labelsets_df.withColumn(
        "share", col("n_articles") / _total_article_count(labelsets_df)
    )


def frequent_labelsets(
    articles_df: DataFrame, list_col: str = "meshroot", inverse_support: int = 1000
) -> DataFrame:
    """Return label sets in at least ``1 / inverse_support`` of articles with a valid list; see ``frequent_values``."""
    labelsets_df = with_code_sets(articles_df, list_col).select(
        join_codes("codes").alias("labelset")
    )
    return frequent_values(labelsets_df, "labelset", inverse_support).withColumnRenamed(
        "count", "n_articles"
    )


def singleton_labelsets(label_lists_df: DataFrame) -> DataFrame:
    """Return the label sets that occur in exactly one article, with that article's id."""
    labelsets_df = label_lists_df.groupBy(join_codes("codes").alias("labelset")).agg(
        F.sum("n_articles").alias("n_articles"),
        F.min("first_id").alias("row_id"),
        F.max(size("codes")).alias("n_labels"),
    )
    return labelsets_df.filter(col("n_articles") == 1).drop("n_articles")


def label_cooccurrence(label_lists_df: DataFrame) -> DataFrame:
    """Compute the marginal counts, joint count and lift for each pair of co-occurring codes.

    Pairs are generated per distinct label set, not per article. A code's self-pair gives its article count.
    """
    labelsets_df = _count_articles_by(label_lists_df, col("codes"))
    pairs_df = (
        labelsets_df.select(
            "codes",
            "n_articles",
            posexplode_unfiltered("codes").alias("place", "code_a"),
        )
        .withColumn(
            "code_b", explode(F.slice("codes", col("place") + 1, size("codes")))
        )
        .groupBy("code_a", "code_b")
        .agg(F.sum("n_articles").alias("n_both"))
    )
    # No pair is more frequent than either code's self-pair, so the window max is the marginal count.
    n_a, n_b = (
        F.max("n_both").over(Window.partitionBy(code_col))
        for code_col in ("code_a", "code_b")
    )
    counts_df = pairs_df.withColumns({"n_a": n_a, "n_b": n_b})
    lift = (
        col("n_both").cast("double")
        * _total_article_count(labelsets_df)
        / (col("n_a").cast("double") * col("n_b"))
    )
    return counts_df.filter(col("code_a") != col("code_b")).select(
        "code_a", "code_b", "n_a", "n_b", "n_both", lift.alias("lift")
    )


def audit_stale_indicators(
    articles_df: DataFrame, list_col: str = "meshroot"
) -> DataFrame:
    """Count how often each source indicator column agrees and disagrees with the label list."""
    flag_cols = flag_columns(articles_df)
    flag = col("flag")
    in_list = get("listed", "place")
    counts_df = (
        articles_df.filter(is_label_list(list_col))
        .withColumn(
            "listed",
            multi_hot(name_codes(parse_label_names(list_col)), list(flag_cols)),
        )
        .select("listed", posexplode(array(*flag_cols.values())).alias("place", "flag"))
        .groupBy(get(code_array(flag_cols), "place").alias("code"))
        .agg(
            count_if((flag == 1) & (in_list == 1)).alias("n_both"),
            count_if((flag == 1) & (in_list == 0)).alias("n_flag_only"),
            count_if((flag == 0) & (in_list == 1)).alias("n_list_only"),
            count_if((flag == 0) & (in_list == 0)).alias("n_neither"),
            count_if(flag.isNull() | ~flag.isin(0, 1)).alias("n_unknown"),
        )
    )
    return (
        create_summary_frame(articles_df.sparkSession, zip(flag_cols), "code string")
        .join(counts_df, "code", "left")
        .fillna(0)
    )


def deduplicate_and_filter_by_code(
    articles_df: DataFrame,
    code: str,
    text_col: str = "abstract_text",
    id_col: str = "row_id",
    list_col: str = "meshroot",
) -> DataFrame:
    """Deduplicate, then keep the articles labeled with ``code``.

    All rows take part in deduplication, but only the id and digest are shuffled for rows without the code.
    """
    has_code = col(list_col).contains(code) & array_contains(
        name_codes(label_names(list_col)), code
    )
    article = when(has_code, struct(*articles_df.columns)).alias("article")
    deduplicated_df = deduplicate_by_digest(
        with_digest(articles_df, text_col).select(DIGEST_COL, id_col, article), [id_col]
    )
    return deduplicated_df.filter(col("article").isNotNull()).select("article.*")


def indicator_column_names(
    codes: Sequence[str], reserved_names: Iterable[str] = ()
) -> list[str]:
    """Return a column name per code: the code itself, or ``label_<index>`` if it is unsafe or would collide."""
    name_counts = Counter(name.lower() for name in (*codes, *reserved_names))
    return [
        (
            code
            if _SAFE_NAME_PATTERN.fullmatch(code) and name_counts[code.lower()] == 1
            else f"label_{index}"
        )
        for index, code in enumerate(codes)
    ]


def relabel(
    articles_df: DataFrame, codes: Sequence[str], list_col: str = "meshroot"
) -> DataFrame:
    """Replace the stale flags with the parsed names, one 0/1 column per code and the ``labels`` vector.

    Rows with an invalid label list are dropped.
    """
    names_col = f"{list_col}_labels"
    indicator_cols = indicator_column_names(codes, [*articles_df.columns, "labels"])
    indicator_exprs = [
        f"labels[{index}] AS `{column}`" for index, column in enumerate(indicator_cols)
    ]
    return (
        drop_flags(articles_df)
        .filter(is_label_list(list_col))
        .withColumn(names_col, parse_label_names(list_col))
        .withColumn("labels", multi_hot(name_codes(names_col), codes))
        .selectExpr("* EXCEPT (labels)", *indicator_exprs, "labels")
    )
