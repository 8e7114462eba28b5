"""Exact deduplication. The first occurrence of a text is the row with the lowest id; null texts compare equal.

Rows are grouped by text digest, so the text itself is shuffled only if the caller selects it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    assert_true,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    min_by,
    posexplode_outer,
    size,
    sort_array,
)

from tagloom.functions.labels import code_set, join_codes, label_names
from tagloom.functions.text import text_digest
from tagloom.operators.ranking import (
    BUCKET_COL,
    compute_range_boundaries,
    exclusive_running_sum,
    with_range_bucket,
)

DIGEST_COL = "text_digest"


def with_digest(df: DataFrame, text_col: str = "abstract_text") -> DataFrame:
    """Add ``text_digest``, the deduplication key."""
    return df.withColumn(DIGEST_COL, text_digest(text_col))


def deduplicate_by_digest(
    df: DataFrame, order_by: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return the first row for each ``text_digest``.

    Spark plans this as a ``WindowGroupLimit`` before the shuffle, so each scan task emits only one row
    even for a heavily duplicated text. Unlike ``min_by``, it allows unused columns to be pruned.
    """
    row_number = F.row_number().over(Window.partitionBy(DIGEST_COL).orderBy(*order_by))
    return (
        df.withColumn("copy_no", row_number).filter(col("copy_no") == 1).drop("copy_no")
    )


def assert_unique_digests(df: DataFrame) -> DataFrame:
    """Fail the job on a duplicate ``text_digest``. Needs no extra shuffle after ``deduplicate_by_digest``."""
    counted_df = df.withColumn(
        "copies", count("*").over(Window.partitionBy(DIGEST_COL))
    )
    assertion = assert_true(
        col("copies") == 1, "a text still repeats after deduplication"
    )
    return counted_df.filter(assertion.isNull()).drop("copies")


def deduplicate_texts(
    df: DataFrame,
    text_col: str = "abstract_text",
    id_col: str = "row_id",
    verify: bool = False,
) -> DataFrame:
    """Return the first row for each text, unchanged. ``verify`` asserts that the result has no duplicate texts."""
    deduplicated_df = deduplicate_by_digest(with_digest(df, text_col), [id_col])
    return (assert_unique_digests(deduplicated_df) if verify else deduplicated_df).drop(
        DIGEST_COL
    )


def distinct_texts(df: DataFrame, text_col: str = "abstract_text") -> DataFrame:
    """Return the distinct non-null texts, for callers that need no other columns."""
    return df.select(text_col).filter(col(text_col).isNotNull()).distinct()


def duplicate_count(df: DataFrame, text_col: str = "abstract_text") -> DataFrame:
    """Return one summary row with ``n_rows``, ``n_surplus`` (redundant rows) and ``n_repeated_texts``."""
    group_size = col("count")
    return (
        df.groupBy(text_digest(text_col))
        .count()
        .agg(
            coalesce(F.sum(group_size), lit(0)).alias("n_rows"),
            coalesce(F.sum(group_size - 1), lit(0)).alias("n_surplus"),
            count_if(group_size > 1).alias("n_repeated_texts"),
        )
    )


def duplicate_groups(
    df: DataFrame,
    text_col: str = "abstract_text",
    id_col: str = "row_id",
    nulls_are_copies: bool = False,
) -> DataFrame:
    """Return all rows of duplicated texts, with ``group_id`` (the lowest id), ``group_size`` and ``member_no``.

    Each group is partitioned across tasks by id range, so large groups do not cause skew.
    """
    boundaries = compute_range_boundaries(df, id_col)
    if not nulls_are_copies:
        df = df.filter(col(text_col).isNotNull())
    # Both sides of the join below reuse this shuffle, as long as no later filter can be pushed down into it.
    digests_df = with_digest(df.filter(col(id_col).isNotNull()), text_col).select(
        id_col, DIGEST_COL
    )
    bucketed_df = with_range_bucket(digests_df, id_col, boundaries).repartition(
        DIGEST_COL, BUCKET_COL
    )

    digest_window = Window.partitionBy(DIGEST_COL)
    bucket_stats_df = (
        bucketed_df.groupBy(DIGEST_COL, BUCKET_COL)
        .agg(count("*").alias("n"), F.min(id_col).alias("first_id"))
        .select(
            DIGEST_COL,
            BUCKET_COL,
            F.min("first_id").over(digest_window).alias("group_id"),
            F.sum("n").over(digest_window).alias("group_size"),
            exclusive_running_sum("n", [DIGEST_COL], BUCKET_COL).alias(
                "members_before"
            ),
        )
        .filter(col("group_size") > 1)
    )
    row_number = F.row_number().over(
        Window.partitionBy(DIGEST_COL, BUCKET_COL).orderBy(id_col)
    )
    return bucketed_df.join(bucket_stats_df, [DIGEST_COL, BUCKET_COL]).select(
        id_col,
        "group_id",
        "group_size",
        (col("members_before") + row_number).alias("member_no"),
    )


def duplicate_rows(
    df: DataFrame, text_col: str = "abstract_text", id_col: str = "row_id"
) -> DataFrame:
    """Return the id of each row that ``deduplicate_texts`` drops, with the id of the row it duplicates."""
    groups_df = duplicate_groups(df, text_col, id_col, nulls_are_copies=True)
    return groups_df.filter(col(id_col) != col("group_id")).select(
        id_col, col("group_id").alias(f"first_{id_col}")
    )


def duplicate_label_losses(
    df: DataFrame,
    text_col: str = "abstract_text",
    id_col: str = "row_id",
    list_col: str = "meshroot",
) -> DataFrame:
    """Return the duplicate groups whose dropped rows have codes missing from the retained row.

    Each group collects individual codes rather than rows or label sets, so its state is bounded by the label space.
    """
    codes = coalesce(code_set(label_names(list_col)), array())
    exploded_df = (
        with_digest(df, text_col)
        .select(DIGEST_COL, id_col, codes.alias("codes"))
        .select("*", posexplode_outer("codes").alias("place", "code"))
    )
    is_first_element = coalesce("place", lit(0)) == 0
    groups_df = exploded_df.groupBy(DIGEST_COL).agg(
        F.min(id_col).alias(f"kept_{id_col}"),
        count_if(is_first_element).alias("n_copies"),
        min_by("codes", id_col).alias("kept"),
        collect_set("code").alias("seen"),
    )
    return groups_df.filter(size("seen") > size("kept")).select(
        f"kept_{id_col}",
        "n_copies",
        join_codes("kept").alias("kept_codes"),
        join_codes(sort_array(array_except("seen", "kept"))).alias("lost_codes"),
    )
