"""Row and column selection, and joins by id."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number

from tagloom.functions.scores import is_finite_vector
from tagloom.sources.tables import FLAG_PREFIX


def head_rows(df: DataFrame, n: int = 5, id_col: str = "row_id") -> DataFrame:
    """Return the first ``n`` rows in file order, with their ``position``.

    Only the id column is scanned in full. The other columns are then read from the matching row groups only.
    """
    last_id = df.select(id_col).orderBy(id_col).limit(n).agg(F.max(id_col)).first()[0]
    head_df = df.filter(col(id_col) <= lit(last_id)).orderBy(id_col).limit(n)
    return head_df.withColumn("position", row_number().over(Window.orderBy(id_col)) - 1)


def lookup_rows(df: DataFrame, ids: Iterable[int], id_col: str = "row_id") -> DataFrame:
    """Return the rows with the given ids. Predicate pushdown lets the scan skip the other row groups."""
    return df.filter(col(id_col).isin(list(ids)))


def with_is_listed(df: DataFrame, lookup_df: DataFrame, id_col: str) -> DataFrame:
    """Flag ids in ``lookup_df`` as ``is_listed``, ignoring duplicates. One join yields both matched and unmatched rows."""
    lookup_ids = lookup_df.select(id_col).distinct().withColumn("is_listed", lit(True))
    return df.join(lookup_ids, id_col, "left").fillna({"is_listed": False})


def flag_columns(df: DataFrame) -> dict[str, str]:
    """Map each code to its indicator column in the source data, such as ``{"A": "flag_a"}``."""
    return {
        name.removeprefix(FLAG_PREFIX).upper(): name
        for name in df.columns
        if name.startswith(FLAG_PREFIX)
    }


def drop_flags(df: DataFrame) -> DataFrame:
    """Drop the source data's indicator columns, which are stale and incomplete."""
    return df.drop(*flag_columns(df).values())


def filter_valid_embeddings(
    vectors: DataFrame, embedding_dim: int, id_col: str = "example_id"
) -> DataFrame:
    """Keep rows whose ``embedding`` has exactly ``embedding_dim`` finite entries, deduplicated by id."""
    return vectors.filter(is_finite_vector("embedding", embedding_dim)).dropDuplicates(
        [id_col]
    )


def align_features_labels(
    vectors: DataFrame,
    examples: DataFrame,
    embedding_dim: int,
    id_col: str = "example_id",
) -> DataFrame:
    """Inner join examples to their valid embeddings, dropping unmatched ids."""
    return examples.join(
        filter_valid_embeddings(vectors, embedding_dim, id_col), id_col
    )
