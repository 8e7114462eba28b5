"""Salted join for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod, xxhash64

from tagloom.runtime import shuffle_partitions


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], salt_by: Column | str
) -> DataFrame:
    """Left-join ``lookup_df``, which has few rows per key, salting on ``salt_by`` to spread each key across tasks.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys add no overhead.
    Finding those salts requires a second scan of the keys in ``df``.
    """
    salted_df = df.withColumn(
        "salt", pmod(xxhash64(salt_by), shuffle_partitions(df.sparkSession))
    )
    replicated_df = (
        salted_df.select(*join_keys, "salt").distinct().join(lookup_df, list(join_keys))
    )
    return salted_df.join(replicated_df, [*join_keys, "salt"], "left").drop("salt")
