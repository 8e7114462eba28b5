"""Skew-resistant joins and pairwise comparisons for data with hot keys."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tagloom.llm.batches import iter_groups
from tagloom.operators.joins import salted_left_join
from tagloom.runtime import (
    Scratch,
    broadcast_if_small,
    ship_package,
    shuffle_partitions,
    stage,
)

BROADCAST_ROWS = 100_000

Comparison = Callable[[pa.RecordBatch, pa.RecordBatch], Iterator[pa.RecordBatch]]


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: Column | str
) -> DataFrame:
    """Left join a narrow, materialized ``lookup_df``, by broadcast if it is small or else with ``salted_left_join``."""
    if lookup_df.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), list(keys), "left")
    return salted_left_join(rows, lookup_df, keys, salt_by)


def split_by_key_uniqueness(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a unique or null ``key`` and those with a duplicate one, aggregating only the keys."""
    counts = rows.select(key).dropna().groupBy(key).count()
    duplicate_keys = stage(counts.filter(col("count") > 1).select(key), "repeated-keys")
    if duplicate_keys.isEmpty():
        return rows, rows.filter(lit(False))
    is_duplicate = rows[key] == duplicate_keys[key]
    duplicate_keys = broadcast_if_small(duplicate_keys)
    return rows.join(duplicate_keys, is_duplicate, "left_anti"), rows.join(
        duplicate_keys, is_duplicate, "left_semi"
    )


def compare_in_buckets(
    rows: DataFrame,
    keys: Sequence[str],
    compare: Comparison,
    schema: str,
    block_rows: int,
    scratch: Scratch,
) -> DataFrame:
    """Compare rows with equal integer ``keys``, covering each pair in exactly one ``compare(left, right)`` call.

    A bucket of up to ``block_rows`` rows is passed as both arguments, so ``left is right``. Larger buckets are
    hash-partitioned by ``id`` into blocks of about that size, and each pair of blocks is a tile any task can process.
    """
    spark = rows.sparkSession
    ship_package(spark)
    block_counts = rows.groupBy(*keys).agg(
        ceil(count("*") / block_rows).alias("n_blocks")
    )
    joined_df = lookup_join(
        rows, scratch.stage(block_counts.filter(col("n_blocks") > 1)), keys, "id"
    )
    n_blocks = coalesce("n_blocks", lit(1))
    block = pmod(xxhash64("id"), n_blocks)
    tiles = joined_df.withColumn(
        "other", explode(sequence(lit(0), n_blocks - 1))
    ).select(
        *rows.columns,
        (least(block, "other") * n_blocks + greatest(block, "other")).alias("tile"),
        (block < col("other")).alias("is_left"),
        (block > col("other")).alias("is_right"),
    )
    tile_keys = [*keys, "tile"]

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_groups(batches, tile_keys):
            n_left = tile["is_left"].true_count
            n_right = tile["is_right"].true_count
            if n_left and n_right:
                yield from compare(tile[:n_left], tile[n_left:])
            elif not (n_left or n_right):
                yield from compare(tile, tile)

    partitioned_df = tiles.repartition(shuffle_partitions(spark), *tile_keys)
    return partitioned_df.sortWithinPartitions(*tile_keys, "is_right").mapInArrow(
        compare_tiles, schema
    )
