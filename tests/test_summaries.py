"""Tests for the accuracy guarantees and shuffle volume of the Bloom filter and frequent-values sketch."""

import pytest
from pyspark.sql.functions import col, floor, lit, nullif, sqrt, when

from tagloom.operators.frequent import frequent_values
from tagloom.operators.membership import BLOOM_FILTER_WORDS, apply_bloom_filter
from tests.helpers import sorted_rows, task_totals


@pytest.mark.parametrize(
    ("n_words", "most_strangers"), [(BLOOM_FILTER_WORDS, 0), (500, 1000), (1, 100_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, n_words, most_strangers
):
    df = spark.range(100_000).withColumn(
        "name", nullif(col("id") % 7, lit(0)).cast("string")
    )
    with task_totals(spark) as totals:
        matched_ids = {
            row[0]
            for row in sorted_rows(
                apply_bloom_filter(df, df.filter("id % 50 = 0"), df.columns, n_words)
            )
        }
    assert (
        matched_ids >= set(range(0, 100_000, 50))
        and len(matched_ids) <= 2000 + most_strangers
    )
    assert totals["shuffled"] <= 2000


def test_frequent_values_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    # Value k occurs 10 * k times up to k = 150, so value 100 sits on the threshold of 1,000. All other rows are unique.
    n_rows = 1_000_000
    frequent_value = floor(sqrt(col("drawn") / 5 + 0.25) + 0.5)
    permuted_df = spark.range(n_rows, numPartitions=9).select(
        (col("id") * 7919 % n_rows).alias("drawn")
    )
    values_df = permuted_df.select(
        when(frequent_value <= 150, frequent_value)
        .otherwise(-col("drawn"))
        .cast("string")
        .alias("value")
    )
    with task_totals(spark) as totals:
        estimates = {
            int(value): count
            for value, count in sorted_rows(frequent_values(values_df, "value", 1000))
        }
    assert set(range(100, 151)) <= estimates.keys() <= set(range(50, 151))
    assert all(
        0 <= count - 10 * value <= n_rows / 2000 for value, count in estimates.items()
    )
    assert totals["shuffled"] <= 9 + 4


def test_empty_table_has_no_frequent_values(spark):
    assert frequent_values(
        spark.range(5).filter("id > 5").selectExpr("string(id) AS value"), "value", 10
    ).isEmpty()
