"""Tests for physical plan properties that only matter on large or skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tagloom.operators import dedup, metrics, ranking
from tagloom.queries import corpus, labels, runs, scoring, texts
from tagloom.runtime import repartition_if_needed
from tagloom.sources.tables import read_table
from tests.helpers import get_physical_plan, sorted_rows


@pytest.fixture
def static_plans(set_conf):
    """Disable adaptive query execution so that plans show reused exchanges before they run."""
    set_conf(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus.duplicate_groups,
        corpus.duplicate_rows,
        corpus.journal_profile,
        labels.filter_by_label,
        labels.label_cooccurrence,
        labels.label_distribution,
        labels.labelset_frequencies,
        runs.epoch_history,
        runs.tune_label_thresholds,
        texts.length_histograms,
        texts.recommend_max_length,
    ],
)
def test_each_table_is_scanned_once(spark, small_dir, static_plans, query):
    scanned_tables = re.findall(
        r"FileScan parquet.*?/(\w+)\.parquet",
        get_physical_plan(query(spark, small_dir)),
    )
    assert scanned_tables and len(scanned_tables) == len(set(scanned_tables))


@pytest.mark.parametrize(
    "query",
    [
        scoring.evaluate_checkpoint,
        scoring.metrics_by_text_length,
        scoring.score_logits,
        texts.approx_token_percentiles,
        texts.encode_padded,
        texts.length_histograms,
        texts.recommend_max_length,
        texts.token_counts,
        texts.truncation_by_label,
        texts.wordpiece_usage,
    ],
)
def test_each_text_is_tokenized_once(spark, small_dir, static_plans, query):
    [python_node] = re.findall(
        r"(?:ArrowEvalPython|MapInArrow) .*", get_physical_plan(query(spark, small_dir))
    )
    assert "abstract_text" in python_node and "pythonUDF1" not in python_node


@pytest.mark.parametrize("query", [corpus.dedup_keep_first, runs.hardest_examples])
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(query(spark, small_dir))
    )


def test_deduplication_check_adds_no_shuffle(spark, small_dir):
    assert (
        get_physical_plan(corpus.dedup_keep_first(spark, small_dir)).count("Exchange")
        == 1
    )


def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, small_dir, static_plans
):
    assert "PushedFilters: [In(row_id" in get_physical_plan(
        corpus.row_lookup(spark, small_dir)
    )
    assert "LessThanOrEqual(row_id" in get_physical_plan(
        corpus.head_rows(spark, small_dir)
    )
    assert "EqualTo(phase,val)" in get_physical_plan(runs.best_epoch(spark, small_dir))
    plan = get_physical_plan(labels.label_distribution(spark, small_dir))
    assert (
        "ReadSchema: struct<row_id:bigint,abstract_text:string,meshroot:string>" in plan
        and "Python" not in plan
    )


def test_hot_join_key_triggers_skew_join(spark, set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    log_df = spark.range(30_000).selectExpr(
        "id AS log_id",
        "if(id % 3 = 0, 0, id) AS example_id",
        "array(float(sin(id))) AS logits",
    )
    examples_df = spark.range(30_000).selectExpr(
        "id AS example_id", "'text' AS abstract_text", "'[1]' AS label_vector"
    )
    result_df = metrics.macro_metrics(
        metrics.prepare_scored_log(log_df, examples_df, n_labels=1), []
    )
    assert result_df.collect()[0].n_rows == 30_000 and "skew=true" in get_physical_plan(
        result_df
    )


def test_large_duplicate_group_is_ranked_across_small_range_buckets(spark):
    ids = when(col("id") < 10, col("id") - 2**62).otherwise(
        col("id") * col("id") + 10**14
    )
    duplicates_df = spark.range(20_000).select(
        ids.alias("row_id"), lit("same").alias("abstract_text")
    )
    bucketed_df = ranking.with_range_bucket(
        duplicates_df,
        "row_id",
        ranking.compute_range_boundaries(duplicates_df, "row_id"),
    )
    assert (
        bucketed_df.groupBy(ranking.BUCKET_COL).count().agg(F.max("count")).first()[0]
        < 2_000
    )
    members = sorted_rows(dedup.duplicate_groups(duplicates_df))
    assert [row[1:] for row in members] == [
        (-(2**62), 20_000, n + 1) for n in range(20_000)
    ]


def test_repartitions_only_large_inputs_with_low_read_parallelism(
    spark, small_dir, large_dir, tmp_path
):
    assert "Exchange" not in get_physical_plan(
        repartition_if_needed(read_table(spark, small_dir, "articles"), "row_id")
    )
    articles_df = read_table(spark, large_dir, "articles")
    articles_df.repartition(8).write.parquet(str(tmp_path / "parts"))
    assert "Exchange" in get_physical_plan(repartition_if_needed(articles_df, "row_id"))
    assert "Exchange" not in get_physical_plan(
        repartition_if_needed(spark.read.parquet(str(tmp_path / "parts")), "row_id")
    )
