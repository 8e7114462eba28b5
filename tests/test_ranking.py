"""Tests for row positions, running totals and percentiles against a single-node sort."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tagloom.operators import quantiles, ranking
from tagloom.operators.examples import epoch_batches, filter_valid_examples
from tagloom.queries import corpus, splits, texts
from tagloom.queries.inputs import KEPT_SQL, label_lists_sql, tokens_sql
from tagloom.runtime import create_summary_frame
from tagloom.sources.tables import read_table
from tests.helpers import run_sql, sorted_rows


def is_uncorrelated(x, y) -> bool:
    ranks = [np.argsort(np.argsort(values)) for values in (x, y)]
    return abs(np.corrcoef(ranks)[0, 1]) < 5 / np.sqrt(len(x))


def test_seeded_shuffle_is_random_permutation_of_deduplicated_articles(
    spark, medium_dir
):
    row_ids, positions = zip(*sorted_rows(splits.seeded_shuffle(spark, medium_dir)))
    assert list(zip(row_ids)) == sorted_rows(
        run_sql(f"WITH {KEPT_SQL} SELECT row_id FROM kept", medium_dir)
    )
    assert sorted(positions) == list(range(len(row_ids)))
    assert is_uncorrelated(row_ids, positions)


def test_seeded_shuffle_depends_on_seed_but_not_partitioning(spark, set_conf):
    ids_df = spark.range(-500, 500).toDF("row_id")
    baseline_order = sorted_rows(ranking.seeded_shuffle(ids_df))
    set_conf({"spark.sql.shuffle.partitions": "23"})
    assert sorted_rows(ranking.seeded_shuffle(ids_df.repartition(7))) == baseline_order
    assert sorted_rows(ranking.seeded_shuffle(ids_df, seed=43)) != baseline_order


def test_random_holdout_selects_exact_percentage(spark):
    split_df = ranking.random_holdout(spark.range(200).toDF("row_id"), percent=15)
    assert sorted_rows(split_df.groupBy("side").count()) == [
        ("holdout", 30),
        ("train", 170),
    ]


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_epoch_batches_reshuffle_train_and_preserve_val_order(spark, request, tables):
    examples_df = filter_valid_examples(
        read_table(spark, request.getfixturevalue(tables), "split_examples")
    )
    ids_by_split = (
        examples_df.toPandas().groupby("split_name")["example_id"].apply(sorted)
    )
    batches = (
        epoch_batches(examples_df, epochs=3, batch_size=4)
        .toPandas()
        .sort_values("example_id")
    )
    assert (batches["batch_id"] == batches["position"] // 4).all()
    previous_orders = [ids_by_split["train"]]
    for (split_name, _), rows in batches.groupby(["split_name", "epoch"]):
        positions = list(rows["position"])
        assert list(rows["example_id"]) == ids_by_split[split_name] and sorted(
            positions
        ) == list(range(len(rows)))
        if split_name == "val":
            assert positions == sorted(positions)
        else:
            assert all(is_uncorrelated(positions, order) for order in previous_orders)
            previous_orders.append(positions)
    assert len(previous_orders) == 4 and len(batches) == 3 * len(
        ids_by_split["train"] + ids_by_split["val"]
    )


@pytest.mark.parametrize(
    "steps", [quantiles.choose_refinement_steps(10**power) for power in (3, 6, 9)]
)
def test_exact_percentiles_match_numpy_across_distributions(spark, steps):
    rng = np.random.default_rng(0)
    samples = {
        "wide": np.append(
            rng.normal(size=400) * 10.0 ** rng.integers(-300, 300, 400), [0, 5e-324]
        ),
        "close": 1.7e15 + rng.integers(0, 10**6, 501),
        "tied": rng.integers(-1, 2, 1000),
        "single": np.array([3.5]),
    }
    rows = [
        (name, float(value), int(n))
        for name, values in samples.items()
        for value, n in zip(*np.unique(values, return_counts=True))
    ]
    percents = [0, 1, 25, 50, 95, 100]
    counts_df = create_summary_frame(spark, rows, "name string, value double, n bigint")
    actual = sorted_rows(
        quantiles.exact_percentiles(counts_df, percents, ["name"], steps)
    )
    assert [name for name, *_ in actual] == sorted(samples)
    for name, *percentiles in actual:
        np.testing.assert_allclose(
            percentiles, np.percentile(samples[name], percents), rtol=1e-12
        )


def test_approx_distinct_counts_are_within_tolerance(spark, large_dir, awkward_dir):
    for data_dir in (large_dir, awkward_dir):
        for name, n_non_null, estimate in sorted_rows(
            corpus.approx_distinct_counts(spark, data_dir)
        ):
            sql = f"SELECT count({name}), count(DISTINCT {name}) FROM articles"
            [(count, n_distinct)] = sorted_rows(run_sql(sql, data_dir))
            assert (
                n_non_null == count and abs(estimate - n_distinct) <= 0.02 * n_distinct
            )


def test_approx_percentiles_have_bounded_rank_error(spark, medium_dir):
    sql = f"""WITH RECURSIVE {KEPT_SQL}, {label_lists_sql("kept")}, {tokens_sql("kept")}
              SELECT code, list(n) FROM (SELECT unnest(code_set) AS code, len(tokens) AS n
                                         FROM labelled JOIN tokenized USING (abstract_text)) GROUP BY code"""
    token_counts = {
        code: np.array(lengths)
        for code, lengths in sorted_rows(run_sql(sql, medium_dir))
    }
    rows = sorted_rows(texts.approx_token_percentiles(spark, medium_dir))
    assert len(rows) == 6 * len(token_counts)
    for code, pct, n, estimate in rows:
        assert n == len(token_counts[code]) and estimate in token_counts[code]
        assert (
            (token_counts[code] < estimate).sum() - 1
            <= n * pct / 100
            <= (token_counts[code] <= estimate).sum() + 1
        )
        assert pct < 100 or estimate == token_counts[code].max()


def test_running_totals_accumulate_across_buckets(spark):
    df = spark.range(-40, 40).select(
        (col("id") % 2 == 0).alias("key"), "id", F.abs("id").alias("amount")
    )
    bucketed_df = df.withColumn(
        ranking.BUCKET_COL, ranking.log_scale_bucket(col("id"), 1)
    )
    actual = (
        ranking.with_running_totals(bucketed_df, ["key"], col("id"), ["amount"])
        .toPandas()
        .sort_values("id")
    )
    assert actual["running_amount"].equals(actual.groupby("key")["amount"].cumsum())
    assert actual["total_amount"].equals(
        actual.groupby("key")["amount"].transform("sum")
    )
