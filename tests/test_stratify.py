from collections import Counter

import numpy as np
import pytest

from tagloom.operators.stratify import (
    HOLDOUT_SHARES,
    stratified_split,
    train_val_test_shares,
)
from tagloom.queries import splits
from tagloom.queries.inputs import CHECKED_EXAMPLES_SQL, KEPT_SQL, label_lists_sql
from tagloom.runtime import create_summary_frame
from tests.helpers import run_sql, sorted_rows, mean_split_deviation

SHARES = train_val_test_shares()
SCHEMA = "row_id bigint, codes array<string>"


def assert_split_sizes_close(assignments: dict, shares: dict, tolerance: float) -> None:
    sizes = Counter(assignments.values())
    assert all(
        abs(sizes[name] - share * len(assignments)) <= tolerance
        for name, share in shares.items()
    )


@pytest.mark.parametrize("tables", ["small_dir", "large_dir", "awkward_dir"])
@pytest.mark.parametrize(
    ("query", "column"),
    [
        (splits.train_val_test_split, "meshroot"),
        (splits.stratified_split_headings, "headings"),
    ],
)
def test_article_split_preserves_label_proportions(
    spark, request, tables, query, column
):
    data_dir = request.getfixturevalue(tables)
    sql = f"WITH {KEPT_SQL}, {label_lists_sql('kept', column)} SELECT row_id, code_set FROM labelled"
    assignments = dict(sorted_rows(query(spark, data_dir)))
    assert (
        mean_split_deviation(
            dict(sorted_rows(run_sql(sql, data_dir))), assignments, SHARES
        )
        < 1
    )
    assert_split_sizes_close(assignments, SHARES, 3)


def test_example_holdout_split_preserves_label_proportions(spark, medium_dir):
    sql = f"WITH {CHECKED_EXAMPLES_SQL} SELECT example_id, [i FOR i IN range(1, 16) IF labels[i] = 1] FROM usable"
    assignments = dict(sorted_rows(splits.stratified_split(spark, medium_dir)))
    assert (
        mean_split_deviation(
            dict(sorted_rows(run_sql(sql, medium_dir))), assignments, HOLDOUT_SHARES
        )
        < 1
    )
    assert_split_sizes_close(assignments, HOLDOUT_SHARES, 2)


def test_many_buckets_keep_rare_and_dominant_labels_balanced(spark, set_conf):
    rng = np.random.default_rng(1)
    label_probs = 0.3 / np.arange(1, 61)
    labels = {
        row_id: [f"c{code}" for code in np.flatnonzero(rng.random(60) < label_probs)]
        for row_id in range(20_000)
    }
    labels |= {row_id: ["c0", "c1"] for row_id in range(20_000, 30_000)}
    for row_id in range(0, 30_000, 1500):
        labels[row_id].append("rare")
    df = create_summary_frame(spark, labels.items(), SCHEMA)

    rows = sorted_rows(stratified_split(df, SHARES, rows_per_bucket=2000))
    assignments = dict(rows)
    assert (
        len(rows) == len(labels)
        and mean_split_deviation(labels, assignments, SHARES) < 2
    )
    assert Counter(assignments[row_id] for row_id in range(0, 30_000, 1500)) == {
        "train": 17,
        "val": 2,
        "tst": 1,
    }
    assert_split_sizes_close(assignments, SHARES, 10)

    set_conf({"spark.sql.shuffle.partitions": "9"})
    assert (
        sorted_rows(stratified_split(df.repartition(5), SHARES, rows_per_bucket=2000))
        == rows
    )


def test_split_sizes_match_shares_when_all_labels_are_unique(spark):
    df = create_summary_frame(
        spark,
        [(row_id, [f"{row_id}.{n}" for n in range(30)]) for row_id in range(400)],
        SCHEMA,
    )
    assert_split_sizes_close(dict(sorted_rows(stratified_split(df, SHARES))), SHARES, 3)


def test_rows_with_identical_labels_are_assigned_randomly(spark):
    df = create_summary_frame(
        spark, [(row_id, ["A"]) for row_id in range(2000)], SCHEMA
    )
    first_ids, second_ids = (
        [
            row_id
            for row_id, split in sorted_rows(
                stratified_split(df, HOLDOUT_SHARES, seed=seed)
            )
            if split == "holdout"
        ]
        for seed in (1, 2)
    )
    assert (
        len(first_ids) == len(second_ids) == 300
        and len(set(first_ids) & set(second_ids)) < 100
    )
    assert 850 < np.mean(first_ids) < 1150


@pytest.mark.parametrize("shares", [(0, 0.1), (0.1, -0.1), (0.6, 0.4)])
def test_every_split_requires_a_positive_share(shares):
    with pytest.raises(ValueError):
        train_val_test_shares(*shares)
