"""Tests for evaluating, publishing and applying saved models."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tagloom.models import base
from tagloom.plans import evaluate, predict
from tagloom.plans.apply import apply_model
from tagloom.queries import scoring, streams
from tagloom.queries.inputs import provided_checkpoint, provided_run
from tagloom.runtime import TooLargeError
from tagloom.sources import checkpoints
from tagloom.sources.checkpoints import load_model, save_model
from tagloom.sources.tables import read_table, get_table_path
from tests.helpers import assert_same_table, read_rows, run_sql, sorted_rows


@pytest.fixture
def no_weights_fetched(spark, monkeypatch):
    """Lower the weight row limit and fail the test if any weights are collected to the driver."""
    monkeypatch.setattr(checkpoints, "MAX_FETCHED_WEIGHTS", 100)
    dataframe_class = type(spark.range(0))
    original_to_arrow = dataframe_class.toArrow

    def guarded_to_arrow(df):
        assert "weight" not in df.columns
        return original_to_arrow(df)

    monkeypatch.setattr(dataframe_class, "toArrow", guarded_to_arrow)


def test_evaluation_accounts_for_every_example(spark, awkward_dir):
    splits_path = get_table_path(awkward_dir, "split_examples")
    checkpoint = provided_checkpoint(awkward_dir)
    [report] = evaluate.evaluate_checkpoint(
        spark, splits_path, checkpoint, ["val"], label_col="label_vector"
    ).collect()
    n_val = sum(
        row["split_name"] == "val" for row in read_rows(awkward_dir, "split_examples")
    )
    assert report.n_skipped > 0 and report.n_examples + report.n_skipped == n_val


def test_publish_replaces_model_only_after_commit(spark, medium_dir, tmp_path):
    previous_model = load_model(spark, provided_checkpoint(medium_dir, 1))
    save_model(spark, previous_model, str(tmp_path))
    splits_path = get_table_path(medium_dir, "split_examples")
    run = provided_run(medium_dir)
    report_df = evaluate.publish_best_checkpoint(
        spark, splits_path, run, str(tmp_path), label_col="label_vector"
    )
    [best] = report_df.filter("is_best").collect()
    expected = load_model(spark, provided_checkpoint(medium_dir, best.epoch))
    assert best.epoch != 1 and np.array_equal(
        load_model(spark, str(tmp_path)).weights, expected.weights
    )

    (tmp_path / "v000002" / "_COMPLETE").unlink()
    assert np.array_equal(
        load_model(spark, str(tmp_path)).weights, previous_model.weights
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(scoring.score_logits, scoring.SCORE_LOGITS_SQL, id="logits"),
        pytest.param(
            scoring.predict_texts, scoring.PREDICT_TEXTS_SQL, id="predictions"
        ),
        pytest.param(
            scoring.evaluate_checkpoint, scoring.EVALUATE_CHECKPOINT_SQL, id="metrics"
        ),
        pytest.param(
            scoring.metrics_by_text_length,
            scoring.METRICS_BY_TEXT_LENGTH_SQL,
            id="lengths",
        ),
        pytest.param(streams.predict_stream, streams.PREDICT_STREAM_SQL, id="stream"),
        pytest.param(
            streams.stream_predicted_labels,
            streams.STREAM_PREDICTED_LABELS_SQL,
            id="monitor",
        ),
    ],
)
def test_join_fallback_for_oversized_model_matches_reference_sql(
    spark, awkward_dir, no_weights_fetched, query, sql
):
    assert_same_table(query(spark, awkward_dir), run_sql(sql, awkward_dir))


def test_oversized_model_is_published_as_table(
    spark, awkward_dir, no_weights_fetched, tmp_path
):
    splits_path = get_table_path(awkward_dir, "split_examples")
    run = provided_run(awkward_dir)
    report_df = evaluate.publish_best_checkpoint(
        spark, splits_path, run, str(tmp_path), label_col="label_vector"
    )
    assert_same_table(
        report_df, run_sql(scoring.PUBLISH_BEST_CHECKPOINT_SQL, awkward_dir)
    )
    best_checkpoint = provided_checkpoint(
        awkward_dir, report_df.filter("is_best").first().epoch
    )
    examples_df = read_table(spark, awkward_dir, "split_examples")
    assert_same_table(
        *[
            apply_model(examples_df, checkpoint, "example_id")[0]
            for checkpoint in (str(tmp_path), best_checkpoint)
        ]
    )


def test_load_model_rejects_sparse_weights_when_dense_size_exceeds_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(base, "MAX_PARAMETERS", 10)
    with pytest.raises(TooLargeError):
        load_model(spark, provided_checkpoint(awkward_dir))


def test_rerun_with_higher_threshold_overwrites_predictions_with_fewer_codes(
    spark, small_dir, tmp_path
):
    job_args = (
        spark,
        get_table_path(small_dir, "articles"),
        str(tmp_path),
        provided_checkpoint(small_dir),
    )
    default_rows, strict_rows = (
        sorted_rows(predict.predict_texts(*job_args, threshold))
        for threshold in (0.5, 0.9)
    )
    assert default_rows != strict_rows and [row[:2] for row in default_rows] == [
        row[:2] for row in strict_rows
    ]
    assert all(
        set(strict[2] or "") <= set(default[2] or "")
        for strict, default in zip(strict_rows, default_rows)
    )


def test_rejected_requests_are_stored_with_raw_body(spark, awkward_dir, tmp_path):
    predict.write_validated_requests(
        read_table(spark, awkward_dir, "predict_requests"), str(tmp_path)
    )
    bodies = {
        row["request_id"]: row["body"]
        for row in read_rows(awkward_dir, "predict_requests")
    }
    statuses = sorted_rows(run_sql(scoring.VALIDATE_TEXTS_SQL, awkward_dir))
    for status in ("empty", "missing"):
        rejected_df = spark.read.parquet(
            str(tmp_path / "requests" / f"status={status}")
        ).select("request_id", "body")
        assert sorted_rows(rejected_df) == [
            (request_id, bodies[request_id])
            for request_id, row_status, _ in statuses
            if row_status == status
        ]


def test_refresh_upserts_changed_predictions_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    requests_df = read_table(spark, awkward_dir, "predict_requests")
    store = predict.prediction_store(spark, str(tmp_path))
    predict.refresh_predictions(
        requests_df.filter(col("caller") == "app"),
        store,
        provided_checkpoint(awkward_dir, 2),
    )
    old_predictions = dict(sorted_rows(store.read()))

    changes = sorted_rows(
        predict.refresh_predictions(
            requests_df, store, provided_checkpoint(awkward_dir, 5)
        )
    )
    assert all(
        previous == old_predictions.get(request_id)
        for request_id, _, previous, _ in changes
    )
    assert {"inserted", "updated"} <= {action for *_, action in changes}
    assert sorted_rows(store.read()) == [row[:2] for row in changes]

    rerun_changes = sorted_rows(
        predict.refresh_predictions(
            requests_df, store, provided_checkpoint(awkward_dir, 5)
        )
    )
    assert {action for *_, action in rerun_changes} == {"unchanged"}
    assert sorted_rows(store.read()) == [row[:2] for row in changes]
