"""Test distributed training against a NumPy reference, after resuming, and on validation metrics."""

import random
import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, lit, pmod, when, xxhash64

from tagloom.functions.labels import SUBJECT_CODES
from tagloom.models.tokenizers import SPECIAL_TOKENS
from tagloom.plans import train
from tagloom.plans.evaluate import evaluate_checkpoint
from tagloom.queries import splits, training
from tagloom.queries.inputs import CHECKED_EXAMPLES_SQL, provided_checkpoint, tokens_sql
from tagloom.runtime import create_summary_frame
from tagloom.sources.checkpoints import Epoch, WeightTable, load_dense_head
from tagloom.sources.tables import read_table, get_table_path
from tagloom.sources.versions import get_latest_version
from tagloom.training import sums
from tagloom.training.newton import fit_dense_head
from tests.helpers import macro_f1, macro_roc_auc, read_rows, run_sql, sorted_rows


def make_training_data(path: str) -> train.TrainingData:
    return train.TrainingData(path, path, label_col="label_vector")


def mean_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - labels * logits))


def finetune_in_numpy(data_dir: str, lr: float):
    """Run five AdamW steps on dense count matrices and return the history and the trained tokens' weights."""
    sql = f"""WITH RECURSIVE {CHECKED_EXAMPLES_SQL}, {tokens_sql("usable")}
              SELECT split_name, input_ids, labels FROM usable JOIN tokenized USING (abstract_text)"""
    split_names, input_ids, labels = zip(*sorted_rows(run_sql(sql, data_dir)))
    id_to_col = {
        row["token_id"]: col
        for col, row in enumerate(read_rows(data_dir, "wordpieces"))
    }
    counts = np.array(
        [
            np.bincount([id_to_col[i] for i in ids], minlength=len(id_to_col))
            for ids in input_ids
        ],
        float,
    )
    split_names = np.array(split_names)
    labels = np.array(labels)
    x = counts[split_names == "train"]
    y = labels[split_names == "train"]
    val_x = counts[split_names == "val"]
    val_y = labels[split_names == "val"]

    weights, exp_avg, exp_avg_sq = np.zeros((3, len(id_to_col), 15))
    for row in read_rows(data_dir, "checkpoint_weights"):
        if (
            row["epoch"] == 2
            and row["token_id"] in id_to_col
            and row["code"] in SUBJECT_CODES
        ):
            weights[id_to_col[row["token_id"]], SUBJECT_CODES.index(row["code"])] = row[
                "weight"
            ]
    history = []
    for step in range(1, 6):
        loss = mean_loss(x @ weights, y)
        gradient = x.T @ (1 / (1 + np.exp(-x @ weights)) - y) / y.size
        exp_avg = 0.9 * exp_avg + 0.1 * gradient
        exp_avg_sq = 0.999 * exp_avg_sq + 0.001 * gradient**2
        direction = (
            exp_avg / (1 - 0.9**step) / (np.sqrt(exp_avg_sq / (1 - 0.999**step)) + 1e-8)
        )
        weights = weights * (1 - lr * 0.01) - lr * direction
        history.append(
            (
                step,
                loss,
                mean_loss(val_x @ weights, val_y),
                macro_f1(val_x @ weights > 0, val_y),
            )
        )
    trained = [
        (token_id, col)
        for token_id, col in sorted(id_to_col.items())
        if x[:, col].any()
    ]
    rows = [
        (code, token_id, weights[col, i])
        for i, code in enumerate(SUBJECT_CODES)
        for token_id, col in trained
    ]
    return history, rows


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_finetuning_and_resuming_match_numpy(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected_history, expected_weights = finetune_in_numpy(data_dir, 0.01)
    np.testing.assert_allclose(
        sorted_rows(training.finetune_checkpoint(spark, data_dir)),
        expected_history,
        rtol=1e-9,
    )
    resumed = sorted_rows(training.resume_training(spark, data_dir))
    assert [row[:2] for row in resumed] == [row[:2] for row in expected_weights]
    np.testing.assert_allclose(
        [row[2] for row in resumed], [row[2] for row in expected_weights], atol=1e-10
    )


def test_learning_rate_search_matches_numpy_and_saves_best_model(
    spark, medium_dir, tmp_path
):
    lrs = [1e-4, 1e-3, 1e-2]
    data = make_training_data(get_table_path(medium_dir, "split_examples"))
    initial = provided_checkpoint(medium_dir, 2)
    rows = sorted(
        sorted_rows(
            train.search_learning_rate(spark, data, initial, lrs[::-1], str(tmp_path))
        )
    )
    expected = [(lr, *finetune_in_numpy(medium_dir, lr)[0][-1][2:]) for lr in lrs]
    np.testing.assert_allclose([row[:3] for row in rows], expected, rtol=1e-9)
    best_lr = max(expected, key=lambda row: row[2])[0]
    assert [row[0] for row in rows if row[3]] == [best_lr]
    assert (
        get_latest_version(spark, str(tmp_path)).note["settings"]["learning_rate"]
        == best_lr
    )


def test_training_on_empty_input_returns_no_rows(spark, empty_dir):
    for query in (
        training.finetune_checkpoint,
        training.learning_rate_search,
        training.train_dense_head,
    ):
        assert query(spark, empty_dir).isEmpty()


def test_resume_does_not_require_initial_checkpoint(spark, awkward_dir, tmp_path):
    data = make_training_data(get_table_path(awkward_dir, "split_examples"))
    initial = provided_checkpoint(awkward_dir, 2)
    uninterrupted = train.finetune_checkpoint(
        spark, data, initial, str(tmp_path / "unbroken")
    )
    train.finetune_checkpoint(
        spark,
        data,
        initial,
        str(tmp_path / "run"),
        replace(train.FINETUNE_SETTINGS, epochs=2),
    )
    missing_checkpoint = Epoch(
        WeightTable(str(tmp_path / "no-weights"), str(tmp_path / "no-vocabulary")), 2
    )
    resumed = train.finetune_checkpoint(
        spark, data, missing_checkpoint, str(tmp_path / "run"), resume=True
    )
    assert np.array_equal(resumed.model.weights, uninterrupted.model.weights)


@pytest.mark.parametrize("n_train", [6_800, 200_000])
def test_learns_label_with_200_positives_despite_class_imbalance(
    spark, tmp_path, n_train
):
    (tmp_path / "vocab.txt").write_text(
        "\n".join([*SPECIAL_TOKENS, "marker", *(f"w{n}" for n in range(2000))])
    )
    is_positive = (F.col("id") < 200) | (F.col("id") >= n_train + 950)
    words = [
        concat(lit("w"), pmod(xxhash64("id", lit(position)), 2000))
        for position in range(6)
    ]
    spark.range(n_train + 1000).select(
        F.col("id").alias("example_id"),
        when(F.col("id") < n_train, "train").otherwise("val").alias("split_name"),
        concat_ws(" ", *words, when(is_positive, "marker")).alias("abstract_text"),
        when(is_positive, "[1]").otherwise("[0]").alias("label_vector"),
    ).write.parquet(str(tmp_path / "splits"))
    data = replace(make_training_data(str(tmp_path / "splits")), codes=["A"])
    token_result = train.train_classifier(
        spark, data, str(tmp_path / "vocab.txt"), str(tmp_path / "tokens")
    )
    tfidf_result = train.train_tfidf_classifier(spark, data, str(tmp_path / "tfidf"))
    assert (
        token_result.history[-1].val_f1 >= 0.95
        and tfidf_result.history[-1].val_f1 >= 0.95
    )


def test_tree_aggregation_sums_vectors_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(sums, "FAN_IN", 3)

    def make_partition_vector(size, batches):
        return (
            np.arange(size) * sum(batch.num_rows for batch in batches)
            + TaskContext.get().partitionId()
        )

    total = sums.sum_over_partitions(
        spark.range(7, numPartitions=11), 11, 150_000, make_partition_vector, 150_000
    )
    assert np.array_equal(total, np.arange(150_000) * 7 + 55)


def test_retried_task_is_counted_once(spark):
    def count_rows(_, batches):
        n_rows = sum(batch.num_rows for batch in batches)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a lost executor, made up for the test")
        return np.array([n_rows])

    assert sums.sum_over_partitions(
        spark.range(100, numPartitions=3), 3, None, count_rows, 1
    ).tolist() == [100]


def compute_val_metrics(predictions, data_dir: str) -> tuple[float, float]:
    sql = f"WITH {CHECKED_EXAMPLES_SQL} SELECT example_id, labels FROM usable WHERE split_name = 'val'"
    ids, labels = zip(*sorted_rows(run_sql(sql, data_dir)))
    logits = predictions.pivot(index="example_id", columns="code", values="logit")
    assert (
        tuple(logits.index) == ids
        and tuple(logits.columns) == SUBJECT_CODES
        and np.isfinite(logits.values).all()
    )
    return macro_roc_auc(logits.values, np.array(labels)), macro_f1(
        logits.values > 0, np.array(labels)
    )


@pytest.mark.parametrize(
    ("tables", "least_area", "least_f1"),
    [("medium_dir", 0.8, 0.5), ("large_dir", 0.92, 0.75)],
)
def test_classifiers_exceed_auc_and_f1_thresholds(
    spark, request, tables, least_area, least_f1
):
    data_dir = request.getfixturevalue(tables)
    epoch_predictions = training.train_classifier(spark, data_dir).toPandas()
    tfidf_predictions = training.train_tfidf_classifier(spark, data_dir).toPandas()
    assert sorted(set(epoch_predictions["epoch"])) == [1, 2, 3, 4, 5] and set(
        tfidf_predictions["split_name"]
    ) == {"val", "tst"}
    for predictions in (
        epoch_predictions.query("epoch == 5"),
        tfidf_predictions.query("split_name == 'val'"),
    ):
        auc, f1 = compute_val_metrics(predictions, data_dir)
        assert auc > least_area and f1 > least_f1


def test_both_max_lengths_exceed_auc_threshold(spark, medium_dir):
    result = training.max_length_comparison(spark, medium_dir).toPandas()
    short_auc, long_auc = (
        compute_val_metrics(result[result["max_length"] == n], medium_dir)[0]
        for n in (100, 512)
    )
    assert short_auc > 0.8 and long_auc > 0.8 and short_auc != long_auc


def test_max_length_comparison_reports_final_epoch_metrics(spark, small_dir, tmp_path):
    source = get_table_path(small_dir, "split_examples")
    settings = replace(train.LINEAR_SETTINGS, epochs=2)
    vocab_path = get_table_path(small_dir, "wordpieces")
    train.compare_max_lengths(
        spark,
        make_training_data(source),
        vocab_path,
        str(tmp_path),
        (10, 512),
        settings,
    )
    short_row, long_row = (
        spark.read.parquet(str(tmp_path / "comparison")).orderBy("max_length").collect()
    )
    for row in (short_row, long_row):
        checkpoint = Epoch(str(tmp_path / f"max-length-{row.max_length}"), 2)
        [report] = evaluate_checkpoint(
            spark, source, checkpoint, label_col="label_vector"
        ).collect()
        assert (
            row.epoch == 2 and row.val_loss > 0 and row[4:] == pytest.approx(report[3:])
        )
    assert (short_row.max_length, long_row.max_length) == (
        10,
        512,
    ) and short_row.val_f1 != long_row.val_f1


def test_finetuning_rejects_output_dir_containing_initial_checkpoint(spark, tmp_path):
    for initial in (Epoch(str(tmp_path), 2), f"file:{tmp_path}/epoch-2"):
        with pytest.raises(ValueError, match="supersede"):
            train.finetune_checkpoint(
                spark, make_training_data("unused"), initial, f"{tmp_path}/"
            )


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir", "awkward_dir"])
def test_dense_head_converges(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    examples, vectors = (
        read_table(spark, data_dir, name)
        for name in ("split_examples", "encoder_vectors")
    )
    train.train_dense_head(examples, vectors, str(tmp_path))
    head = load_dense_head(spark, str(tmp_path / "dense_head"))

    sql = f"SELECT embedding, labels FROM ({splits.ALIGN_FEATURES_LABELS_SQL}) WHERE split_name = 'train'"
    x, y = map(np.array, zip(*sorted_rows(run_sql(sql, data_dir))))
    # Reference solver: accelerated gradient descent in an orthonormal basis is slow but approaches the minimum loss.
    basis = np.linalg.qr(np.column_stack([x, np.ones(len(x))]))[0]
    weights = lookahead = np.zeros((basis.shape[1], 15))
    for step in range(3000):
        prev_weights = weights
        weights = lookahead - 4 * basis.T @ (
            (1 + np.tanh(basis @ lookahead / 2)) / 2 - y
        )
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    assert (
        head.codes == SUBJECT_CODES
        and mean_loss(head.logits(x), y) < mean_loss(basis @ weights, y) + 0.005
    )
    assert 0 < spark.read.parquet(str(tmp_path / "val_metrics")).first().macro_f1 <= 1


def test_dense_head_converges_with_outliers_and_redundant_features(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 4))
    true_weights = np.array([[3.0], [-2], [0], [0]])
    x[:, 2], x[:, 3] = x[:, 0], 0
    x[:20] *= 1e6
    y = (x @ true_weights + rng.logistic(size=(len(x), 1)) > 0).astype(int)
    examples = create_summary_frame(
        spark, zip(x.tolist(), y.tolist()), "embedding array<double>, labels array<int>"
    )
    assert (
        mean_loss(fit_dense_head(examples, ["A"], 4).logits(x), y)
        < mean_loss(x @ true_weights, y) + 1e-3
    )


def test_dense_head_raises_when_not_converged(spark):
    examples = create_summary_frame(
        spark,
        [([1.0], [1]), ([-1.0], [0])],
        "embedding array<double>, labels array<int>",
    )
    with pytest.raises(ArithmeticError, match="not converged"):
        fit_dense_head(examples, ["A"], 1, max_steps=2)
