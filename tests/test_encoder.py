"""Tests for the provided encoder against an unbatched NumPy reference, and for fine-tuning its top layers."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tagloom.functions.labels import SUBJECT_CODES
from tagloom.plans import train
from tagloom.plans.apply import Scorer
from tagloom.plans.compare import compare_checkpoints
from tagloom.plans.evaluate import evaluate_checkpoint
from tagloom.queries import scoring
from tagloom.queries.inputs import (
    CHECKED_EXAMPLES_SQL,
    provided_checkpoint,
    provided_encoder,
    tokens_sql,
)
from tagloom.sources.checkpoints import Epoch, load_model
from tagloom.sources.tables import get_table_path
from tests.helpers import read_rows, run_sql, sorted_rows, write_rows


class ReferenceEncoder:
    def __init__(self, data_dir: str, stage: str):
        self.vectors = {
            row["token_id"]: row["weights"]
            for row in read_rows(data_dir, f"{stage}_tokens")
        }
        layers = read_rows(data_dir, f"{stage}_layers")
        self.tensors = {
            row["tensor"]: np.reshape(row["weights"], row["shape"]) for row in layers
        }

    def layer(self, name: str, x: np.ndarray) -> np.ndarray:
        weight = self.tensors[f"{name}.weight"]
        bias = self.tensors[f"{name}.bias"]
        if name.endswith("LayerNorm"):
            return (x - x.mean(1, keepdims=True)) / np.sqrt(
                x.var(1, keepdims=True) + 1e-12
            ) * weight + bias
        return x @ weight.T + bias

    def pooled(self, token_ids: list[int]) -> np.ndarray:
        x = (
            np.array([self.vectors[token_id] for token_id in token_ids])
            + self.tensors["embeddings.token_type_embeddings.weight"][0]
        )
        x = self.layer(
            "embeddings.LayerNorm",
            x + self.tensors["embeddings.position_embeddings.weight"][: len(token_ids)],
        )
        for block in ("encoder.layer.0", "encoder.layer.1"):
            projections = [
                self.layer(f"{block}.attention.self.{name}", x)
                for name in ("query", "key", "value")
            ]
            heads = []
            for q, k, v in zip(
                *[np.hsplit(projection, 2) for projection in projections]
            ):
                exp_scores = np.exp(q @ k.T / 4)
                heads.append(exp_scores / exp_scores.sum(1, keepdims=True) @ v)
            x = x + self.layer(f"{block}.attention.output.dense", np.hstack(heads))
            x = self.layer(f"{block}.attention.output.LayerNorm", x)
            hidden = self.layer(f"{block}.intermediate.dense", x)
            hidden = hidden * (1 + np.vectorize(math.erf)(hidden / math.sqrt(2))) / 2
            x = self.layer(
                f"{block}.output.LayerNorm",
                x + self.layer(f"{block}.output.dense", hidden),
            )
        return np.tanh(self.layer("pooler.dense", x[0]))


def input_ids(data_dir: str, table: str, id_col: str) -> list[tuple]:
    sql = f"WITH RECURSIVE {tokens_sql(table)} SELECT {id_col}, input_ids FROM {table} NATURAL JOIN tokenized"
    return sorted_rows(run_sql(sql, data_dir))


def test_pooled_embeddings_match_reference_for_all_examples_with_text(spark, small_dir):
    reference = ReferenceEncoder(small_dir, "pretrained")
    inputs = input_ids(small_dir, "split_examples", "example_id")
    embeddings_df = scoring.embed_examples(spark, small_dir)
    ids, vectors = zip(*sorted_rows(embeddings_df))
    assert embeddings_df.dtypes == [
        ("example_id", "bigint"),
        ("embedding", "array<float>"),
    ]
    assert list(ids) == list(dict(inputs))
    np.testing.assert_allclose(
        vectors, [reference.pooled(token_ids) for _, token_ids in inputs], atol=1e-4
    )


def test_finetuned_encoder_predictions_match_reference(spark, small_dir):
    reference = ReferenceEncoder(small_dir, "finetuned")
    inputs = dict(input_ids(small_dir, "articles", "row_id"))
    rows = sorted_rows(scoring.predict_with_encoder(spark, small_dir))
    assert len(rows) == len(read_rows(small_dir, "articles"))
    for row_id, _, prediction in (row for row in rows if row[1] == "ok"):
        logits = reference.layer("classifier", reference.pooled(inputs[row_id]))
        assert prediction == ",".join(
            code for code, logit in zip(SUBJECT_CODES, logits) if logit > 0
        )


def test_top_layer_gradients_match_finite_differences(spark, small_dir):
    rng = np.random.default_rng(0)
    model = load_model(spark, provided_encoder(small_dir, "finetuned"))
    batch = model.batch_of(
        model.training_inputs(
            model.tokenizer.inputs(pa.array(["", "A sample text.", "b"]), 20)
        )
    )
    labels = rng.integers(0, 2, (3, len(SUBJECT_CODES)))
    _, gradients = model.gradients(batch, labels)
    assert gradients.keys() == model.trainable.keys()
    for name, (_, gradient) in gradients.items():
        perturbation = rng.normal(0, 1e-6, gradient.shape)
        perturbed_params = (
            model.parameters | {name: model.parameters[name] + sign * perturbation}
            for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            replace(model, parameters=params).gradients(batch, labels)[0]
            for params in perturbed_params
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4, abs=0
        )


def test_finetuning_reduces_loss_and_saves_full_encoder_checkpoints(
    spark, large_dir, tmp_path
):
    examples_path = get_table_path(large_dir, "split_examples")
    data = train.TrainingData(examples_path, examples_path, label_col="label_vector")
    history = train.tune_encoder_head(
        spark, data, provided_encoder(large_dir, "pretrained"), str(tmp_path)
    ).history
    assert [record.epoch for record in history] == [1, 2, 3, 4, 5] and history[
        -1
    ].val_loss < history[0].val_loss
    trained_f1, baseline_f1 = (
        evaluate_checkpoint(spark, examples_path, checkpoint, label_col="label_vector")
        .first()
        .macro_f1
        for checkpoint in (
            Epoch(str(tmp_path), 5),
            provided_encoder(large_dir, "finetuned"),
        )
    )
    assert (
        trained_f1 == pytest.approx(history[-1].val_f1)
        and trained_f1 > baseline_f1 - 0.05
    )


def test_tune_encoder_head_rejects_non_encoder_checkpoint(spark, small_dir, tmp_path):
    data = train.TrainingData("unused", "unused")
    with pytest.raises(ValueError, match="not an encoder"):
        train.tune_encoder_head(
            spark, data, provided_checkpoint(small_dir), str(tmp_path)
        )


@pytest.mark.parametrize(
    ("tensor", "change", "complaint"),
    [
        ("encoder.layer.1.output.dense.bias", None, "output.dense.bias is missing"),
        (
            "encoder.layer.0.output.dense.weight",
            {"shape": [64, 32]},
            r"has the shape \(64, 32\), not \(32, 64\)",
        ),
        ("pooler.dense.bias", {"weights": [0.0]}, "has 1 entries"),
        ("classifier", None, "without a classifier"),
    ],
)
def test_rejects_checkpoint_with_missing_tensor_or_shape_mismatch(
    spark, small_dir, tmp_path, tensor, change, complaint
):
    layers = read_rows(small_dir, "finetuned_layers")
    corrupted_layers = [row for row in layers if not row["tensor"].startswith(tensor)]
    corrupted_layers += [
        row | change for row in layers if change and row["tensor"] == tensor
    ]
    path = write_rows(tmp_path / "layers.parquet", "finetuned_layers", corrupted_layers)
    with pytest.raises(ValueError, match=complaint):
        Scorer(
            spark, replace(provided_encoder(small_dir, "finetuned"), layers_path=path)
        )


def test_encoder_vs_linear_comparison_matches_reference_metrics(
    spark, medium_dir, tmp_path, monkeypatch
):
    reference = ReferenceEncoder(medium_dir, "finetuned")
    inputs = dict(input_ids(medium_dir, "split_examples", "example_id"))
    weight_rows = (
        row for row in read_rows(medium_dir, "checkpoint_weights") if row["epoch"] == 5
    )
    weights, expected = {
        (row["code"], row["token_id"]): row["weight"] for row in weight_rows
    }, []
    for split in ("tst", "val"):
        sql = f"WITH {CHECKED_EXAMPLES_SQL} SELECT example_id, labels FROM usable WHERE split_name = '{split}'"
        ids, y_true = map(np.array, zip(*sorted_rows(run_sql(sql, medium_dir))))
        encoder_pred = (
            np.array(
                [
                    reference.layer("classifier", reference.pooled(inputs[example_id]))
                    for example_id in ids
                ]
            )
            > 0
        )
        linear_logits = [
            [
                sum(weights.get((code, token), 0) for token in inputs[example_id])
                for code in SUBJECT_CODES
            ]
            for example_id in ids
        ]
        linear_pred = np.array(linear_logits) > 0
        f1 = [
            2 * (y_pred * y_true).sum(0) / np.maximum(y_pred.sum(0) + y_true.sum(0), 1)
            for y_pred in (encoder_pred, linear_pred)
        ]
        n_exclusively_correct = [
            ((y_pred == y_true) & (encoder_pred != linear_pred)).sum(0)
            for y_pred in (encoder_pred, linear_pred)
        ]
        expected += [
            (split, code, len(ids), *rest)
            for code, *rest in zip(
                SUBJECT_CODES, y_true.sum(0), *f1, *n_exclusively_correct
            )
        ]
    monkeypatch.setattr(scoring, "work_folder", lambda *_: str(tmp_path))
    assert sorted_rows(scoring.compare_models(spark, medium_dir)) == expected

    macro_rows = sorted_rows(
        spark.read.parquet(str(tmp_path / "macro_metrics")).select(
            "split_name", "model", "macro_f1"
        )
    )
    expected_macro_f1 = (
        np.array([row[4:6] for row in expected]).reshape(2, -1, 2).mean(axis=1)
    )
    assert [row[2] for row in macro_rows] == pytest.approx(expected_macro_f1.ravel())
    with pytest.raises(FileNotFoundError):
        compare_checkpoints(
            spark,
            "unused",
            {"new": str(tmp_path / "absent"), "old": "unused"},
            str(tmp_path),
        )
