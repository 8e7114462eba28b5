"""Tests for each model's gradients against finite differences of its loss."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tagloom.models.base import cross_entropies
from tagloom.models.linear import TfidfModel, TokenSumModel
from tagloom.models.tokenizers import SPECIAL_TOKENS, TermTokenizer
from tagloom.runtime import TooLargeError

TOKENIZER = TermTokenizer(
    pa.table({"token_id": np.arange(9), "token": [*SPECIAL_TOKENS, "a", "b", "c", "d"]})
)
TEXTS = pa.array(["a b a ? c " * 9, "", "?", "c c b", "d a b c " * 3])
DOCUMENT_FREQUENCIES = np.array([[9.0]] * 5 + [[1], [4], [2], [9]])
CLASSIFIERS = [
    TokenSumModel.untrained(TOKENIZER, "XYZ", 20),
    TfidfModel.untrained(
        TOKENIZER, "XYZ", None, document_frequency=DOCUMENT_FREQUENCIES
    ),
]


def with_random_weights(model, rng):
    random_weights = {
        name: rng.normal(0, 0.4, model.parameters[name].shape)
        for name in model.trainable
    }
    return replace(model, parameters=model.parameters | random_weights)


@pytest.mark.parametrize("model", CLASSIFIERS, ids=lambda model: model.kind)
def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(0)
    model, labels = with_random_weights(model, rng), rng.integers(0, 2, (len(TEXTS), 3))
    batch = model.batch_of(TOKENIZER.frame(TOKENIZER.tokenize(TEXTS), model.max_length))
    _, gradients = model.gradients(batch, labels)
    assert set(gradients) == set(model.trainable)
    for name, (rows, gradient) in gradients.items():
        perturbation = rng.normal(0, 1e-7, model.parameters[name].shape)
        model_plus, model_minus = (
            replace(
                model,
                parameters=model.parameters
                | {name: model.parameters[name] + sign * perturbation},
            )
            for sign in (1, -1)
        )
        loss_delta = (
            model_plus.gradients(batch, labels)[0]
            - model_minus.gradients(batch, labels)[0]
        )
        assert loss_delta / 2 == pytest.approx(
            (gradient * perturbation[rows]).sum(), rel=1e-4, abs=0
        ), name


@pytest.mark.parametrize("model", CLASSIFIERS, ids=lambda model: model.kind)
def test_logits_reproduce_training_loss_and_are_batch_invariant(model):
    rng = np.random.default_rng(1)
    model, labels = with_random_weights(model, rng), rng.integers(0, 2, (len(TEXTS), 3))
    inputs = TOKENIZER.frame(TOKENIZER.tokenize(TEXTS), model.max_length)
    logits = model.logits(inputs)
    assert cross_entropies(logits, labels).mean() == pytest.approx(
        model.gradients(model.batch_of(inputs), labels)[0]
    )
    np.testing.assert_allclose(
        np.vstack([model.logits(inputs.slice(i, i + 1)) for i in range(len(TEXTS))]),
        logits,
    )


def test_rejects_model_too_large_to_broadcast():
    with pytest.raises(TooLargeError):
        TokenSumModel.untrained(TOKENIZER, range(10**8), 100)
