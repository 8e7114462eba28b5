"""Linear classifiers with one weight per token and code. The weight of ``[CLS]`` is the bias."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Self

import numpy as np

from tagloom.models.base import (
    SparseGradient,
    TrainableModel,
    check_model_size,
    loss_and_gradient,
)
from tagloom.models.ragged import Ragged
from tagloom.models.tokenizers import START, Tokenizer


class TokenSumModel(TrainableModel):
    """A bag-of-words model: each logit is the sum of the input's token weights, including repeated tokens."""

    kind = "token_sum"

    @classmethod
    def untrained(
        cls,
        tokenizer: Tokenizer,
        codes: Sequence[str],
        max_length: int | None,
        **frozen,
    ) -> Self:
        """Create a model with zero weights. ``frozen`` holds the non-trainable parameters."""
        check_model_size(len(tokenizer) * len(codes))
        weights = np.zeros((len(tokenizer), len(codes)), np.float32)
        return cls(tokenizer, tuple(codes), max_length, {"weights": weights, **frozen})

    def with_head(self, codes: Sequence[str]) -> Self:
        """Return an untrained model for the given codes that uses the same features."""
        frozen = {
            name: matrix
            for name, matrix in self.parameters.items()
            if name not in self.trainable
        }
        return self.untrained(self.tokenizer, codes, self.max_length, **frozen)

    @property
    def weights(self) -> np.ndarray:
        return self.parameters["weights"]

    @property
    def trainable(self) -> dict[str, np.ndarray]:
        return {"weights": self.weights}

    def with_bias(self, bias: np.ndarray, mean_input: np.ndarray) -> Self:
        model = self.copy()
        model.weights[self.tokenizer.index[START]] = bias
        return model

    def features(self, inputs: Ragged) -> tuple[Ragged, np.ndarray | None]:
        """Return each input's tokens and their feature values. ``None`` means every value is 1."""
        return inputs, None

    def logits(self, inputs: Ragged) -> np.ndarray:
        tokens, values = self.features(inputs)
        return tokens.sum_lookups(self.weights, values)

    def batch_of(self, inputs: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct tokens of a mini-batch and a dense feature matrix with one column per token."""
        tokens, values = self.features(inputs)
        is_active = np.zeros(len(self.weights), bool)
        is_active[tokens.values] = True
        active = np.flatnonzero(is_active)
        token_to_column = np.empty(len(self.weights), np.intp)
        token_to_column[active] = np.arange(len(active))
        flat_indices = (
            tokens.row_of_values() * len(active) + token_to_column[tokens.values]
        )
        matrix = np.bincount(flat_indices, values, len(tokens) * len(active)).reshape(
            len(tokens), len(active)
        )
        return active, matrix.astype(np.float64, copy=False)

    def gradients(
        self, batch: tuple[np.ndarray, np.ndarray], labels: np.ndarray
    ) -> tuple[float, dict[str, SparseGradient]]:
        active, matrix = batch
        loss, grad_logits = loss_and_gradient(
            matrix @ self.weights.take(active, axis=0), labels
        )
        return loss, {"weights": SparseGradient(active, matrix.T @ grad_logits)}


class TfidfModel(TokenSumModel):
    """A linear model on L2-normalized TF-IDF features: ``(1 + ln tf) * ln((N + 1) / (df + 1))`` per distinct token.

    The ``document_frequency`` parameter holds ``df``. Special tokens are counted in all ``N`` training
    texts, so their IDF is zero. ``[CLS]`` is the exception: its feature value is fixed at 1 to act as the bias.
    """

    kind = "tfidf"

    def features(self, inputs: Ragged) -> tuple[Ragged, np.ndarray]:
        cls_index = self.tokenizer.index[START]
        doc_freq = self.parameters["document_frequency"][:, 0]
        tokens, counts = inputs.value_counts()
        rows = tokens.row_of_values()
        tfidf = (1 + np.log(counts)) * np.log(
            (doc_freq[cls_index] + 1) / (doc_freq[tokens.values] + 1)
        )
        norms = np.sqrt(np.bincount(rows, tfidf**2, len(tokens)))
        return tokens, np.where(
            tokens.values == cls_index,
            1.0,
            tfidf / np.where(norms > 0, norms, 1.0)[rows],
        )
