"""The text classifier interfaces used for scoring, training and persistence."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from typing import Any, ClassVar, NamedTuple, Self

import numpy as np

from tagloom.models.ragged import Ragged
from tagloom.models.tokenizers import Tokenizer, max_content_tokens
from tagloom.runtime import TooLargeError

# Models are broadcast. At this many parameters, a copy in double precision takes 512 MiB.
MAX_PARAMETERS = 1 << 26

ALL_ROWS = slice(None)


class SparseGradient(NamedTuple):
    """The gradient for selected rows of a parameter matrix; all other rows have zero gradient."""

    rows: np.ndarray | slice
    values: np.ndarray


def check_model_size(n_parameters: int) -> None:
    """Raise ``TooLargeError`` if the model is too large to broadcast."""
    if n_parameters > MAX_PARAMETERS:
        raise TooLargeError(
            f"{n_parameters:,} parameters are too many to broadcast; train the labels in groups"
        )


def probabilities(logits: np.ndarray) -> np.ndarray:
    """Apply a sigmoid that is numerically stable in both tails."""
    exp_neg_abs = np.exp(-np.abs(logits))
    return np.where(logits > 0, 1, exp_neg_abs) / (1 + exp_neg_abs)


def cross_entropies(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute the element-wise binary cross-entropy from logits."""
    return np.logaddexp(0, logits) - labels * logits


def loss_and_gradient(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the cross-entropy averaged over rows and labels, and its gradient with respect to the logits."""
    labels = labels.astype(logits.dtype)
    return (
        float(cross_entropies(logits, labels).mean()),
        (probabilities(logits) - labels) / labels.size,
    )


@dataclass(frozen=True, eq=False)
class TextModel(ABC):
    """A multi-label classifier with an independent binary output per code and at most ``max_length`` input tokens."""

    tokenizer: Tokenizer
    codes: tuple[str, ...]
    max_length: int | None

    def __post_init__(self) -> None:
        check_model_size(self.n_parameters)
        if self.max_length is not None:
            max_content_tokens(self.max_length)

    @property
    @abstractmethod
    def n_parameters(self) -> int:
        """The parameter count, which determines whether the model can be broadcast."""

    @abstractmethod
    def logits(self, inputs: Ragged) -> np.ndarray:
        """Return one row of logits per input, in the order of ``codes``."""


@dataclass(frozen=True, eq=False)
class TrainableModel(TextModel):
    """A model that this library can train and save. ``kind`` identifies its class in checkpoints."""

    kind: ClassVar[str]
    trains_on_tokens: ClassVar[bool] = True

    parameters: dict[str, np.ndarray]

    @property
    def n_parameters(self) -> int:
        return sum(matrix.size for matrix in self.parameters.values())

    @property
    def trainable(self) -> dict[str, np.ndarray]:
        """The parameters updated during training."""
        return self.parameters

    @property
    def input_width(self) -> int:
        """The feature dimension of ``training_inputs``: the vocabulary size or the vector length."""
        return len(self.tokenizer)

    def copy(self) -> Self:
        """Return a copy whose parameters can be updated without affecting this model."""
        return replace(
            self,
            parameters={
                name: matrix.copy() for name, matrix in self.parameters.items()
            },
        )

    def training_inputs(self, inputs: Ragged) -> Ragged:
        """Return the features to cache for training: each input's tokens, or the output of the frozen layers."""
        return inputs

    def trained_logits(self, kept: Ragged) -> np.ndarray:
        """Compute logits from the output of ``training_inputs``."""
        return self.logits(kept)

    def batch_of(self, inputs: Ragged) -> Any:
        """Build a mini-batch in the format ``gradients`` expects. It does not depend on trainable parameters."""
        return inputs

    @abstractmethod
    def with_bias(self, bias: np.ndarray, mean_input: np.ndarray) -> Self:
        """Return a copy with the given bias per code, initialized for training inputs with the given mean."""

    @abstractmethod
    def gradients(
        self, batch: Any, labels: np.ndarray
    ) -> tuple[float, dict[str, SparseGradient]]:
        """Return the mean cross-entropy of a mini-batch and its gradient for each trainable parameter."""
