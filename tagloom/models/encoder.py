"""A pretrained BERT-style encoder (Devlin et al., 2019), applied to one batch of inputs.

The embeddings and transformer blocks are frozen. Training updates only the pooler and the classifier, so a job
runs the blocks once per text and caches their output for all epochs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import Self

import numpy as np

from tagloom.models.base import (
    ALL_ROWS,
    SparseGradient,
    TrainableModel,
    loss_and_gradient,
)
from tagloom.models.ragged import Ragged

TOKEN_VECTORS = "embeddings.word_embeddings.weight"
N_HEADS = "attention_heads"

_CENTRE = "pooler.centre"
_POOLER = "pooler.dense"
_CLASSIFIER = "classifier"
_LAYER_PREFIX = "encoder.layer."
_ENCODE_BATCH_ROWS = 32

# Error function approximation 7.1.26 from Abramowitz and Stegun, accurate to 1.5e-7.
_ERF_SCALE = 0.3275911
_ERF_POLYNOMIAL = (
    1.061405429,
    -1.453152027,
    1.421413741,
    -0.284496736,
    0.254829592,
    0.0,
)


def _gelu(x: np.ndarray) -> np.ndarray:
    abs_x = np.abs(x)
    erfc = np.polyval(
        np.array(_ERF_POLYNOMIAL, x.dtype), 1 / (1 + _ERF_SCALE / 2**0.5 * abs_x)
    ) * np.exp(-x * x / 2)
    return np.maximum(x, 0) - abs_x * erfc / 2


class EncoderModel(TrainableModel):
    """A BERT-style encoder with an optional classification head.

    ``parameters`` holds the tensors under their standard BERT names, plus the number of attention heads. Vectors
    are stored as single-row matrices.
    """

    kind = "encoder"
    trains_on_tokens = False

    def faults(self) -> list[str]:
        """Return a validation error for each tensor that is missing or has an inconsistent shape."""
        width = self.input_width
        actual = {name: matrix.shape for name, matrix in self.parameters.items()}

        def n_rows(name: str, min_rows: int = 1) -> int:
            return max(actual.get(f"{name}.weight", [0])[0], min_rows)

        layers = {"embeddings.LayerNorm": (1, width), _POOLER: (width, width)}
        for i in range(
            max(
                (
                    int(name.split(".")[2]) + 1
                    for name in actual
                    if name.startswith(_LAYER_PREFIX)
                ),
                default=1,
            )
        ):
            ffn_width = n_rows(f"{_LAYER_PREFIX}{i}.intermediate.dense")
            block_shapes = {
                f"attention.{part}": (width, width)
                for part in ("self.query", "self.key", "self.value")
            }
            block_shapes |= {
                "attention.output.dense": (width, width),
                "attention.output.LayerNorm": (1, width),
            }
            block_shapes |= {
                "intermediate.dense": (ffn_width, width),
                "output.dense": (width, ffn_width),
            }
            block_shapes |= {"output.LayerNorm": (1, width)}
            layers |= {
                f"{_LAYER_PREFIX}{i}.{name}": shape
                for name, shape in block_shapes.items()
            }
        if any(name.startswith(_CLASSIFIER) for name in actual):
            layers[_CLASSIFIER] = len(self.codes), width

        tables = {
            "embeddings.position_embeddings": self.max_length,
            "embeddings.token_type_embeddings": 1,
        }
        expected = {
            f"{name}.weight": (n_rows(name, min_rows), width)
            for name, min_rows in tables.items()
        }
        for name, shape in layers.items():
            expected |= {
                f"{name}.weight": shape,
                f"{name}.bias": shape if "LayerNorm" in name else (1, shape[0]),
            }
        return [
            (
                f"{name} has the shape {actual[name]}, not {shape}"
                if name in actual
                else f"{name} is missing"
            )
            for name, shape in expected.items()
            if actual.get(name) != shape
        ]

    def with_head(self, codes: Sequence[str]) -> Self:
        """Return a copy with a zero-initialized classification head for the given codes."""
        head = {
            "weight": np.zeros((len(codes), self.input_width)),
            "bias": np.zeros((1, len(codes))),
        }
        head_parameters = {
            f"{_CLASSIFIER}.{name}": matrix for name, matrix in head.items()
        }
        return replace(
            self, codes=tuple(codes), parameters=self.parameters | head_parameters
        )

    def with_bias(self, bias: np.ndarray, mean_input: np.ndarray) -> Self:
        """Return a copy with the given classifier bias, mean-centred pooler inputs and a zero pooler bias.

        The mean of the hidden states is far larger than their spread, so centring helps the pooler converge faster.
        """
        updates = {
            f"{_CLASSIFIER}.bias": bias,
            _CENTRE: mean_input,
            f"{_POOLER}.bias": 0 * mean_input,
        }
        return replace(
            self,
            parameters=self.parameters
            | {name: np.array([row]) for name, row in updates.items()},
        )

    @property
    def input_width(self) -> int:
        return self.parameters[TOKEN_VECTORS].shape[1]

    @property
    def trainable(self) -> dict[str, np.ndarray]:
        return {
            name: matrix
            for name, matrix in self.parameters.items()
            if name.startswith((_POOLER, _CLASSIFIER))
        }

    def pooled_vectors(self, inputs: Ragged) -> np.ndarray:
        """Return each input's pooler output, which feeds the classifier."""
        return self._pooled(self.batch_of(self.training_inputs(inputs)))

    def logits(self, inputs: Ragged) -> np.ndarray:
        return self.trained_logits(self.training_inputs(inputs))

    def training_inputs(self, inputs: Ragged) -> Ragged:
        """Return the final hidden state of each input's ``[CLS]`` token."""
        states = np.empty((len(inputs), self.input_width), np.float32)
        for start in range(0, len(inputs), _ENCODE_BATCH_ROWS):
            states[start : start + _ENCODE_BATCH_ROWS] = self._encode(
                inputs.slice(start, start + _ENCODE_BATCH_ROWS)
            )
        return Ragged(np.arange(len(states) + 1) * states.shape[1], states.ravel())

    def trained_logits(self, kept: Ragged) -> np.ndarray:
        if not self.codes:
            raise ValueError("this encoder has no classifier; fine-tune it first")
        return self._linear(_CLASSIFIER, self._pooled(self.batch_of(kept)))

    def batch_of(self, inputs: Ragged) -> np.ndarray:
        return inputs.values.astype(np.float64).reshape(
            -1, self.input_width
        ) - self.parameters.get(_CENTRE, 0.0)

    def gradients(
        self, batch: np.ndarray, labels: np.ndarray
    ) -> tuple[float, dict[str, SparseGradient]]:
        pooled = self._pooled(batch)
        loss, grad_logits = loss_and_gradient(self._linear(_CLASSIFIER, pooled), labels)
        grad_pooler = (
            grad_logits @ self.parameters[f"{_CLASSIFIER}.weight"] * (1 - pooled**2)
        )
        gradients = {}
        for layer, inputs, grad_output in (
            (_POOLER, batch, grad_pooler),
            (_CLASSIFIER, pooled, grad_logits),
        ):
            gradients[f"{layer}.weight"] = SparseGradient(
                ALL_ROWS, grad_output.T @ inputs
            )
            gradients[f"{layer}.bias"] = SparseGradient(
                ALL_ROWS, grad_output.sum(axis=0, keepdims=True)
            )
        return loss, gradients

    def _encode(self, inputs: Ragged) -> np.ndarray:
        attention_mask = np.arange(inputs.lengths.max()) < inputs.lengths[:, None]
        ids = np.zeros(attention_mask.shape, np.intp)
        ids[attention_mask] = inputs.values
        pos_emb = self.parameters["embeddings.position_embeddings.weight"][
            : ids.shape[1]
        ]
        x = (
            self.parameters[TOKEN_VECTORS][ids]
            + pos_emb
            + self.parameters["embeddings.token_type_embeddings.weight"][0]
        )
        x = self._normalized("embeddings", x)
        n_blocks = sum(
            name.endswith("intermediate.dense.weight") for name in self.parameters
        )
        for i in range(n_blocks):
            # Only the [CLS] output of the last block is used, so skip its other positions.
            x = self._block(
                f"{_LAYER_PREFIX}{i}",
                x[:, :1] if i == n_blocks - 1 else x,
                x,
                attention_mask,
            )
        return x[:, 0]

    def _block(
        self, name: str, x: np.ndarray, context: np.ndarray, attention_mask: np.ndarray
    ) -> np.ndarray:
        def project_heads(projection: str, states: np.ndarray) -> np.ndarray:
            projected = self._linear(f"{name}.attention.self.{projection}", states)
            return projected.reshape(
                *states.shape[:2], int(self.parameters[N_HEADS].item()), -1
            ).swapaxes(1, 2)

        queries = project_heads("query", x)
        scores = queries / queries.shape[-1] ** 0.5 @ project_heads("key", context).mT
        scores += np.where(attention_mask, np.float32(0), -np.inf)[:, None, None]
        scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
        attn_output = (
            scores
            @ project_heads("value", context)
            / scores.sum(axis=-1, keepdims=True)
        ).swapaxes(1, 2)
        x = x + self._linear(
            f"{name}.attention.output.dense", attn_output.reshape(x.shape)
        )
        x = self._normalized(f"{name}.attention.output", x)
        x = x + self._linear(
            f"{name}.output.dense", _gelu(self._linear(f"{name}.intermediate.dense", x))
        )
        return self._normalized(f"{name}.output", x)

    def _pooled(self, states: np.ndarray) -> np.ndarray:
        return np.tanh(self._linear(_POOLER, states))

    def _linear(self, name: str, x: np.ndarray) -> np.ndarray:
        return x @ self.parameters[f"{name}.weight"].T + self.parameters[f"{name}.bias"]

    def _normalized(self, name: str, x: np.ndarray) -> np.ndarray:
        x = x - x.mean(axis=-1, keepdims=True)
        x /= np.sqrt(np.vecdot(x, x)[..., None] / x.shape[-1] + 1e-12)
        return (
            x * self.parameters[f"{name}.LayerNorm.weight"]
            + self.parameters[f"{name}.LayerNorm.bias"]
        )
