"""A linear classification head on top of precomputed encoder embeddings."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tagloom.models.base import check_model_size

EMBEDDING_WIDTH = 32


@dataclass(frozen=True, eq=False)
class DenseHead:
    """A linear head. ``coefficients`` has one column per code: a weight per embedding dimension, then the bias."""

    codes: tuple[str, ...]
    coefficients: np.ndarray

    def __post_init__(self) -> None:
        check_model_size(self.coefficients.size)

    @property
    def width(self) -> int:
        return len(self.coefficients) - 1

    def logits(self, embeddings: np.ndarray) -> np.ndarray:
        return (
            embeddings.astype(np.float64) @ self.coefficients[:-1]
            + self.coefficients[-1]
        )
