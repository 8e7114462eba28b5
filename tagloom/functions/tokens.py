"""Columns computed by a tokenizer or a model, one Arrow batch at a time.

Longest-match tokenization has no built-in expression. These functions keep it row-local, so texts
are never shuffled for it and the same columns work in streams. Null texts give null.
"""

import functools
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tagloom.models.base import TextModel, TrainableModel, check_model_size
from tagloom.models.encoder import EncoderModel
from tagloom.models.ragged import Ragged, matrix_to_arrow
from tagloom.models.tokenizers import UNKNOWN, Tokenizer, max_content_tokens
from tagloom.runtime import share

T = TypeVar("T")

# Tokenizing takes many times the room of the texts, and a batch can hold tens of megabytes of them.
_CHUNK_BYTES = 1 << 20


def map_batches(
    column: Column | str,
    shared: T,
    compute: Callable[[T, pa.Array], pa.Array],
    result: str,
) -> Column:
    """Apply ``compute(shared, batch)`` to a column, with ``shared`` sent to each worker only once."""
    handle = share(SparkSession.active(), shared)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield compute(handle.value, batch)

    apply.__name__ = compute.__name__
    return arrow_udf(apply, result)(column)


def _map_texts(
    text: Column | str,
    shared: T,
    compute: Callable[[T, pa.Array], pa.Array],
    result: str,
) -> Column:
    """``map_batches`` where ``compute`` sees each distinct non-null text of a batch once, in small portions."""

    @functools.wraps(compute)
    def per_distinct_text(shared: T, texts: pa.Array) -> pa.Array:
        found = texts.dictionary_encode()
        return pa.concat_arrays(
            [compute(shared, some) for some in _chunk_texts(found.dictionary)]
        ).take(found.indices)

    return map_batches(text, shared, per_distinct_text, result)


def _chunk_texts(texts: pa.Array) -> list[pa.Array]:
    """The texts in one or more slices, each with less than ``_PORTION_BYTES`` before its last text."""
    sizes = pc.binary_length(texts).to_numpy()
    cuts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // _CHUNK_BYTES)) + 1
    return [
        texts[start:stop] for start, stop in pairwise([0, *cuts.tolist(), len(texts)])
    ]


def _to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def token_counts(text: Column | str, tokenizer: Tokenizer) -> Column:
    """A struct of ``n_tokens`` in the whole text and ``n_unknown``, the ``[UNK]`` among them."""

    def count_tokens(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
        tokens = tokenizer.tokenize(texts)
        unknown_at = np.flatnonzero(tokens.values == tokenizer.index[UNKNOWN])
        n_unknown = np.diff(np.searchsorted(unknown_at, tokens.offsets))
        return _to_struct_array(
            n_tokens=tokens.lengths.astype("int32"), n_unknown=n_unknown.astype("int32")
        )

    return _map_texts(
        text, tokenizer, count_tokens, "struct<n_tokens: int, n_unknown: int>"
    )


def encode_text(text: Column | str, tokenizer: Tokenizer, max_length: int) -> Column:
    """A struct of the unpadded ``input_ids`` and whether the text was ``truncated`` to fit."""
    room = max_content_tokens(max_length)

    def encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
        tokens = tokenizer.leading_tokens(texts, room + 1)
        inputs = tokenizer.frame(tokens, max_length)
        input_ids = inputs.with_values(tokenizer.token_ids[inputs.values])
        return _to_struct_array(
            input_ids=input_ids.to_arrow(), truncated=tokens.lengths > room
        )

    return _map_texts(
        text, tokenizer, encode, "struct<input_ids: array<bigint>, truncated: boolean>"
    )


def token_frequencies(
    text: Column | str, tokenizer: Tokenizer, max_length: int | None = None
) -> Column:
    """Each distinct ``token_id`` of a text with its count ``tf``, among the tokens that fit the input."""

    def count_each_token(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
        if max_length is None:
            tokens = tokenizer.tokenize(texts)
        else:
            tokens = tokenizer.leading_tokens(texts, max_length).truncated(
                max_content_tokens(max_length)
            )
        distinct, counts = tokens.value_counts()
        items = _to_struct_array(
            token_id=tokenizer.token_ids[distinct.values], tf=counts.astype("int32")
        )
        return pa.ListArray.from_arrays(pa.array(distinct.offsets, pa.int32()), items)

    return _map_texts(
        text, tokenizer, count_each_token, "array<struct<token_id: bigint, tf: int>>"
    )


def model_inputs(text: Column | str, model: TrainableModel) -> Column:
    """A model's ``training_inputs``, the compact form in which training keeps its examples."""

    def training_inputs(model: TrainableModel, texts: pa.Array) -> pa.Array:
        return model.training_inputs(
            model.tokenizer.inputs(texts, model.max_length)
        ).to_arrow()

    return _map_texts(
        text,
        model,
        training_inputs,
        "array<int>" if model.trains_on_tokens else "array<float>",
    )


def trained_logits(inputs: Column | str, model: TrainableModel) -> Column:
    """A model's logits in code order from its ``model_inputs``, which must not be null."""

    def score(model: TrainableModel, kept: pa.Array) -> pa.Array:
        return matrix_to_arrow(model.trained_logits(Ragged.from_arrow(kept)))

    return map_batches(inputs, model, score, "array<double>")


def scored(text: Column | str, model: TextModel) -> Column:
    """A struct of the whole text's ``n_tokens`` and the model's ``logits``."""

    def score(model: TextModel, texts: pa.Array) -> pa.Array:
        tokens = model.tokenizer.tokenize(texts)
        scores = model.logits(model.tokenizer.frame(tokens, model.max_length))
        return _to_struct_array(
            n_tokens=tokens.lengths.astype("int32"), logits=matrix_to_arrow(scores)
        )

    return _map_texts(
        text, model, score, "struct<n_tokens: int, logits: array<double>>"
    )


def logits(text: Column | str, *models: TextModel) -> Column:
    """Each model's logits in code order, one model after another.

    Several models must share a vocabulary, because each text is tokenized only once.
    """
    check_model_size(sum(model.n_parameters for model in models))
    if any(model.tokenizer.index != models[0].tokenizer.index for model in models):
        raise ValueError("models that score together must share a vocabulary")
    lengths = [model.max_length for model in models]

    def score(models: Sequence[TextModel], texts: pa.Array) -> pa.Array:
        tokenizer = models[0].tokenizer
        tokens = (
            tokenizer.leading_tokens(texts, max(lengths))
            if all(lengths)
            else tokenizer.tokenize(texts)
        )
        return matrix_to_arrow(
            np.hstack(
                [
                    model.logits(tokenizer.frame(tokens, model.max_length))
                    for model in models
                ]
            )
        )

    return _map_texts(text, models, score, "array<double>")


def embedding(text: Column | str, encoder: EncoderModel) -> Column:
    """The encoder's pooled vector for a text."""

    def embed(encoder: EncoderModel, texts: pa.Array) -> pa.Array:
        vectors = encoder.pooled_vectors(
            encoder.tokenizer.inputs(texts, encoder.max_length)
        )
        return matrix_to_arrow(vectors.astype(np.float32))

    return _map_texts(text, encoder, embed, "array<float>")
