"""Score texts and stored encoder embeddings with saved models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    nvl,
    posexplode,
    struct,
    transform,
    try_element_at,
    when,
)

from tagloom.functions.arrays import posexplode_unfiltered
from tagloom.functions.labels import code_array, decode_labels
from tagloom.functions.requests import OK, text_status
from tagloom.functions.scores import DEFAULT_THRESHOLD, decisions
from tagloom.functions.tokens import (
    logits,
    map_batches,
    scored,
    token_counts,
    token_frequencies,
)
from tagloom.models.base import TextModel
from tagloom.models.dense import DenseHead
from tagloom.models.ragged import matrix_from_arrow, matrix_to_arrow
from tagloom.models.tokenizers import (
    DEFAULT_MAX_LENGTH,
    END,
    MODEL_LENGTH_LIMIT,
    START,
    Tokenizer,
    max_content_tokens,
)
from tagloom.operators.joins import salted_left_join
from tagloom.operators.metrics import macro_metrics
from tagloom.operators.rows import filter_valid_embeddings
from tagloom.runtime import Scratch


def with_logits(
    df: DataFrame,
    model: TextModel,
    text_col: str = "abstract_text",
    count_tokens: bool = False,
) -> DataFrame:
    """Add ``logits`` in the model's code order (null for null text) and optionally ``n_tokens``, without a shuffle."""
    if count_tokens:
        return df.withColumn("scored", scored(text_col, model)).select(
            *df.columns, "scored.*"
        )
    return df.withColumn("logits", logits(text_col, model))


def with_joined_logits(
    df: DataFrame,
    weights: DataFrame,
    tokenizer: Tokenizer,
    codes: Sequence[str],
    max_length: int,
    id_col: str,
    text_col: str = "abstract_text",
    count_tokens: bool = False,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Like ``with_logits``, but join a sparse ``code``, ``token_id``, ``weight`` table that is too large to broadcast.

    ``[CLS]`` and ``[SEP]`` are in every input, so their weights are added as a constant bias. The join for the other
    tokens is salted to handle skew, because common tokens appear in nearly every text.
    """
    special_token_weights = weights.filter(
        col("token_id").isin(tokenizer.token_id(START), tokenizer.token_id(END))
    )
    logits_by_code = map_from_entries(collect_list(struct("code", "logit")))
    bias = (
        special_token_weights.groupBy("code")
        .agg(F.sum("weight").alias("logit"))
        .agg(logits_by_code)
        .scalar()
    )

    tokens = df.select(
        id_col, token_frequencies(text_col, tokenizer, max_length).alias("tokens")
    )
    scratch = scratch or Scratch(df.sparkSession, "input-tokens")
    term_frequencies = scratch.stage(tokens.dropDuplicates([id_col])).select(
        id_col, inline("tokens")
    )
    content_logits = (
        salted_left_join(term_frequencies, weights, ["token_id"], id_col)
        .dropna(subset="code")
        .groupBy(id_col, "code")
        .agg(F.sum(col("weight").cast("double") * col("tf")).alias("logit"))
        .groupBy(id_col)
        .agg(logits_by_code.alias("own_logits"))
    )

    def compute_logit(code: Column) -> Column:
        return sum(
            nvl(try_element_at(map_col, code), lit(0.0))
            for map_col in ("constant_logits", "own_logits")
        )

    output_cols = {
        "logits": when(isnotnull(text_col), transform(code_array(codes), compute_logit))
    }
    if count_tokens:
        output_cols["n_tokens"] = token_counts(text_col, tokenizer)["n_tokens"]
    joined_df = df.join(content_logits, id_col, "left").withColumn(
        "constant_logits", bias
    )
    return joined_df.withColumns(output_cols).drop("own_logits", "constant_logits")


def explode_logits(
    df: DataFrame, keep_cols: Sequence[str], codes: Sequence[str]
) -> DataFrame:
    """Explode ``logits`` into one row per code, with ``keep_cols``, ``code`` and ``logit``."""
    exploded_df = df.select(
        *keep_cols, posexplode_unfiltered("logits").alias("place", "logit")
    )
    return exploded_df.select(
        *keep_cols, get(code_array(codes), "place").alias("code"), "logit"
    )


def score_with_models(
    df: DataFrame,
    models: Mapping[int, TextModel],
    model_col: str,
    keep_cols: Sequence[str],
    text_col: str = "abstract_text",
) -> DataFrame:
    """Return ``explode_logits`` rows for models sharing a vocabulary and codes, identified by ``model_col``."""
    codes = next(iter(models.values())).codes
    scored_df = df.select(
        *keep_cols, logits(text_col, *models.values()).alias("of_all")
    )
    per_model_df = scored_df.select(
        "*", posexplode(lit(list(models))).alias("place", model_col)
    )
    model_logits = F.slice("of_all", col("place") * len(codes) + 1, len(codes))
    return explode_logits(
        per_model_df.withColumn("logits", model_logits), [model_col, *keep_cols], codes
    )


def with_dense_logits(vectors: DataFrame, head: DenseHead) -> DataFrame:
    """Add the ``logits`` array using one matrix multiplication per batch. Every ``embedding`` must be valid."""

    def apply_head(head: DenseHead, embeddings: pa.Array) -> pa.Array:
        return matrix_to_arrow(head.logits(matrix_from_arrow(embeddings, head.width)))

    return vectors.withColumn(
        "logits", map_batches("embedding", head, apply_head, "array<double>")
    )


def score_dense_logits(
    vectors: DataFrame, head: DenseHead, id_col: str = "example_id"
) -> DataFrame:
    """Return one row per valid embedding and code, with the linear layer's ``logit``."""
    valid_df = filter_valid_embeddings(vectors, head.width, id_col)
    return explode_logits(with_dense_logits(valid_df, head), [id_col], head.codes)


def predicted_codes(
    text: Column | str, model: TextModel, threshold: float = DEFAULT_THRESHOLD
) -> Column:
    """Return the comma-separated codes whose probability is above the threshold, or null for null text."""
    return decode_labels(decisions(logits(text, model), threshold), model.codes)


def with_predictions(
    df: DataFrame,
    codes: Sequence[str],
    text_col: str = "abstract_text",
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Replace ``logits`` with the text's ``status`` and a ``prediction``, which is null unless the status is ok."""
    status = text_status(col(text_col))
    prediction = when(
        status == OK, decode_labels(decisions("logits", threshold), codes)
    )
    return df.withColumns({"status": status, "prediction": prediction}).drop("logits")


def predict(
    df: DataFrame,
    model: TextModel,
    text_col: str = "abstract_text",
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add ``status`` and ``prediction``. Requires no shuffle and supports streaming DataFrames."""
    return with_predictions(
        with_logits(df, model, text_col), model.codes, text_col, threshold
    )


def metrics_by_text_length(
    examples: DataFrame,
    max_length: int = DEFAULT_MAX_LENGTH,
    model_limit: int = MODEL_LENGTH_LIMIT,
) -> DataFrame:
    """Compute macro metrics of scored examples by ``n_tokens``: fits the input, truncated, or over ``model_limit``."""
    n_tokens = col("n_tokens")
    length_band = (
        when(n_tokens <= max_content_tokens(max_length), "fits")
        .when(n_tokens <= max_content_tokens(model_limit), "truncated")
        .otherwise("over_limit")
    )
    return macro_metrics(
        examples.withColumn("length_band", length_band),
        ["length_band"],
        count_as="n_examples",
    )
