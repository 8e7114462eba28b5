"""Encoding of examples and requests as model inputs and features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    log,
    size,
)

from tagloom.functions.tokens import encode_text, token_frequencies
from tagloom.models.tokenizers import DEFAULT_MAX_LENGTH, PAD, Tokenizer
from tagloom.runtime import materialize


def encode_unpadded(
    df: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = DEFAULT_MAX_LENGTH,
    text_col: str = "abstract_text",
) -> DataFrame:
    """Add up to ``max_length`` ``input_ids``, including ``[CLS]`` and ``[SEP]``, and a ``truncated`` flag."""
    return df.withColumn(
        "encoding", encode_text(text_col, tokenizer, max_length)
    ).select(*df.columns, "encoding.*")


def encode_padded(
    df: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = DEFAULT_MAX_LENGTH,
    text_col: str = "abstract_text",
) -> DataFrame:
    """Add ``input_ids``, right-padded to exactly ``max_length``, and an ``attention_mask`` that is 0 on padding."""
    seq_length = size("input_ids")
    padding = array_repeat(
        lit(tokenizer.token_id(PAD)).cast("bigint"), max_length - seq_length
    )
    mask = concat(
        array_repeat(lit(1), seq_length), array_repeat(lit(0), max_length - seq_length)
    )
    return encode_unpadded(df, tokenizer, max_length, text_col).withColumns(
        {"attention_mask": mask, "input_ids": concat("input_ids", padding)}
    )


def tfidf_features(
    examples_df: DataFrame,
    train_df: DataFrame,
    tokenizer: Tokenizer,
    max_length: int | None = DEFAULT_MAX_LENGTH,
    text_col: str = "abstract_text",
    id_col: str = "example_id",
) -> DataFrame:
    """Return one row per example and distinct token, with ``tf`` and ``tfidf = tf * ln((N + 1) / (df + 1))``.

    The document count ``N`` and document frequency ``df`` use only ``train_df``, to avoid leakage from held-out rows.
    """
    term_freqs = token_frequencies(text_col, tokenizer, max_length)
    # Append a null sentinel token to every text, so that its document frequency equals N.
    occurrences_df = train_df.select(
        explode(array_append(term_freqs["token_id"], None)).alias("token_id")
    )
    doc_freqs_df = materialize(
        occurrences_df.groupBy("token_id").agg(count("*").alias("df"))
    )
    n_docs = coalesce(
        doc_freqs_df.filter(col("token_id").isNull()).select("df").scalar(), lit(0)
    )
    idf = log((n_docs + 1) / (coalesce("df", lit(0)) + 1))
    # Safe to broadcast: there is at most one row per token, and the tokenizer validates its vocabulary size.
    return (
        examples_df.select(id_col, inline(term_freqs))
        .join(broadcast(doc_freqs_df), "token_id", "left")
        .select(id_col, "token_id", "tf", (col("tf") * idf).alias("tfidf"))
    )
