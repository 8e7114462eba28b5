"""Queries for text length statistics, tokenization, vocabularies and model input encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from tagloom.operators import encoding, lengths, vocabulary
from tagloom.operators.dedup import distinct_texts, deduplicate_texts
from tagloom.operators.examples import TRAIN, filter_by_split
from tagloom.operators.labels import with_code_sets
from tagloom.operators.requests import is_accepted, validate_requests
from tagloom.queries.inputs import (
    CHECKED_EXAMPLES_SQL,
    JUDGED_REQUESTS_SQL,
    KEPT_SQL,
    WHITE_SPACE_SQL,
    WORD_COUNT_SQL,
    examples_to_encode,
    label_lists_sql,
    read_repartitioned,
    special_id_sql,
    tokens_sql,
    wordpieces,
)
from tagloom.sources.tables import read_table

_ARTICLE_TOKENS_SQL = f"RECURSIVE {KEPT_SQL}, {tokens_sql('kept')}"


def _read_text_lengths(
    spark: SparkSession, data_dir: str, with_tokens: bool = True
) -> DataFrame:
    articles = lengths.with_text_lengths(
        read_repartitioned(spark, data_dir, "articles")
    )
    return deduplicate_texts(
        lengths.with_token_counts(articles, wordpieces(spark, data_dir))
        if with_tokens
        else articles
    )


def text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the character and word counts of each deduplicated abstract."""
    return _read_text_lengths(spark, data_dir, with_tokens=False).select(
        "row_id", "n_chars", "n_words"
    )


TEXT_LENGTHS_SQL = f"""
WITH {KEPT_SQL}
SELECT row_id, length(abstract_text)::INT AS n_chars, {WORD_COUNT_SQL} AS n_words FROM kept"""


def char_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the character count of each deduplicated abstract."""
    return text_lengths(spark, data_dir).select("row_id", "n_chars")


CHAR_LENGTHS_SQL = f"SELECT row_id, n_chars FROM ({TEXT_LENGTHS_SQL})"


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count of each deduplicated abstract."""
    return text_lengths(spark, data_dir).select("row_id", "n_words")


WORD_COUNTS_SQL = f"SELECT row_id, n_words FROM ({TEXT_LENGTHS_SQL})"


def mean_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean word count of the deduplicated abstracts."""
    return text_lengths(spark, data_dir).agg(
        count("n_words").alias("n_texts"), avg("n_words").alias("mean_words")
    )


MEAN_WORD_COUNT_SQL = f"SELECT count(n_words) AS n_texts, avg(n_words) AS mean_words FROM ({TEXT_LENGTHS_SQL})"


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the subword tokens and out-of-vocabulary words in each deduplicated abstract."""
    return _read_text_lengths(spark, data_dir).select("row_id", "n_tokens", "n_unknown")


TOKEN_COUNTS_SQL = f"""
WITH {_ARTICLE_TOKENS_SQL}
SELECT row_id, len(tokens)::INT AS n_tokens, len([one FOR one IN tokens IF one = unknown_id])::INT AS n_unknown
FROM kept LEFT JOIN (SELECT *, {special_id_sql("UNK")} AS unknown_id FROM tokenized) USING (abstract_text)"""


def token_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the abstracts' token counts."""
    return lengths.length_percentiles(_read_text_lengths(spark, data_dir))


TOKEN_LENGTH_PERCENTILES_SQL = f"WITH {_ARTICLE_TOKENS_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT {pct} AS pct, quantile_cont(len(tokens), {pct / 100}) AS n_tokens FROM tokenized"
    for pct in lengths.PERCENTS
)


def recommend_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a maximum sequence length that covers 95% of the abstracts, capped at the model's limit."""
    return lengths.recommend_max_length(_read_text_lengths(spark, data_dir))


RECOMMEND_MAX_LENGTH_SQL = f"""
WITH {_ARTICLE_TOKENS_SQL}
SELECT count(*) AS n_texts, max(p95) AS p95_tokens, max(chosen) AS max_length, count(*) FILTER (n > chosen) AS n_longer
FROM (SELECT len(tokens) AS n, quantile_cont(n, 0.95) OVER () AS p95,
             least(ceil(p95::DECIMAL(18, 2)), 512)::INT AS chosen
      FROM tokenized)"""


def length_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build equal-width histograms of abstract length in characters, words and tokens."""
    return lengths.length_histograms(_read_text_lengths(spark, data_dir))


LENGTH_HISTOGRAMS_SQL = f"""
WITH {_ARTICLE_TOKENS_SQL},
lengths AS (
    SELECT unnest(['chars', 'words', 'tokens']) AS measure, unnest([50, 10, 50]) AS n_bins,
           unnest([length(abstract_text), {WORD_COUNT_SQL}, len(tokens)]) AS size
    FROM tokenized),
bins AS (
    SELECT measure, n_bins, unnest(range(n_bins))::INT AS bin,
           min(size) - if(min(size) = max(size), 0.5, 0) AS low, greatest(max(size) - min(size), 1) AS span
    FROM lengths GROUP BY measure, n_bins)
SELECT measure, bin, low + span * bin / n_bins AS lower_edge, low + span * (bin + 1) / n_bins AS upper_edge,
       count(*) FILTER ((size - low) * n_bins >= span * bin
                        AND ((size - low) * n_bins < span * (bin + 1) OR bin = n_bins - 1)) AS n_articles
FROM bins JOIN lengths USING (measure, n_bins) GROUP BY ALL"""


def truncation_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure truncation per label at the configured maximum sequence length and at the model's limit."""
    return lengths.truncation_by_label(
        with_code_sets(_read_text_lengths(spark, data_dir))
    )


TRUNCATION_BY_LABEL_SQL = f"""
WITH {_ARTICLE_TOKENS_SQL}, {label_lists_sql("kept")}
SELECT max_length, code, count(*) AS n_articles, count(*) FILTER (n > max_length - 2) AS n_truncated,
       sum(n)::BIGINT AS total_tokens, sum(greatest(n - max_length + 2, 0))::BIGINT AS lost_tokens
FROM (SELECT *, unnest([100, 512]) AS max_length
      FROM (SELECT unnest(code_set) AS code, len(tokens) AS n FROM labelled JOIN tokenized USING (abstract_text)))
GROUP BY ALL"""


def approx_token_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate token-count percentiles per label to check whether one sequence length suits all labels."""
    return lengths.approx_percentiles_by_label(
        with_code_sets(_read_text_lengths(spark, data_dir))
    )


def token_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a case-sensitive vocabulary of the corpus's 30,000 most frequent terms."""
    return vocabulary.term_vocabulary(
        distinct_texts(read_table(spark, data_dir, "articles"))
    )


TOKEN_VOCABULARY_SQL = rf"""
WITH {KEPT_SQL}
SELECT term, (row_number() OVER (ORDER BY count(*) DESC, term) + 4)::INT AS token_id,
       count(*) AS n_occurrences, count(DISTINCT row_id) AS n_articles
FROM (SELECT row_id, unnest(regexp_extract_all(abstract_text, '[\pL\pM\pN]+|[^{WHITE_SPACE_SQL}]')) AS term FROM kept)
GROUP BY term ORDER BY token_id LIMIT 30000"""


def wordpiece_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corpus occurrences of each token in the model's vocabulary, including the unknown token."""
    return vocabulary.token_usage(
        distinct_texts(read_table(spark, data_dir, "articles")),
        wordpieces(spark, data_dir),
    )


WORDPIECE_USAGE_SQL = f"""
WITH {_ARTICLE_TOKENS_SQL}
SELECT token_id, token, count(row_id) AS n_occurrences, count(DISTINCT row_id) AS n_articles
FROM wordpieces
LEFT JOIN (SELECT row_id, unnest(tokens) AS token_id FROM kept JOIN tokenized USING (abstract_text)) USING (token_id)
GROUP BY ALL"""


def encode_padded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the valid examples as fixed-length token IDs, attention masks and label vectors."""
    encoded = encoding.encode_padded(
        examples_to_encode(spark, data_dir), wordpieces(spark, data_dir)
    )
    return encoded.select(
        "example_id", "split_name", "input_ids", "attention_mask", "labels"
    )


ENCODE_PADDED_SQL = f"""
WITH RECURSIVE {CHECKED_EXAMPLES_SQL}, {tokens_sql("usable")}
SELECT example_id, split_name, list_resize(t.input_ids, 100, {special_id_sql("PAD")}) AS input_ids,
       [(place < len(t.input_ids))::INT FOR place IN range(100)] AS attention_mask, labels
FROM usable JOIN tokenized t USING (abstract_text)"""


def encode_unpadded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the accepted requests as token IDs, truncated to the maximum sequence length without padding."""
    accepted = validate_requests(
        read_table(spark, data_dir, "predict_requests")
    ).filter(is_accepted())
    encoded = encoding.encode_unpadded(
        accepted, wordpieces(spark, data_dir), text_col="texts"
    )
    return encoded.select("request_id", "input_ids", "truncated")


ENCODE_UNPADDED_SQL = f"""
WITH RECURSIVE {JUDGED_REQUESTS_SQL}, {tokens_sql("accepted")}
SELECT request_id, input_ids, len(tokens) > 98 AS truncated FROM accepted JOIN tokenized USING (abstract_text)"""


def text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sparse TF-IDF features for all valid examples, using document frequencies from the train split."""
    examples = examples_to_encode(spark, data_dir)
    return encoding.tfidf_features(
        examples, filter_by_split(examples, TRAIN), wordpieces(spark, data_dir)
    )


TEXT_FEATURES_SQL = f"""
WITH RECURSIVE {CHECKED_EXAMPLES_SQL}, {tokens_sql("usable")},
features AS (
    SELECT example_id, split_name, token_id, count(*)::INT AS tf
    FROM (SELECT example_id, split_name, unnest(tokens[:98]) AS token_id
          FROM usable JOIN tokenized USING (abstract_text))
    GROUP BY ALL)
SELECT example_id, token_id, tf,
       tf * ln((SELECT count(*) + 1 FROM usable WHERE split_name = 'train')
               / (count(*) FILTER (split_name = 'train') OVER (PARTITION BY token_id) + 1)) AS tfidf
FROM features"""
