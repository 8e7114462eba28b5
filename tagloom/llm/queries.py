"""Queries that apply each operator to a full table in a data directory. Each query takes ``(spark, data_dir)``.

The SQL next to a query is a straightforward DuckDB reference implementation of the same result.
"""

import os
import zlib
from collections.abc import Sequence
from itertools import cycle
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from tagloom.llm import mixing, sentence_pieces
from tagloom.llm.divergence import audit_sources
from tagloom.llm.embedding_dedup import embedding_components
from tagloom.llm.licence_texts import FAMILY_NAMES, TEMPLATES
from tagloom.llm.licences import scan_licences
from tagloom.llm.page_differencing import extract_main_text
from tagloom.llm.repeats import remove_repeats
from tagloom.llm.secret_scan import PATTERN_KINDS, scan_secrets
from tagloom.llm.simhash import simhash_components
from tagloom.llm.token_files import read_token_files, write_token_files
from tagloom.llm.top_k import quantized, top_inner_products
from tagloom.llm.toxicity import ToxicityModel, train_toxicity
from tagloom.runtime import Scratch, repartition_if_needed
from tagloom.sources import files
from tagloom.sources.tables import get_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_BPE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``, including any extra columns."""
    return spark.read.parquet(get_table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if needed for expensive per-row processing."""
    return repartition_if_needed(read_table(spark, data_dir, "documents"), "doc_id")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the local directory ``$TOKENIZER_DIR``."""
    return files.join(
        tokenizer_dir or f"file://{Path(os.environ['TOKENIZER_DIR']).absolute()}", name
    )


def encode_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's SentencePiece ``ids``, its token count, and whether decoding reproduces the text."""
    model = sentence_pieces.load_piece_model(
        docs.sparkSession, tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    n_tokens = size("ids").cast("bigint").alias("n_tokens")
    return sentence_pieces.encode(docs, model).select(
        "doc_id", n_tokens, "round_trip", "ids"
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the SentencePiece model and check that it round-trips."""
    return encode_pieces(read_documents(spark, data_dir))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components per label at cosine similarity >= 0.98, marking the lowest ID in each as kept."""
    return embedding_components(read_table(spark, data_dir, "embeddings"))


EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.98 END
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, min(other) = vec_id AS kept
FROM reached GROUP BY vec_id
"""


def licence_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family mention positions, all its licence labels, and its best match score."""
    family_ids = [TEMPLATES.index(name) for name in FAMILY_NAMES]
    family_matches = F.filter(
        "matches", lambda match: match["template"].isin(family_ids)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    return scan_licences(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(family_matches).cast("bigint").alias("n_base"),
        array_min(family_matches["first_word"]).alias("first_word"),
        array_max(family_matches["first_word"]).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


LICENCE_FAMILY_MENTIONS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS next_words
    FROM placed
), names(label, phrase) AS (
    VALUES ('gpl', ['gnu', 'general', 'public', 'license']), ('apache', ['apache', 'license']),
           ('cc-by', ['cc', 'by']), ('mit', ['mit', 'license'])
), mentions AS (
    SELECT doc_id, place, label FROM ahead JOIN names ON next_words[1] = phrase[1]
    WHERE next_words[:len(phrase)] = phrase
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN mentions USING (doc_id) GROUP BY doc_id
"""


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write byte-level BPE token files, then read back each document's start offset, token count and checksum."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in id_lists],
            pa.int64(),
        )

    output_dir = Scratch(spark, "token-files").new_path()
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer_path(BYTE_BPE),
        END_OF_DOCUMENT,
    )
    ids_crc32 = arrow_udf(compute_checksums, "bigint")("ids").alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", ids_crc32
    )


def alternating_weights(sources: Sequence[mixing.Source]) -> mixing.Weights:
    """Assign weights to the sources in order, cycling through 1, 2 and 3."""
    return dict(zip(sources, cycle((1, 2, 3))))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to a corpus-sized mix, with at most three copies of each."""
    plan = mixing.plan_mix(read_documents(spark, data_dir), alternating_weights)
    n_sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by quantized inner product for each vector whose ID is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized("embedding").alias("embedding")
    )
    return top_inner_products(
        vectors.filter(col("vec_id") % 100 == 0), vectors, k=10, skip_own_id=True
    )


NEAREST_VECTORS_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on ``docs`` with the labels in ``data_dir``, excluding the 20% test split."""
    return train_toxicity(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~_is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and prediction, and whether it was held out from training."""
    docs = read_documents(spark, data_dir)
    score = toxicity_model(docs, data_dir).score("text")
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    articles = extract_main_text(
        repartition_if_needed(read_table(spark, data_dir, "pages"), "page_id")
    )
    return articles.select(
        "page_id",
        "url",
        "text",
        length("text").cast("bigint").alias("n_chars"),
        "n_shared_lines",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes removed from each document as duplicates of earlier documents, and hash the remaining bytes."""
    n_bytes = coalesce(octet_length("document.text"), lit(0)).cast("bigint")
    return remove_repeats(read_documents(spark, data_dir)).select(
        "document.doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        col("n_groups").cast("bigint"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the lowest document ID in its connected component."""
    components = simhash_components(read_documents(spark, data_dir))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per pattern, a digest of those matches, and the spans of all secrets."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return array_join(spans, ",")

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        (size("secrets") - size(filter_by_kind(*PATTERN_KINDS)))
        .cast("bigint")
        .alias("n_confirmed"),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from every other source and its 200 most overrepresented terms, per language."""
    return audit_sources(read_documents(spark, data_dir))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT row_no, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * (count(*) + 1) // sum(count(*) + 1) OVER (PARTITION BY lang) AS q
    FROM uses GROUP BY lang, term HAVING count(DISTINCT row_no) >= 3
), shares AS (
    SELECT lang, source, term, q, coalesce(n, 0) AS used,
           1 + 1000000000::HUGEINT * (used + 1) // sum(coalesce(n, 0) + 1) OVER (PARTITION BY lang, source) AS p
    FROM (SELECT DISTINCT lang, source FROM docs) LEFT JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL) USING (lang, source, term)
), items AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term IS NOT DISTINCT FROM b.term AND a.source <> b.source
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE used > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 200
"""
