"""Corpus pipeline from raw documents to token ids: toxicity filtering, deduplication, source mixing and tokenization.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the last
return the ``documents`` columns plus any extra input columns, regardless of name. Each stage processes full texts
of any length and returns an empty DataFrame for empty input.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tagloom.llm import mixing, queries, repeats, simhash, toxicity
from tagloom.llm.batches import use_small_batches
from tagloom.runtime import Scratch, stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels in ``sf_dir`` and drop the documents it flags.

    Rows are scored independently, null text is treated as empty, and a score of exactly 0.5 counts as toxic.
    """
    return toxicity.drop_toxic(docs, queries.toxicity_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of similar SimHash fingerprints.

    Null and empty texts form one cluster, and duplicate rows are kept only once.
    """
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in an earlier document, and drop documents that become empty as a result.

    Null and empty texts pass through unchanged. Rows with the same id are not deduplicated against each other.
    """
    return repeats.strip_repeats(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights. Upsampled documents keep their ids.

    Null counts as its own source, null text has zero words, and ties in size are broken in seeded random order.
    """
    return mixing.apply_mix(docs, mixing.plan_mix(docs, queries.alternating_weights))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as SentencePiece ids. Null text is encoded as empty."""
    return queries.encode_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, keeping each intermediate result as Parquet until the next stage finishes."""
    docs = queries.read_documents(spark, sf_dir)
    with use_small_batches(spark), ExitStack() as stack:
        for _, stage_fn in STAGES[:-1]:
            with stack.pop_all():
                scratch = stack.enter_context(Scratch(spark, "corpus-pipeline"))
                docs = scratch.stage(stage_fn(spark, docs, sf_dir))
        stage_name, stage_fn = STAGES[-1]
        return stage(stage_fn(spark, docs, sf_dir), stage_name)
