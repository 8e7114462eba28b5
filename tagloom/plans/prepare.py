"""Prepare deduplicated, relabelled, shuffled and stratified splits from the raw corpus.

Deduplication, splitting and shuffling use only ids, digests and labels. The texts themselves
cross the network once, when they are joined to the split assignments.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tagloom.functions.labels import is_label_list
from tagloom.operators.dedup import (
    DIGEST_COL,
    deduplicate_by_digest,
    deduplicate_texts,
    assert_unique_digests,
)
from tagloom.operators.labels import (
    collect_labels,
    discover_labels,
    indicator_column_names,
    relabel,
    with_code_sets,
)
from tagloom.operators.ranking import DEFAULT_SEED, seeded_shuffle
from tagloom.operators.rows import drop_flags
from tagloom.operators.stratify import stratified_split, train_val_test_shares
from tagloom.plans.outputs import at_once, write_table
from tagloom.runtime import (
    Scratch,
    materialize,
    create_summary_frame,
    repartition_if_needed,
)
from tagloom.sources import files
from tagloom.sources.csv_files import RawCorpus, read_corpus
from tagloom.sources.splits import write_splits

logger = logging.getLogger(__name__)

LABEL_DICTIONARY = "label_dictionary"
QUARANTINE = "quarantine"


@dataclass(frozen=True)
class PreparedDataset:
    """The path to the splits and a mapping from label code to name, in label vector order."""

    splits_path: str
    labels: Mapping[str, str]


def prepare_dataset(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    val_share: float = 0.1,
    tst_share: float = 0.05,
    seed: int = DEFAULT_SEED,
    output_format: str = "csv",
    require_text: bool = False,
    null_markers: Sequence[str] = (),
) -> PreparedDataset:
    """Prepare the CSV or Parquet corpus at ``input_path``. A rerun overwrites the previous output.

    Writes ``splits``, ``label_dictionary`` and ``quarantine`` to ``output_folder``, which must exist. The quarantine
    holds malformed CSV records and articles with a malformed label list, each with a ``reason``. Rows in each split
    file are in shuffled order, and the ``position`` column gives the order across a split's files. ``require_text``
    drops rows with null text. CSV fields that equal one of the ``null_markers`` are read as null.
    """
    if not files.is_folder(spark, output_folder):
        raise FileNotFoundError(f"the output folder {output_folder} does not exist")
    shares = train_val_test_shares(val_share, tst_share)

    with Scratch(spark, "prepare") as scratch:
        corpus = read_corpus(spark, input_path, scratch, null_markers)
        articles = drop_flags(corpus.articles(DIGEST_COL))
        if require_text:
            articles = articles.dropna(subset="abstract_text")
        deduped = materialize(
            assert_unique_digests(deduplicate_by_digest(articles)).select(
                "row_id", "meshroot"
            )
        )
        assignments, labels, _ = at_once(
            spark,
            lambda: assign_splits(deduped, shares, seed),
            lambda: discover_labels(deduped),
            lambda: write_table(
                _rejected_records(corpus, deduped), output_folder, QUARANTINE
            ),
        )
        joined = repartition_if_needed(articles.drop(DIGEST_COL), "row_id").join(
            assignments, "row_id"
        )
        indicator_cols = indicator_column_names(
            list(labels), [*joined.columns, "labels"]
        )
        entries = zip(labels, range(len(labels)), labels.values(), indicator_cols)
        dictionary = create_summary_frame(
            spark,
            entries,
            "code string, label_idx int, name string, column_name string",
        )

        prepared = relabel(joined, list(labels))
        trailing_cols = ["row_id", "position", "split_name"]
        ordered = prepared.select(
            *prepared.drop(*trailing_cols).columns, *trailing_cols
        )
        path, _ = at_once(
            spark,
            lambda: write_splits(
                ordered.sortWithinPartitions("split_name", "position"),
                output_folder,
                output_format,
            ),
            lambda: write_table(
                dictionary.coalesce(1), output_folder, LABEL_DICTIONARY
            ),
        )
    logger.info("Wrote splits with %d labels to %s", len(labels), path)
    return PreparedDataset(path, labels)


def _rejected_records(corpus: RawCorpus, deduped: DataFrame) -> DataFrame:
    is_invalid = ~is_label_list("meshroot")
    invalid = (
        drop_flags(corpus.articles())
        .filter(is_invalid)
        .join(deduped.filter(is_invalid), "row_id", "left_semi")
    )
    rejected = invalid.withColumn("reason", lit("meshroot is not a plain list"))
    return rejected.unionByName(corpus.malformed(), allowMissingColumns=True)


def assign_splits(
    deduped: DataFrame, shares: Mapping[str, float], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign a ``split_name`` and shuffled ``position`` to each deduplicated article with a valid label list."""
    assignments = materialize(
        stratified_split(with_code_sets(deduped), shares, seed=seed)
    )
    return seeded_shuffle(assignments, seed=seed, within=["split_name"])


def read_labels(spark: SparkSession, dictionary_path: str) -> dict[str, str]:
    """Read the code-to-name mapping from a ``label_dictionary`` written by ``prepare_dataset``."""
    return collect_labels(spark.read.parquet(dictionary_path))


def relabel_corpus(articles: DataFrame, output_folder: str) -> DataFrame:
    """Write the deduplicated ``articles`` with indicator columns rebuilt from their label lists."""
    deduped = deduplicate_texts(articles)
    codes = list(discover_labels(deduped))
    return write_table(relabel(deduped, codes), output_folder, "articles")
