"""Queries that create, validate, export and order the train, validation and test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagloom.functions.labels import SUBJECT_CODES, multi_hot_to_codes
from tagloom.models.dense import EMBEDDING_WIDTH
from tagloom.operators import examples, ranking, rows, stratify
from tagloom.operators.dedup import deduplicate_texts
from tagloom.operators.labels import with_code_sets
from tagloom.plans.outputs import write_table
from tagloom.queries.inputs import CHECKED_EXAMPLES_SQL, CODE_ORDER_SQL
from tagloom.runtime import work_folder
from tagloom.sources.splits import read_examples, write_splits
from tagloom.sources.tables import read_table

SOUND_VECTORS_SQL = """
sound AS (SELECT DISTINCT * FROM encoder_vectors
          WHERE len(embedding) = 32 AND len([1 FOR x IN embedding IF isfinite(x)]) = 32)"""


def _read_valid_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return examples.filter_valid_examples(read_table(spark, data_dir, "split_examples"))


def seeded_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a reproducible random position to each deduplicated article."""
    return ranking.seeded_shuffle(
        deduplicate_texts(read_table(spark, data_dir, "articles")).select("row_id")
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 15% of the valid examples, stratified by label."""
    labeled = _read_valid_examples(spark, data_dir).withColumn(
        "codes", multi_hot_to_codes("labels", SUBJECT_CODES)
    )
    splits = stratify.stratified_split(labeled, stratify.HOLDOUT_SHARES, "example_id")
    return splits.withColumnRenamed("split_name", "side")


def _split_articles(spark: SparkSession, data_dir: str, list_col: str) -> DataFrame:
    labeled = with_code_sets(
        deduplicate_texts(read_table(spark, data_dir, "articles")), list_col
    )
    return stratify.stratified_split(labeled, stratify.train_val_test_shares())


def train_val_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the deduplicated articles 85/10/5, stratified by top-level label."""
    return _split_articles(spark, data_dir, "meshroot")


def stratified_split_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split deduplicated articles 85/10/5, stratified by fine-grained headings, whose combinations rarely repeat."""
    return _split_articles(spark, data_dir, "headings")


def epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build mini-batches of size two for five epochs, reshuffled for training and in file order for validation."""
    return examples.epoch_batches(_read_valid_examples(spark, data_dir))


def split_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's integer label vector and validity flag."""
    validated = examples.validate_examples(
        read_table(spark, data_dir, "split_examples")
    )
    return validated.select("example_id", "split_name", "labels", "usable")


SPLIT_SCAN_SQL = f"""
WITH {CHECKED_EXAMPLES_SQL}
SELECT example_id, split_name, labels, labels IS NOT NULL AND abstract_text IS NOT NULL AS usable FROM checked"""


def feature_label_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the text feature and multi-hot target labels of each valid example."""
    return _read_valid_examples(spark, data_dir).select(
        "example_id", "abstract_text", "labels"
    )


FEATURE_LABEL_PROJECTION_SQL = (
    f"WITH {CHECKED_EXAMPLES_SQL} SELECT example_id, abstract_text, labels FROM usable"
)


def split_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid examples to one CSV folder per split and read them back as training input."""
    exported = examples.filter_by_split(
        _read_valid_examples(spark, data_dir), *examples.SPLIT_NAMES
    )
    path = write_splits(exported, work_folder(spark, "export"))
    return read_examples(spark, path, examples.SPLIT_NAMES).withColumnRenamed(
        "label_vector", "labels"
    )


SPLIT_SINK_SQL = f"""
WITH {CHECKED_EXAMPLES_SQL}
SELECT example_id, split_name, nullif(abstract_text, '') AS abstract_text,
       '[' || array_to_string(labels, ' ') || ']' AS labels
FROM usable WHERE split_name IN ('train', 'val', 'tst')"""


def split_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the existing splits preserve the label distribution."""
    return examples.split_label_balance(_read_valid_examples(spark, data_dir))


SPLIT_LABEL_BALANCE_SQL = f"""
WITH {CHECKED_EXAMPLES_SQL}
SELECT split_name, code, count(*) AS n_examples, sum(bit)::BIGINT AS n_positive, avg(bit) AS positive_share,
       sum(sum(bit)) OVER (PARTITION BY code) * count(*) / (SELECT count(*) FROM usable) AS ideal_positive
FROM (SELECT split_name, unnest({CODE_ORDER_SQL}) AS code, unnest(labels) AS bit FROM usable)
GROUP BY split_name, code"""


def select_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the examples partitioned by whether a logged run trained on them, and return those used in training."""
    train_log = read_table(spark, data_dir, "logit_log").filter(
        col("phase") == examples.TRAIN
    )
    flagged = rows.with_is_listed(
        read_table(spark, data_dir, "split_examples"), train_log, "example_id"
    )
    stored = write_table(
        flagged, work_folder(spark, "selection"), "examples", partition_by=["is_listed"]
    )
    return stored.filter("is_listed").drop("is_listed")


SELECT_SPLIT_ROWS_SQL = """
SELECT * FROM split_examples WHERE example_id IN (SELECT example_id FROM logit_log WHERE phase = 'train')"""


def align_features_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored encoder vectors to each example's labels and split name."""
    vectors = read_table(spark, data_dir, "encoder_vectors")
    aligned = rows.align_features_labels(
        vectors, _read_valid_examples(spark, data_dir), EMBEDDING_WIDTH
    )
    return aligned.select("example_id", "split_name", "embedding", "labels")


ALIGN_FEATURES_LABELS_SQL = f"""
WITH {CHECKED_EXAMPLES_SQL}, {SOUND_VECTORS_SQL}
SELECT example_id, split_name, embedding, labels FROM usable JOIN sound USING (example_id)"""
