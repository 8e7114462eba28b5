"""Declared schemas of the standard tables, and batch and streaming readers for them."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tagloom.sources import files

# Schema of a delivered record: six leading columns followed by the flag columns. There is no flag for K.
LEADING_COLUMNS = {
    "title": "string",
    "abstract_text": "string",
    "headings": "string",
    "accession": "bigint",
    "journal": "string",
    "meshroot": "string",
}
FLAG_PREFIX = "flag_"
FLAG_COLUMNS = {f"{FLAG_PREFIX}{letter}": "int" for letter in "abcdefghijlmnz"}
RECORD_COLUMNS = LEADING_COLUMNS | FLAG_COLUMNS
RECORD_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in RECORD_COLUMNS.items())

_TOKEN_VECTORS_SCHEMA = "token_id bigint, weights array<float>"
_TENSORS_SCHEMA = "tensor string, shape array<int>, weights array<float>"

SCHEMAS = {
    "articles": f"row_id bigint, {RECORD_SCHEMA}",
    "corpus_files": "file_id bigint, file_name string, csv_text string",
    "split_examples": "example_id bigint, split_name string, abstract_text string, label_vector string",
    "encoder_vectors": "example_id bigint, embedding array<float>",
    "logit_log": (
        "log_id bigint, run_name string, epoch int, phase string, batch_id bigint, "
        "example_id bigint, logits array<float>, logged_at timestamp"
    ),
    "predict_requests": "request_id bigint, sent_at timestamp, caller string, body string",
    "wordpieces": "token_id bigint, token string",
    "checkpoint_weights": "epoch int, code string, token_id bigint, weight float",
    "dense_head": "code string, bias float, weights array<float>",
    "pretrained_tokens": _TOKEN_VECTORS_SCHEMA,
    "pretrained_layers": _TENSORS_SCHEMA,
    "finetuned_tokens": _TOKEN_VECTORS_SCHEMA,
    "finetuned_layers": _TENSORS_SCHEMA,
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a standard table in ``data_dir``; it may be a single file or a folder of files."""
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def detect_file_format(spark: SparkSession, path: str) -> str:
    """Return ``csv`` if ``path`` is a CSV file or a folder of them, compressed or not; otherwise ``parquet``."""
    extensions = (
        posixpath.basename(files.first_data_file(spark, path) or "")
        .lower()
        .split(".")[1:]
    )
    return "csv" if "csv" in extensions and "parquet" not in extensions else "parquet"


def read_file_stream(
    spark: SparkSession,
    path: str,
    fmt: str,
    schema: str,
    files_per_batch: int | None = None,
    **options,
) -> DataFrame:
    """Read a folder or a single file as a stream with the given schema."""
    # With the default maxFileAge, Spark silently skips late files over a week older than the newest file it has seen.
    reader = (
        spark.readStream.format(fmt)
        .schema(schema)
        .options(maxFileAge="36500d", **options)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = str(path)
    if files.exists(spark, path) and not files.is_folder(spark, path):
        # The file stream source requires a folder or glob, so convert a single file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.load(path)
