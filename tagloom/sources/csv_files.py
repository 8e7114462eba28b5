"""Read and write CSV with a header, doubled quotes and multiline fields, which Spark's built-in reader misparses.

Tables, corpora and deliveries are all split into records by ``csv_records`` and parsed by ``operators.records``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    get,
    isnull,
    lit,
    raise_error,
    size,
    unix_millis,
    when,
)

from tagloom.functions import csv_text
from tagloom.functions.arrays import with_pushdown_barrier
from tagloom.operators.dedup import DIGEST_COL, with_digest
from tagloom.operators.deliveries import typed_records
from tagloom.operators.ranking import (
    with_position_by_columns,
    with_running_totals,
    with_sorted_buckets,
)
from tagloom.operators.records import (
    clear_raw_record_if_valid,
    with_fields,
    with_typed_columns,
)
from tagloom.runtime import Scratch, broadcast_if_small
from tagloom.sources.csv_records import CsvFiles
from tagloom.sources.tables import RECORD_COLUMNS, detect_file_format

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}


def read_csv(
    spark: SparkSession,
    path: str,
    partitions: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Read CSV with all columns as strings. Empty fields become null; a malformed record fails the job that reads it.

    If the files are partitioned by a column in ``partitions``, the scan is pruned to the listed values.
    """
    source = CsvFiles(spark, path)
    header = source.header()
    partition_cols = source.partition_columns()
    for name in set(partition_cols).intersection(partitions or ()):
        predicate = col(name).isin(*partitions[name])
        source = replace(
            source,
            wanted=predicate if source.wanted is None else source.wanted & predicate,
        )

    error_message = format_string(
        "a record of %s %s: %.200s", lit(str(path)), "reason", "raw_record"
    )
    validated_fields = when(isnull("reason"), col("fields")).otherwise(
        raise_error(error_message)
    )
    records_df = source.records(
        lambda raw_df: clear_raw_record_if_valid(with_fields(raw_df, len(header)))
    )
    data_cols = [
        get("sound", index).alias(name)
        for index, name in enumerate(header)
        if name not in partition_cols
    ]
    return records_df.withColumn(
        "sound", with_pushdown_barrier(validated_fields)
    ).select(*data_cols, *partition_cols)


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that preserves strings exactly, except that empty strings are written the same as nulls."""
    return df.write.format("csv").options(
        **_CSV_OPTIONS,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_parquet_or_csv(
    spark: SparkSession,
    path: str,
    partitions: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Read Parquet, or CSV with all columns as strings. ``partitions`` is a pruning hint, not a guaranteed filter."""
    return (
        read_csv(spark, path, partitions)
        if detect_file_format(spark, path) == "csv"
        else spark.read.parquet(str(path))
    )


@dataclass(frozen=True)
class RawCorpus:
    """All records of a corpus with their text digests. Malformed records also have a ``reason`` and ``raw_record``.

    ``n_marked`` is the number of fields in a record that were set to null because they matched a null marker.
    """

    records: DataFrame

    def articles(self, *extra_cols: str) -> DataFrame:
        """Return the valid records, dropping the metadata columns not listed in ``extra_cols``."""
        metadata_cols = {DIGEST_COL, "reason", "raw_record", "n_marked"}
        return self.records.filter(col("reason").isNull()).drop(
            *metadata_cols.difference(extra_cols)
        )

    def malformed(self) -> DataFrame:
        """Return the malformed records with their raw text and rejection reason."""
        return self.records.filter(col("reason").isNotNull()).select(
            "row_id", "reason", "raw_record"
        )


def read_corpus(
    spark: SparkSession, path: str, scratch: Scratch, null_markers: Sequence[str] = ()
) -> RawCorpus:
    """Read a raw corpus from Parquet, or parse it once from CSV and stage it in ``scratch``.

    CSV columns are matched by position, not by name. A field becomes null if it is empty or matches one of the
    ``null_markers``. Unless the first column is ``row_id``, records are numbered from 0 in file order.
    """
    if detect_file_format(spark, path) != "csv":
        defaults = dict.fromkeys(["reason", "raw_record"], lit(None).cast("string")) | {
            "n_marked": lit(0)
        }
        return RawCorpus(with_digest(spark.read.parquet(path)).withColumns(defaults))

    source = CsvFiles(spark, path, is_nested=True)
    header = source.header()
    schema = (
        {"row_id": "bigint"} | RECORD_COLUMNS
        if header[:1] == ["row_id"]
        else RECORD_COLUMNS
    )
    if len(header) != len(schema):
        raise ValueError(
            f"{path} has the columns {header}; expected those of {list(RECORD_COLUMNS)}"
        )

    def parse_records(raw_df: DataFrame) -> DataFrame:
        n_marked = (
            size(F.filter("fields", lambda field: field.isin(*null_markers)))
            if null_markers
            else lit(0)
        )
        fields_df = with_fields(raw_df, len(schema)).withColumn("n_marked", n_marked)
        typed_df = with_typed_columns(
            fields_df,
            schema,
            csv_text.to_whole_number,
            null_markers,
            required=["row_id"],
        )
        return with_digest(clear_raw_record_if_valid(typed_df))

    records_df = source.records(parse_records, scratch)
    if "row_id" not in schema:
        counts = with_sorted_buckets(
            records_df.groupBy("uri").agg(count("*").alias("n")), "uri"
        )
        offsets = with_running_totals(counts, [], col("uri"), ["n"]).selectExpr(
            "uri", "running_n - n - 1 AS shift"
        )
        joined_df = records_df.join(broadcast_if_small(scratch.stage(offsets)), "uri")
        records_df = joined_df.selectExpr("record_no + shift AS row_id", "*")
    return RawCorpus(records_df.drop("uri", "record_no", "shift"))


def assign_file_ids(df: DataFrame, first_id: int) -> DataFrame:
    """Add a sequential ``file_id`` to a file listing, ordered by URI and starting at ``first_id``."""
    return (
        with_position_by_columns(df, "uri")
        .withColumn("file_id", col("position") + first_id)
        .drop("position")
    )


def read_deliveries(
    source: CsvFiles, listing_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Read typed records, keyed by ``file_id`` and ``record_no``, from the files in the materialized ``listing_df``.

    Files can be any size. Files older than the oldest listed file are not opened.
    """
    min_modified_at = (
        listing_df.filter(col("n_bytes") > 0).agg(F.min("modified_at")).first()[0]
    )
    is_recent = unix_millis("_metadata.file_modification_time") >= lit(
        min_modified_at
    ).cast("bigint")
    records_df = replace(source, wanted=is_recent).records(typed_records, scratch)
    joined_df = records_df.join(
        broadcast_if_small(listing_df.select("uri", "file_id")), "uri"
    )
    return joined_df.withColumn("record_no", col("record_no").cast("int")).drop("uri")
