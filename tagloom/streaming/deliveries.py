"""Streaming ingestion of well-formed records from deliveries that arrive as table rows or CSV files.

A streaming plan can read a file with multiline fields only as a single value. For CSV input, an upstream query
therefore streams just the file paths. It parses each batch of files in blocks, with multiple tasks per file, and stages
the projected columns as Parquet, which the main query reads as a stream. This supports files of any size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators.deliveries import ok_records, parse_records, typed_records
from tagloom.runtime import Scratch, collect_with_limit, create_summary_frame
from tagloom.sources import files
from tagloom.sources.csv_records import CsvFiles, normalize_file_uri
from tagloom.sources.tables import RECORD_SCHEMA, read_file_stream
from tagloom.streaming.runner import StreamOptions, StreamSource

# A batch's file paths are used as a filter on the input folder. Files over this limit wait for the next batch.
MAX_FILES_PER_BATCH = 10_000

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

Projection = Callable[[DataFrame], DataFrame]


def read_record_stream(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    project: Projection,
    options: StreamOptions,
) -> StreamSource:
    """Stream the well-formed records with ``project`` applied. For CSV input, ``file_id`` is the file path.

    CSV records are staged in ``arrivals`` under the output folder, and an interrupted batch may write duplicates.
    Without an ``interval``, this blocks until all available CSV files have been parsed.
    """
    if options.input_format != "csv":
        source = options.open(spark, input_folder, "corpus_files")
        # One input file can hold many deliveries, and parsing them costs far more than repartitioning them.
        records = ok_records(parse_records(source.rows.repartition("file_id")))
        return StreamSource(options, project(records), source.unreadable)

    staging_path = files.join(output_folder, "arrivals")
    max_files = min(options.files_per_batch or MAX_FILES_PER_BATCH, MAX_FILES_PER_BATCH)

    def stage_csv_records(batch_df: DataFrame, _: int) -> None:
        if uris := collect_with_limit(batch_df, max_files, "a batch of files")[
            "uri"
        ].to_pylist():
            with Scratch(spark, "arrivals") as scratch:
                parsed = CsvFiles(
                    spark, input_folder, wanted=normalize_file_uri().isin(uris)
                ).records(typed_records, scratch)
                project(
                    ok_records(parsed.withColumnRenamed("uri", "file_id"))
                ).write.parquet(staging_path, "append")

    files.make_folder(spark, staging_path)
    schema = project(
        create_summary_frame(
            spark, [], f"file_id string, record_no bigint, {RECORD_SCHEMA}"
        )
    ).schema
    rows = read_file_stream(spark, staging_path, "parquet", schema.toDDL())
    uris_df = read_file_stream(
        spark, input_folder, "binaryFile", _FILE_SCHEMA, max_files
    ).select(normalize_file_uri())
    ingest_query = options.start(
        spark,
        uris_df.writeStream.foreachBatch(stage_csv_records),
        f"{staging_path}-progress",
    )
    if not options.interval:
        ingest_query.awaitTermination()
    return StreamSource(options, rows, feeders=[ingest_query])
