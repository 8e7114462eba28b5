"""Shared streaming utilities for starting queries, deduplicating rows and upserting into tables.

Rows may arrive arbitrarily late or be redelivered, and must still be counted exactly once. These streams therefore
use no watermark and store their state in RocksDB, where it can exceed executor memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tagloom.functions.arrays import with_pushdown_barrier
from tagloom.plans.outputs import write_table
from tagloom.runtime import Scratch, session_settings
from tagloom.sources import files
from tagloom.sources.tables import SCHEMAS, read_file_stream
from tagloom.sources.versions import KeyedTable

_POLL_SECONDS = 1
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Input and trigger options. Without an ``interval``, a job processes all available files and stops."""

    input_format: str = "parquet"
    files_per_batch: int | None = None
    interval: str | None = None

    def lines(self, spark: SparkSession, input_path: str) -> DataFrame:
        """Stream incoming text files with one row per ``line``."""
        return read_file_stream(
            spark, input_path, "text", "value string", self.files_per_batch
        ).toDF("line")

    def json_records(
        self, spark: SparkSession, input_path: str, table: str
    ) -> DataFrame:
        """Parse JSON lines with a standard table's schema, adding the raw ``line`` and an ``is_readable`` flag."""
        record = from_json(
            "line",
            f"{SCHEMAS[table]}, corrupt string",
            {"columnNameOfCorruptRecord": "corrupt"},
        )
        parsed = self.lines(spark, input_path).withColumn(
            "record", with_pushdown_barrier(record)
        )
        is_readable = col("record").isNotNull() & col("record.corrupt").isNull()
        return parsed.select("record.*", "line", is_readable.alias("is_readable")).drop(
            "corrupt"
        )

    def open(self, spark: SparkSession, input_path: str, table: str) -> StreamSource:
        """Open a standard table as a stream. JSON lines that are malformed or have no id are quarantined."""
        if self.input_format == "csv":
            raise ValueError(f"the rows of {table} cannot arrive as CSV")
        if self.input_format != "json":
            rows = read_file_stream(
                spark,
                input_path,
                self.input_format,
                SCHEMAS[table],
                self.files_per_batch,
            )
            return StreamSource(self, rows)
        records = self.json_records(spark, input_path, table)
        is_valid = col("is_readable") & records[0].isNotNull()
        rows = records.filter(is_valid).drop("line", "is_readable")
        invalid_df = records.filter(~is_valid).select("line")
        return StreamSource(self, rows, invalid_df)

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str
    ) -> StreamingQuery:
        """Start a query, resuming from the checkpoint at ``checkpoint_path`` if one exists."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        defaults = dict(_STATE_STORE_DEFAULTS)
        if spark.sparkContext.master.startswith("local"):
            # State partitions are never coalesced, so Spark's default would open 200 RocksDB instances on one machine.
            defaults["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        # A query copies the session config on start, so the caller's settings can be restored immediately.
        missing_settings = {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }
        with session_settings(spark, missing_settings):
            return (
                writer.option("checkpointLocation", checkpoint_path)
                .trigger(**trigger)
                .start()
            )


@dataclass(frozen=True)
class StreamJob:
    """A job's started queries (main query first) and a callable that reads the output at any time."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the queries to terminate and return the output. If one fails, the others are stopped."""
        try:
            running = self.queries
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the job. Restarting it with the same folders resumes from its checkpoints."""
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class StreamSource:
    """A job's input ``rows``, its quarantined lines, and any upstream queries that produce the input."""

    options: StreamOptions
    rows: DataFrame
    unreadable: DataFrame | None = None
    feeders: Sequence[StreamingQuery] = ()

    def run(
        self,
        writer: DataStreamWriter,
        output_folder: str,
        read_output: Callable[[], DataFrame],
    ) -> StreamJob:
        """Start a checkpointed query on the input rows, and write any quarantined lines to ``unreadable``."""
        writers = {"progress": writer}
        if self.unreadable is not None:
            path = files.join(output_folder, "unreadable")
            writers["unreadable-progress"] = self.unreadable.writeStream.format(
                "parquet"
            ).option("path", path)
        queries = []
        try:
            for checkpoint, sink in writers.items():
                queries.append(
                    self.options.start(
                        self.rows.sparkSession,
                        sink,
                        files.join(output_folder, checkpoint),
                    )
                )
        except BaseException:
            StreamJob([*queries, *self.feeders], read_output).stop()
            raise
        return StreamJob([*queries, *self.feeders], read_output)

    def append(self, df: DataFrame, output_folder: str, name: str) -> StreamJob:
        """Write each row of ``df`` exactly once to the Parquet table ``name``."""
        path = files.join(output_folder, name)
        reader = df.sparkSession.read.schema(df.schema)
        writer = df.writeStream.format("parquet").option("path", path)
        return self.run(writer, output_folder, lambda: reader.parquet(path))

    def append_each_batch(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame, Scratch], DataFrame],
        output_folder: str,
        name: str,
    ) -> StreamJob:
        """Like ``append``, but apply a batch-only ``transform`` first. A replayed batch overwrites its own folder."""
        spark = df.sparkSession
        path = files.join(output_folder, name)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with Scratch(spark, name) as scratch:
                write_table(
                    transform(scratch.stage(batch_df), scratch),
                    path,
                    f"batch={batch_id}",
                )

        def read_output() -> DataFrame:
            return spark.read.parquet(path, recursiveFileLookup=True)

        return self.run(
            df.writeStream.foreachBatch(write_batch), output_folder, read_output
        )

    def keep_current(
        self, aggregated: DataFrame, table: KeyedTable, output_folder: str
    ) -> StreamJob:
        """Upsert the changed rows of a streaming aggregation. A replayed batch upserts the same rows again."""
        writer = aggregated.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: table.upsert(batch_df)
        )
        return self.run(writer, output_folder, table.read)


def deduplicate_within_batches(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key within each Arrow batch.

    Stateful operators have no map-side combine, so without this all duplicates of a hot key would go to one task.
    """

    def drop_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(
                    batch[key].dictionary_encode().indices.to_numpy(), return_index=True
                )[1]
            )

    return stream.mapInArrow(drop_duplicates, stream.schema)


def deduplicate_by_id(stream: DataFrame, id_col: str) -> DataFrame:
    """Keep the first row to arrive for each id. Rows with a null id are all kept and bypass the state store."""
    has_id = col(id_col).isNotNull()
    deduplicated = deduplicate_within_batches(
        stream.filter(has_id), id_col
    ).dropDuplicates([id_col])
    return deduplicated.union(stream.filter(~has_id))


def is_batch_applied(table: KeyedTable, batch_id: int) -> bool:
    """Return whether a batch was already applied to a table of running totals, as can happen after a restart."""
    return table.last_note().get("batch_id", -1) >= batch_id
