"""Ingest CSV files and merge deliveries into a stored, deduplicated corpus."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, nullif

from tagloom.operators.dedup import DIGEST_COL, deduplicate_by_digest, with_digest
from tagloom.operators.deliveries import (
    DELIVERY_ORDER,
    bad_records,
    ok_records,
    parse_records,
)
from tagloom.operators.membership import apply_bloom_filter, bloom_anti_join
from tagloom.operators.profile import column_info
from tagloom.operators.records import clear_raw_record_if_valid
from tagloom.plans.outputs import write_tables
from tagloom.runtime import Scratch, create_summary_frame, repartition_if_needed
from tagloom.sources import files
from tagloom.sources.csv_files import assign_file_ids, read_corpus, read_deliveries
from tagloom.sources.csv_records import CsvFiles
from tagloom.sources.tables import (
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    SCHEMAS,
    detect_file_format,
)
from tagloom.sources.versions import (
    NO_COMPACTION_METADATA,
    Version,
    VersionWriter,
    iter_committed_versions,
    get_latest_version,
)

_STORED_TABLE_SCHEMAS = {
    "rows": f"origin string, source_id bigint, record_no int, {RECORD_SCHEMA}, {DIGEST_COL} binary",
    "quarantine": "file_id bigint, record_no int, reason string, raw_record string",
    "files": "uri string, n_bytes bigint, modified_at bigint, file_id bigint",
}


def load_corpus(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    null_markers: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Load a CSV corpus and write the typed ``articles``, a ``quarantine`` and per-column ``missing_values``.

    Fields that are empty or exactly match one of the ``null_markers`` are read as null. ``marked_records``
    lists the articles that contained null markers, with the number of affected fields in ``n_marked``.
    """
    with Scratch(spark, "load") as scratch:
        corpus = read_corpus(spark, input_path, scratch, null_markers)
        tables = {
            "articles": corpus.articles(),
            "quarantine": corpus.malformed(),
            "missing_values": column_info(corpus.articles()),
            "marked_records": corpus.articles("n_marked")
            .select("row_id", "n_marked")
            .filter(col("n_marked") > 0),
        }
        return write_tables(tables, output_folder)


def _load_new_deliveries(
    spark: SparkSession,
    input_path: str,
    first_id: int,
    scratch: Scratch,
    ledger: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the parsed records and, for folder input, the files with their ids. Skip files in the ``ledger``."""
    if detect_file_format(spark, input_path) != "csv":
        deliveries = spark.read.schema(SCHEMAS["corpus_files"]).parquet(input_path)
        return (
            scratch.stage(
                clear_raw_record_if_valid(
                    parse_records(repartition_if_needed(deliveries, "file_id"))
                )
            ),
            None,
        )
    csv_files = CsvFiles(spark, input_path, is_nested=True)
    listing = scratch.stage(csv_files.listing())
    new_files = (
        listing if ledger is None else bloom_anti_join(listing, ledger, listing.columns)
    )
    files_with_ids = scratch.stage(assign_file_ids(new_files, first_id))
    return read_deliveries(csv_files, files_with_ids, scratch), files_with_ids


def ingest_deliveries(
    spark: SparkSession, input_path: str, output_folder: str, first_file_id: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Write and return the typed ``records`` and the ``quarantine`` of malformed records.

    ``input_path`` is a deliveries table or a folder of CSV files of any size. Files in a folder are assigned ids
    starting at ``first_file_id``.
    """
    with Scratch(spark, "ingest") as scratch:
        records, _ = _load_new_deliveries(spark, input_path, first_file_id, scratch)
        tables = write_tables(
            {"records": ok_records(records), "quarantine": bad_records(records)},
            output_folder,
        )
    return tables["records"], tables["quarantine"]


@dataclass(frozen=True)
class StoredCorpus:
    """A versioned corpus deduplicated by text. Empty text is treated as null, as it is in CSV.

    Rows are immutable, so a merge only appends a version that atomically commits its new rows, quarantined records
    and files. A merge reads only the digests of the stored texts, and a Bloom filter of the incoming digests prunes
    nearly all of them during the scan. Shuffle volume is therefore roughly the size of the delivery.

    ``VersionWriter`` compacts and expires versions, so even years of small deliveries are read from a few folders
    of large files. Compaction needs no shuffle and never rewrites the articles written by ``create``.
    """

    spark: SparkSession
    location: str
    compact_after: int = 16
    retained_writes: int = 100

    def exists(self) -> bool:
        return get_latest_version(self.spark, self.location) is not None

    def create(self, articles: DataFrame) -> None:
        """Initialize the corpus with the first occurrence of each text in ``articles``."""
        if self.exists():
            raise FileExistsError(f"there is a corpus at {self.location} already")
        normalized = articles.withColumn(
            "abstract_text", nullif("abstract_text", lit(""))
        )
        lineage_cols = (
            lit("articles").alias("origin"),
            col("row_id").alias("source_id"),
            lit(0).alias("record_no"),
        )
        with self._writer.write(
            {"tables": ["rows"]} | NO_COMPACTION_METADATA
        ) as version:
            rows = deduplicate_by_digest(with_digest(normalized)).select(
                *lineage_cols, *RECORD_COLUMNS, DIGEST_COL
            )
            rows.write.parquet(files.join(version.path, "rows"))

    def merge(self, input_path: str) -> None:
        """Insert the first delivered occurrence of each text that is not yet stored. The merge is idempotent.

        A deliveries table provides its own ids. Files in a folder are assigned ids in name order, after all earlier
        deliveries. Files already in the ``ledger`` with the same size and modification time are skipped.
        """
        self._writer.compact(self._fold)
        versions = self._versions()
        stored = {table: self._read(table, versions) for table in _STORED_TABLE_SCHEMAS}
        last_id = versions[0].note.get("last_file_id", -1) if versions else -1
        with Scratch(self.spark, "merge") as scratch:
            records, new_files = _load_new_deliveries(
                self.spark, input_path, last_id + 1, scratch, stored["files"]
            )
            incoming = with_digest(ok_records(records))
            candidates = apply_bloom_filter(stored["rows"], incoming, [DIGEST_COL])
            # Avoid an anti-join: Spark would push it below the deduplication and send all copies of a text to one task.
            joined = deduplicate_by_digest(incoming, DELIVERY_ORDER).join(
                candidates.select(DIGEST_COL, "origin"), DIGEST_COL, "left"
            )
            new_rows = joined.filter(col("origin").isNull())
            lineage_cols = (
                lit("corpus_files").alias("origin"),
                col("file_id").alias("source_id"),
                "record_no",
            )
            rejected = bloom_anti_join(
                bad_records(records),
                stored["quarantine"],
                [*DELIVERY_ORDER, "raw_record"],
            )
            inserts = {
                "rows": new_rows.select(*lineage_cols, *RECORD_COLUMNS, DIGEST_COL),
                "quarantine": rejected,
            }
            if new_files is not None:
                inserts["files"] = new_files
            last_id = (
                inserts.get("files", records)
                .agg(greatest(F.max("file_id"), lit(last_id)))
                .first()[0]
            )
            metadata = {
                "tables": list(inserts),
                "source": str(input_path),
                "last_file_id": last_id,
            }
            with self._writer.write(metadata) as version:
                write_tables(inserts, version.path)

    def rows(self) -> DataFrame:
        """Return all articles with their lineage columns: ``origin``, ``source_id`` and ``record_no``."""
        return self._read("rows", self._versions()).drop(DIGEST_COL)

    def quarantine(self) -> DataFrame:
        """Return all malformed records from the merged deliveries."""
        return self._read("quarantine", self._versions())

    def ledger(self) -> DataFrame:
        """Return the ``uri``, ``n_bytes``, ``modified_at`` and ``file_id`` of every file merged from a folder."""
        return self._read("files", self._versions())

    @cached_property
    def _writer(self) -> VersionWriter:
        return VersionWriter(
            self.spark, self.location, self.compact_after, self.retained_writes
        )

    def _versions(self) -> list[Version]:
        return list(iter_committed_versions(self.spark, self.location))

    def _read(self, table: str, versions: Sequence[Version]) -> DataFrame:
        paths = [
            files.join(version.path, table)
            for version in versions
            if table in version.note["tables"]
        ]
        if not paths:
            return create_summary_frame(self.spark, [], _STORED_TABLE_SCHEMAS[table])
        return (
            self.spark.read.schema(_STORED_TABLE_SCHEMAS[table])
            .option("ignoreMissingFiles", False)
            .parquet(*paths)
        )

    def _fold(self, versions: Sequence[Version], target: Version) -> None:
        target.note["tables"] = sorted(
            {table for version in versions for table in version.note["tables"]}
        )
        write_tables(
            {table: self._read(table, versions) for table in target.note["tables"]},
            target.path,
        )
