"""Split CSV files of any size into numbered records, reading them in place with multiple tasks per file.

A task that starts mid-file cannot tell whether it is inside a quoted field. The first pass therefore summarizes each
block for both possible start states: whether it ends inside quotes, and how many records start in it. A prefix scan
over these summaries gives each block its actual start state and first record number, and a second pass splits the
records. Only the few records that span a block or Arrow batch boundary are shuffled for reassembly.

Small files skip these steps: each is read as a single value and split with the same regex.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    count_if,
    get,
    lag,
    last,
    lit,
    max_by,
    nvl,
    octet_length,
    pmod,
    posexplode,
    replace,
    sort_array,
    struct,
    transform,
    unix_millis,
    when,
)

from tagloom.functions import csv_text
from tagloom.runtime import Scratch, TooLargeError, session_settings, ship_package
from tagloom.sources import files

# Each record must fit in a single value, regardless of file size.
MAX_RECORD_BYTES = 256 << 20

_BLOCK_SETTING = "spark.sql.files.maxPartitionBytes"
# Threshold for whole-file reads, and the minimum block size when splitting across cores. Capped by the setting above.
_SMALL_BYTES = 8 << 20
# Block size grows to stay within this count. One partial final block per file can double the broadcast index size.
_MAX_FULL_BLOCKS = 50_000
# Keep Arrow batches small: splitting holds several copies of each chunk in memory, at up to four bytes per character.
_PORTION_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}
_SNIFFED_BYTES = 1 << 16
_COMPRESSED = r"(?i)\.(bz2|deflate|gz|lz4|snappy|zst)$"
_RECORD = re.compile(csv_text.RECORD)
_BLOCK = ["uri", "block"]
_FRAGMENT = ["block", "portion", "fragment"]

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True, eq=False)
class CsvFiles:
    """Reader for the CSV files at ``path``. Set ``is_nested`` to also read non-partition subfolders recursively.

    ``wanted`` is a predicate on partition columns or Spark's ``_metadata``. Files that do not match are not opened.
    """

    spark: SparkSession
    path: str
    is_nested: bool = False
    wanted: Column | None = None

    def partition_columns(self) -> list[str]:
        """Return the partition columns inferred from subfolder names."""
        return self._scan("text").columns[1:]

    def header(self) -> list[str]:
        """Return the column names from one file's header, or an empty list if all files are empty."""
        lines_df = self._scan("text").filter(
            (col("_metadata.file_block_start") == 0) & (col("value") != "")
        )
        first_row = lines_df.select(
            transform(csv_text.raw_fields("value"), csv_text.field_value)
        ).first()
        return (
            [name or f"_c{index}" for index, name in enumerate(first_row[0])]
            if first_row
            else []
        )

    def records(
        self, parse: Callable[[DataFrame], DataFrame], scratch: Scratch | None = None
    ) -> DataFrame:
        """Apply ``parse`` to all non-header records, staging the result if ``scratch`` is given or any file is large.

        ``parse`` receives the file's ``uri``, the 1-based ``record_no`` in that file, ``raw_record`` and the partition
        columns. It must pass through the first two and any unrecognized columns, and handle a null ``raw_record``.
        """
        size = col("_metadata.file_size")
        path = col("_metadata.file_path")
        max_partition_bytes = files.get_conf_bytes(self.spark, _BLOCK_SETTING)
        min_block_bytes = min(max_partition_bytes, _SMALL_BYTES)
        is_large = (size > min_block_bytes) | col("_metadata.file_name").rlike(
            _COMPRESSED
        )
        exploded = posexplode(csv_text.split_records(col("value"))).alias(
            "record_no", "raw_record"
        )
        small_df = (
            self._scan("text", wholetext=True)
            .filter(~is_large)
            .select("*", normalize_file_uri(), exploded)
            .drop("value")
        )
        small_df = small_df.withColumn(
            "record_no", col("record_no").cast("bigint")
        ).filter(col("record_no") > 0)

        n_bytes, largest_uri = (
            self._scan("binaryFile")
            .filter(is_large)
            .agg(F.sum(size), max_by(path, size))
            .first()
        )
        if not n_bytes:
            return scratch.stage(parse(small_df)) if scratch else parse(small_df)

        ship_package(self.spark)
        scratch = scratch or Scratch(self.spark, "csv-records")
        line_end = _detect_line_separator(self.spark, largest_uri)
        bytes_per_core = min(
            n_bytes // self.spark.sparkContext.defaultParallelism + 1,
            max_partition_bytes,
        )
        block_bytes = max(
            bytes_per_core, min_block_bytes, math.ceil(n_bytes / _MAX_FULL_BLOCKS)
        )
        lines_df = self._scan("text", lineSep=line_end).filter(is_large)
        # Pin the block size; otherwise Spark derives it per scan from the input files and currently available cores.
        block_conf = {
            _BLOCK_SETTING: str(block_bytes),
            "spark.sql.files.minPartitionNum": "1",
        }
        with session_settings(self.spark, block_conf | _PORTION_SETTINGS):
            states_df = scratch.stage(
                _compute_block_start_states(
                    _located(lines_df.filter(size > block_bytes)), line_end
                )
            )
            split_df = _pieces(_located(lines_df), states_df, line_end).filter(
                col("record_no") > 0
            )
            staged_df = scratch.stage(
                parse(split_df.unionByName(small_df, allowMissingColumns=True))
            )

        is_fragment = col("fragment").isNotNull()
        reassembled_df = _reassemble_records(
            staged_df.filter(is_fragment), small_df.drop("raw_record").columns
        )
        return (
            staged_df.filter(~is_fragment)
            .drop(*_FRAGMENT)
            .unionByName(scratch.stage(parse(reassembled_df)))
        )

    def listing(self) -> DataFrame:
        """List each file's ``uri``, ``n_bytes`` and ``modified_at``, which together identify a file and its version."""
        scan_df = self._scan("binaryFile")
        metadata_df = scan_df.select(
            normalize_file_uri(),
            "_metadata.file_size",
            unix_millis("_metadata.file_modification_time"),
        )
        # Scans skip empty files, but those still count as deliveries.
        uris_df = files.input_uris(scan_df).select(normalize_file_uri("value"))
        return uris_df.join(
            metadata_df.toDF("uri", "n_bytes", "modified_at"), "uri", "left"
        ).fillna(0)

    def _scan(self, fmt: str, **options) -> DataFrame:
        df = self.spark.read.load(
            str(self.path), fmt, recursiveFileLookup=self.is_nested, **options
        )
        return df if self.wanted is None else df.filter(self.wanted)


def normalize_file_uri(path: str = "_metadata.file_path") -> Column:
    """Return a normalized ``uri`` column; scans and listings differ in the number of slashes after the scheme."""
    return replace(path, lit(":///"), lit(":/")).alias("uri")


def _located(lines_df: DataFrame) -> DataFrame:
    return lines_df.select(
        "*", normalize_file_uri(), col("_metadata.file_block_start").alias("block")
    )


def _detect_line_separator(spark: SparkSession, uri: str) -> str:
    """Detect the line separator. CR and LF yield the same records, but blocks only split on one present in the file."""
    head = (
        b""
        if re.search(_COMPRESSED, uri)
        else files.read_head(spark, unquote(uri), _SNIFFED_BYTES)
    )
    return "\r" if re.match(rb"[^\r\n]*\r[^\n]", head) else "\n"


def _compute_block_start_states(lines_df: DataFrame, line_end: str) -> DataFrame:
    """Compute each block's quote state (``starts_inside``) and count of earlier record starts (``records_before``)."""
    schema = (
        "uri string, block bigint, ends_inside array<bigint>, n_records array<bigint>"
    )
    summaries_df = lines_df.select(*_BLOCK, "value").mapInArrow(
        partial(_summarize_blocks, line_end), schema
    )

    # A block preserves the quote state, flips it, or resets it to a fixed value regardless of its start state. The
    # state after a block is therefore the value of the last reset, inverted once for each flip since.
    window = Window.partitionBy("uri").orderBy("block")
    from_outside = col("ends_inside")[0]
    from_inside = col("ends_inside")[1]
    last_reset = last(
        when(from_outside == from_inside, from_outside - col("n_flips")),
        ignorenulls=True,
    )
    n_records = get("n_records", col("starts_inside").cast("int"))
    return (
        summaries_df.withColumn(
            "n_flips", count_if(from_outside > from_inside).over(window)
        )
        .withColumn(
            "state", pmod(nvl(last_reset.over(window), lit(0)) + col("n_flips"), 2)
        )
        .withColumn("starts_inside", lag("state", default=0).over(window) == 1)
        .select(
            *_BLOCK,
            "starts_inside",
            (F.sum(n_records).over(window) - n_records).alias("records_before"),
        )
    )


def _pieces(lines_df: DataFrame, states_df: DataFrame, line_end: str) -> DataFrame:
    """Split blocks into ``raw_record`` rows, or ``fragment`` rows for records that span chunks (``portion``)."""
    df = lines_df.join(broadcast(states_df), _BLOCK, "left").fillna(
        {"starts_inside": False, "records_before": 0}
    )
    passthrough_schema = df.drop("value", "starts_inside", "records_before").schema
    schema = f"{passthrough_schema.toDDL()}, portion bigint, record_no bigint, raw_record string, fragment string"
    return df.mapInArrow(
        partial(_split_blocks_into_records, line_end, passthrough_schema.names), schema
    )


def _reassemble_records(fragments_df: DataFrame, record_key: list[str]) -> DataFrame:
    """Concatenate each record's fragments into a ``raw_record``, checking the size limit before collecting them."""
    grouped = fragments_df.groupBy(*record_key)
    n_bytes = F.sum(octet_length("fragment")).alias("n")
    if (fragments_df.agg(n_bytes).first().n or 0) > MAX_RECORD_BYTES:
        if row := grouped.agg(n_bytes).filter(col("n") > MAX_RECORD_BYTES).first():
            raise TooLargeError(
                f"record {row.record_no} of {row.uri} has {row.n:,} bytes; is a quote left open?"
            )
    sorted_fragments = sort_array(collect_list(struct(*_FRAGMENT)))["fragment"]
    return grouped.agg(array_join(sorted_fragments, "").alias("raw_record"))


def _iter_blocks(
    batches: Batches, line_end: str
) -> Iterator[tuple[pa.RecordBatch, Iterator[str]]]:
    """Yield each block in a task as a single metadata row and an iterator of line-aligned text chunks."""

    def iter_chunks() -> Iterator[tuple[pa.RecordBatch, str]]:
        for batch in batches:
            changes = np.diff(
                batch["uri"].dictionary_encode().indices.to_numpy()
            ) | np.diff(batch["block"].to_numpy())
            for start, stop in pairwise(
                [0, *(np.flatnonzero(changes) + 1), len(batch)]
            ):
                lines = batch["value"][start:stop].cast(pa.binary()).to_pylist()
                text = line_end.encode().join([*lines, b""]).decode(errors="replace")
                yield batch.drop_columns("value").take([start]), text

    for block_metadata, chunks in groupby(iter_chunks(), lambda chunk: chunk[0]):
        yield block_metadata, (text for _, text in chunks)


def _cut(text: str, starts_inside: bool) -> tuple[list[str], bool]:
    """Return the records in line-aligned text and whether it ends inside quotes. The first and last may be partial."""
    records = _RECORD.findall(f'"{text}' if starts_inside else text)
    if starts_inside:
        records[0] = records[0][1:]
    return records, bool(records) and records[-1].endswith(text[-1])


def _summarize_blocks(line_end: str, batches: Batches) -> Batches:
    for block_metadata, chunks in _iter_blocks(batches, line_end):
        states, n_records = [0, 1], [0, 0]
        for text in chunks:
            # The two quote states usually converge within a record or two; later chunks are then split only once.
            results = {state: _cut(text, bool(state)) for state in set(states)}
            n_records = [
                n + len(results[state][0]) - state
                for n, state in zip(n_records, states)
            ]
            states = [int(results[state][1]) for state in states]
        yield block_metadata.append_column("ends_inside", [states]).append_column(
            "n_records", [n_records]
        )


def _split_blocks_into_records(
    line_end: str, kept: list[str], batches: Batches
) -> Batches:
    for block_metadata, chunks in _iter_blocks(batches, line_end):
        in_quotes = block_metadata["starts_inside"][0].as_py()
        n_started = block_metadata["records_before"][0].as_py()
        for chunk_index, text in enumerate(chunks):
            chunk_metadata = block_metadata.select(kept).append_column(
                "portion", [chunk_index]
            )
            records, ends_in_quotes = _cut(text, in_quotes)
            if in_quotes:
                yield _build_record_batch(
                    chunk_metadata, n_started - 1, [records.pop(0)], are_whole=False
                )
            first_no = n_started
            n_started = n_started + len(records)
            in_quotes = ends_in_quotes
            if ends_in_quotes and records:
                yield _build_record_batch(
                    chunk_metadata, n_started - 1, [records.pop()], are_whole=False
                )
            yield _build_record_batch(chunk_metadata, first_no, records, are_whole=True)


def _build_record_batch(
    metadata: pa.RecordBatch, first_no: int, texts: list[str], are_whole: bool
) -> pa.RecordBatch:
    values = pa.array(texts, pa.string())
    nulls = pa.nulls(len(texts), pa.string())
    return (
        metadata.take(np.zeros(len(texts), np.intp))
        .append_column("record_no", pa.array(first_no + np.arange(len(texts))))
        .append_column("raw_record", values if are_whole else nulls)
        .append_column("fragment", nulls if are_whole else values)
    )
