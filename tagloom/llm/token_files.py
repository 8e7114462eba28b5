"""Token id storage in Parquet list columns, optimized for selective reads during training.

``documents`` has one file per shard, with rows and files sorted by ascending ``doc_id``. Token ids are dictionary
or delta encoded, with configured row group and page sizes. Parquet statistics and page indexes let filters on
``doc_id`` or a token range skip nearly all pages, and token counts can be read without scanning the ids. ``shards``
stores each shard's global token offset. It is written last, so its presence marks the output as complete.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tagloom.llm.batches import prepare_session, slice_batches, utf8_bytes
from tagloom.llm.byte_bpe import TokenizerFile
from tagloom.llm.word_cache import SLICE_BYTES
from tagloom.operators.ranking import exclusive_running_sum
from tagloom.runtime import broadcast_if_small, share, shuffle_partitions
from tagloom.sources import files

# A document's token ids occupy the range [offset, end) within its shard.
_DOCUMENT_SCHEMA = "doc_id bigint, shard int, offset bigint, end bigint, ids array<int>"
_SHARD_SCHEMA = "shard int, shard_start bigint, shard_tokens bigint"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet layout for token ids. A page is the smallest unit of decoding, a row group the smallest task input."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 8 << 20
    page_bytes: int = 256 << 10
    page_documents: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, object]:
        """Return the Parquet writer options. Format v2 delta-encodes all integer columns without a dictionary."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 32,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int | None = None,
    n_shards: int | None = None,
    layout: StorageLayout = StorageLayout(),
) -> None:
    """Tokenize each full text with a ``tokenizers`` file, append ``end_id`` if given, and write to a new ``path``.

    Null texts are treated as empty. Duplicate rows are preserved, texts with the same ``doc_id`` are sorted by their
    bytes, and null ids sort first. Empty input produces files with no rows. ``n_shards`` defaults to the number of
    shuffle partitions. Texts are shuffled once and totally ordered, so a retried task writes the same rows.
    Other columns are ignored regardless of their names.
    """
    prepare_session(spark := docs.sparkSession)
    tokenizer = share(spark, TokenizerFile(files.read_text(spark, tokenizer_path)))

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        n_tokens = 0
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            ids = tokenizer.value.encode(batch["text"])
            ids = ids if end_id is None else ids.appended(end_id)
            offsets = n_tokens + ids.offsets
            n_tokens = n_tokens + len(ids.values)
            columns = (
                batch["doc_id"],
                np.full(len(batch), shard, np.int32),
                offsets[:-1],
                offsets[1:],
                ids.to_arrow(),
            )
            yield pa.record_batch(
                list(columns), ["doc_id", "shard", "offset", "end", "ids"]
            )

    sorted_df = (
        docs.select(col("doc_id").cast("bigint"), utf8_bytes("text").alias("text"))
        .repartitionByRange(n_shards or shuffle_partitions(spark), "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    writer = sorted_df.mapInArrow(encode_shard, _DOCUMENT_SCHEMA).write.options(
        **layout.writer_options()
    )
    writer.parquet(files.join(path, "documents"))

    shard_sizes = (
        _read_documents(spark, path)
        .groupBy("shard")
        .agg(F.max("end").alias("shard_tokens"))
    )
    shards = shard_sizes.withColumn(
        "shard_start", exclusive_running_sum("shard_tokens", [], "shard")
    )
    shards.write.parquet(files.join(path, "shards"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``."""
    return _with_global_offsets(_read_documents(spark, path), _shards(spark, path))


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read documents overlapping the global token range ``[start, stop)``, with the ``read_token_files`` schema."""
    shard_stop = col("shard_start") + col("shard_tokens")
    shards = _shards(spark, path).filter(
        (shard_stop > start) & (col("shard_start") < stop)
    )
    first, last = shards.select(
        *[agg_fn(struct("shard", "shard_start")) for agg_fn in (F.min, F.max)]
    ).first()
    # Use simple comparisons with literals so the predicate can be pushed down to Parquet's page indexes.
    in_range = lit(False)
    if first and start < stop:
        in_range = (
            col("shard").between(first.shard, last.shard)
            & ((col("shard") > first.shard) | (col("end") > start - first.shard_start))
            & ((col("shard") < last.shard) | (col("offset") < stop - last.shard_start))
        )
    return _with_global_offsets(_read_documents(spark, path).filter(in_range), shards)


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_DOCUMENT_SCHEMA).parquet(files.join(path, "documents"))


def _shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(files.join(path, "shards"))


def _with_global_offsets(documents: DataFrame, shards: DataFrame) -> DataFrame:
    start = col("shard_start") + col("offset")
    n_tokens = col("end") - col("offset")
    joined_df = documents.join(broadcast_if_small(shards), "shard", "left")
    return joined_df.select(
        "doc_id", start.alias("start"), n_tokens.alias("n_tokens"), "ids"
    )
