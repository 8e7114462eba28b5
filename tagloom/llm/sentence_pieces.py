"""SentencePiece encoding (as a max-plus scan) and decoding.

A document's token IDs are the Viterbi path through its piece lattice. Regular documents are encoded without a shuffle.
Oversized documents are split into chunks at fixed offsets and distributed across tasks. Each chunk yields a transfer
matrix of best scores between the pieces that may cross its two boundaries. Products of these small matrices determine
the piece at each boundary, and each chunk is then backtraced independently. Chunk boundaries do not affect the IDs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, monotonically_increasing_id
from xxhash import xxh3_128_digest

from tagloom.functions.tokens import map_batches
from tagloom.llm.batches import (
    iter_groups,
    chunk_bounds,
    prepare_session,
    slice_batches,
    utf8_bytes,
    iter_values,
    align_batches_to_groups,
)
from tagloom.llm.piece_lattice import TextChunk, best_states
from tagloom.llm.piece_model import PieceModel
from tagloom.llm.word_cache import SLICE_BYTES
from tagloom.models.ragged import Ragged
from tagloom.runtime import share, shuffle_partitions, stage
from tagloom.sources import files

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>, round_trip boolean"
_CHUNK_SCHEMA = "giant bigint, chunk int, doc_id bigint, digest binary, window string, begin int, end int"
_MATRIX_BYTES = 1 << 19


def load_piece_model(spark: SparkSession, path: str) -> PieceModel:
    """Load a ``.model`` file from any filesystem accessible to Spark."""
    return PieceModel(files.read_bytes(spark, path))


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token IDs. A null array decodes to an empty string, and a null ID to the unknown piece."""

    def decode_ids(model: PieceModel, id_lists: pa.Array) -> pa.Array:
        sequences = Ragged.from_arrow(id_lists)
        decoded_batches = (
            model.decode(sequences.slice(start, stop))
            for start, stop in chunk_bounds(sequences.lengths, SLICE_BYTES)
        )
        return pa.array(
            [text for batch in decoded_batches for text in batch], pa.string()
        )

    prepare_session(SparkSession.active())
    return map_batches(ids, model, decode_ids, "string")


def encode(
    docs: DataFrame,
    model: PieceModel,
    giant_bytes: int = 32_768,
    chunk_chars: int = 4096,
) -> DataFrame:
    """Tokenize each text in full, returning ``doc_id``, ``ids`` and ``round_trip`` (whether decoding restores it).

    Texts over ``giant_bytes`` are split into chunks of ``chunk_chars``; no other text is shuffled. Null text is treated
    as empty and has no tokens. Each input row produces one output row regardless of its ID, and empty input returns an
    empty result. Other columns are ignored regardless of name.
    """
    if chunk_chars < 1 or giant_bytes < 0:
        raise ValueError("chunks need at least one character")
    prepare_session(spark := docs.sparkSession)
    shared = share(spark, model)
    n_partitions = shuffle_partitions(spark)
    texts = docs.select(col("doc_id").cast("bigint"), utf8_bytes("text").alias("text"))
    is_oversized = length("text") > giant_bytes

    # Rows may be duplicated, so give each oversized row a surrogate key. Materializing the chunks keeps it stable.
    oversized_docs = texts.filter(is_oversized).withColumn(
        "giant", monotonically_increasing_id()
    )
    chunks = stage(
        oversized_docs.mapInArrow(
            partial(_split_into_chunks, shared, chunk_chars), _CHUNK_SCHEMA
        ),
        "giant-chunks",
    )
    chunks = chunks.repartition(n_partitions, "giant", "chunk")

    def partition_by_document(df: DataFrame) -> DataFrame:
        return df.repartition("giant").sortWithinPartitions("giant", "chunk")

    matrices = chunks.mapInArrow(
        partial(_compute_transfer_matrices, shared),
        "giant bigint, chunk int, matrix binary, overhangs array<bigint>",
    )
    bounds = partition_by_document(matrices).mapInArrow(
        _scan, "giant bigint, chunk int, skipped bigint, overhang bigint"
    )
    encoded_chunks = chunks.join(bounds, ["giant", "chunk"]).mapInArrow(
        partial(_backtrace, shared),
        "giant bigint, chunk int, doc_id bigint, digest binary, ids array<int>",
    )
    encoded_regular = texts.filter(~is_oversized).mapInArrow(
        partial(_encode_unchunked, shared), _ENCODED_SCHEMA
    )
    return encoded_regular.union(
        partition_by_document(encoded_chunks).mapInArrow(
            partial(_assemble_chunks, shared), _ENCODED_SCHEMA
        )
    )


Batches = Iterator[pa.RecordBatch]


def _encode_unchunked(shared: Broadcast[PieceModel], batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", SLICE_BYTES):
        ids = shared.value.best_ids(shared.value.normalize(batch["text"]))
        yield _with_round_trip_check(
            shared.value,
            batch["doc_id"],
            ids,
            map(xxh3_128_digest, iter_values(batch["text"])),
        )


def _with_round_trip_check(
    model: PieceModel, doc_ids: pa.Array, ids: Ragged, digests: Iterator[bytes]
) -> pa.RecordBatch:
    ids = model.finished(ids)
    round_trip = [
        xxh3_128_digest(text.encode()) == digest
        for text, digest in zip(model.decode(ids), digests)
    ]
    return pa.record_batch(
        {"doc_id": doc_ids, "ids": ids.to_arrow(), "round_trip": round_trip}
    )


def _split_into_chunks(
    shared: Broadcast[PieceModel], chunk_chars: int, batches: Batches
) -> Batches:
    for row in slice_batches(batches, "text", 1):
        text, overlap = (
            shared.value.normalize(row["text"])[0].as_py().decode(),
            shared.value.lattice.longest,
        )
        starts = np.arange(0, max(len(text), 1), chunk_chars, dtype=np.int32)
        begin_offsets = np.minimum(starts, overlap)
        row_indices = np.zeros(len(starts), int)
        yield pa.record_batch(
            {
                "giant": row["giant"].take(row_indices),
                "chunk": starts // chunk_chars,
                "doc_id": row["doc_id"].take(row_indices),
                "digest": [xxh3_128_digest(row["text"][0].as_py())] * len(starts),
                "window": [
                    text[max(start - overlap, 0) : start + chunk_chars + overlap]
                    for start in starts.tolist()
                ],
                "begin": begin_offsets,
                "end": begin_offsets + np.minimum(len(text) - starts, chunk_chars),
            }
        )


def _to_text_chunks(batch: pa.RecordBatch) -> list[TextChunk]:
    return list(
        map(TextChunk, *[batch[name].to_pylist() for name in TextChunk._fields])
    )


def _compute_transfer_matrices(
    shared: Broadcast[PieceModel], batches: Batches
) -> Batches:
    """Compute each chunk's transfer matrix and how many characters each end state extends into the next chunk."""
    for batch in slice_batches(batches, "window", _MATRIX_BYTES):
        chunks, get_states = _to_text_chunks(batch), shared.value.lattice.states
        matrices = [
            matrix.tobytes() for matrix in shared.value.transfer_matrices(chunks)
        ]
        overhangs = [get_states(window, end)[:, 1] - end for window, _, end in chunks]
        columns = batch["giant"], batch["chunk"], matrices, overhangs
        yield pa.record_batch(list(columns), ["giant", "chunk", "matrix", "overhangs"])


def _scan(batches: Batches) -> Batches:
    for group in iter_groups(batches, ["giant"]):
        overhangs = group["overhangs"].to_pylist()
        matrices = [
            np.frombuffer(buffer).reshape(-1, len(candidates))
            for buffer, candidates in zip(iter_values(group["matrix"]), overhangs)
        ]
        best_overhangs = [
            candidates[state]
            for candidates, state in zip(overhangs, best_states(matrices))
        ]
        columns = (
            group["giant"],
            group["chunk"],
            [0, *best_overhangs[:-1]],
            best_overhangs,
        )
        yield pa.record_batch(list(columns), ["giant", "chunk", "skipped", "overhang"])


def _backtrace(shared: Broadcast[PieceModel], batches: Batches) -> Batches:
    for batch in slice_batches(batches, "window", SLICE_BYTES):
        resolved_chunks = zip(
            _to_text_chunks(batch),
            batch["skipped"].to_pylist(),
            batch["overhang"].to_pylist(),
        )
        texts = [
            window[begin + skipped : end + overhang]
            for (window, begin, end), skipped, overhang in resolved_chunks
        ]
        ids = shared.value.best_ids(pa.array(texts, pa.large_string()))
        yield batch.select(["giant", "chunk", "doc_id", "digest"]).append_column(
            "ids", ids.to_arrow()
        )


def _assemble_chunks(shared: Broadcast[PieceModel], batches: Batches) -> Batches:
    for batch, bounds in align_batches_to_groups(batches, ["giant"]):
        chunk_tokens = Ragged.from_arrow(batch["ids"])
        doc_metadata = batch.select(["doc_id", "digest"]).take(bounds[:-1])
        ids = Ragged(chunk_tokens.offsets[bounds], chunk_tokens.values)
        for start, stop in chunk_bounds(ids.lengths, SLICE_BYTES // 4):
            metadata = doc_metadata[start:stop]
            yield _with_round_trip_check(
                shared.value,
                metadata["doc_id"],
                ids.slice(start, stop),
                iter_values(metadata["digest"]),
            )
