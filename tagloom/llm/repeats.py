"""Exact substring deduplication across documents using suffix arrays (Lee et al., 2022).

The corpus suffix array is built in independent groups of spans, called families. Spans whose minimizers occur in
another document are grouped by the first location of those minimizers, which co-locates all occurrences of a string
and filters out text that cannot repeat. Each family gets an enhanced suffix array, whose interval tree yields its
maximal repeats and their occurrences. Hashes only control partitioning; repeats are always found by comparing bytes.

A skewed family (over ``family_bytes`` or thousands of spans, such as a large duplicate cluster) is salted into
partitions. Text that is not a later duplicate within its partition goes through a second pass of suffix arrays, which
finds repeats across partitions. Repeat IDs are content hashes, so groups from all partitions and both passes merge.

The fraction of shared text grows with the corpus. Keys and passages are therefore shuffled in sequential waves, as
many as needed to keep each shuffle smaller than the input text.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    nvl,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_digest

from tagloom.llm.batches import (
    chunk_bounds,
    prepare_session,
    run_bounds,
    slice_batches,
    utf8_bytes,
    iter_values,
    align_batches_to_groups,
)
from tagloom.llm.shared_spans import (
    SECTION_BYTES,
    MinimizerKeys,
    ExactWindowKeys,
    find_shared_spans,
)
from tagloom.llm.skew import lookup_join, split_by_key_uniqueness
from tagloom.llm.suffix_array import Occurrences, RepeatTree
from tagloom.operators.ranking import exclusive_running_sum
from tagloom.runtime import Scratch, broadcast_if_small, shuffle_partitions, stage

MIN_LENGTH = 50
FAMILY_BYTES = 1 << 20

_FAMILY = ["owner", "owner_section"]
_FAMILY_SPANS, _PART_SPANS = 2048, 512
_SORTED_BYTES = 1 << 15
_CUT_BYTES = 4 << 20
_LEAST_WAVE_BYTES = 32 << 20
# Per-row overhead of a shuffled passage, excluding its text.
_ROW_BYTES = 48
_OCCURRENCE_COLUMNS = ["repeat_id", "first_doc", "doc_id", "start", "length"]
_PASSAGE_SCHEMA = (
    "start bigint, part bigint, is_dealt boolean, doc_id bigint, text binary"
)
_CUT_TYPE = pa.struct(
    {
        "kept": pa.binary(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
    }
)


def find_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    later_only: bool = False,
    family_bytes: int = FAMILY_BYTES,
) -> DataFrame:
    """Return one row per occurrence of each maximal cross-document repeat of at least ``min_length`` UTF-8 bytes.

    ``repeat_id`` is a hash of the repeat's bytes and ``first_doc`` is the smallest document ID containing it.
    ``doc_id``, ``start`` and ``length`` locate the occurrence. With ``later_only``, only the rows needed to cover
    every byte of a repeat outside its first document are returned, and the row count never exceeds that byte count.

    A passage forms one group regardless of its number of copies. However, repeats are maximal only within a family,
    so a repeat spanning different owners is reported as overlapping fragments. In a salted family, the same can happen
    to a longer variant shared by only a few copies, whose group then omits the fragmented occurrences. Byte coverage
    is always exact.

    Duplicate rows count once. Distinct texts with the same ID are treated as parts of one document, with ``start``
    measured across the parts sorted bytewise; repeats never cross a part boundary. See ``remove_repeats`` for other
    edge cases.
    """
    unique_texts, doc_parts = _texts_with_offsets(docs)
    occurrences = _find_occurrences(
        unique_texts.unionByName(doc_parts), min_length, later_only, family_bytes
    )
    first_docs = stage(
        occurrences.groupBy("repeat_id").agg(F.min("first_doc").alias("first_doc")),
        "repeat-groups",
    )
    return lookup_join(
        occurrences.drop("first_doc").distinct(), first_docs, ["repeat_id"], "doc_id"
    ).select(*_OCCURRENCE_COLUMNS)


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    whole_characters: bool = False,
    family_bytes: int = FAMILY_BYTES,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs in a document with a smaller ID.

    Each output row contains ``document`` (a struct of all input columns, regardless of name), ``kept`` (the remaining
    bytes), ``removed`` (the maximal removed ranges, from ``start`` to ``stop`` exclusive) and ``n_groups`` (the number
    of repeat groups in those ranges). With ``whole_characters``, partial UTF-8 characters are dropped from ``kept``.

    Repeats within a document are retained unless an earlier document contains them. Texts are never truncated, null
    text is treated as empty, and rows with a null ID take no part in deduplication. Rows that share an ID are each
    evaluated on their own text and are not deduplicated against each other. Empty input returns an empty result.
    """
    unique_texts, doc_parts = _texts_with_offsets(docs)
    occurrences = _find_occurrences(
        unique_texts.unionByName(doc_parts), min_length, True, family_bytes
    )
    sorted_spans = sort_array(collect_list(struct("start", "length", "repeat_id")))
    spans_by_doc = occurrences.groupBy("doc_id").agg(sorted_spans.alias("spans"))
    n_groups = coalesce(
        array_size(array_distinct(_spans_within_row()["repeat_id"])), lit(0)
    ).alias("n_groups")
    rows = _rows_with_offsets(docs, doc_parts)
    text = utf8_bytes("document.text")
    relative_spans = transform(
        _spans_within_row(),
        lambda span: array(span["start"] - col("start"), span["length"]),
    )

    def cut_covered(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(iter_values(texts), iter_values(spans))
        return pa.array(
            [
                _cut(text, row_spans, whole_characters) if row_spans else (None, [])
                for text, row_spans in pairs
            ],
            _CUT_TYPE,
        )

    cut_udf = arrow_udf(
        cut_covered,
        "struct<kept: binary, removed: array<struct<start: bigint, stop: bigint>>>",
    )
    return (
        rows.join(spans_by_doc.hint("shuffle_hash"), "doc_id", "left")
        .select(
            "document",
            n_groups,
            cut_udf(when(col("spans").isNotNull(), text), relative_spans).alias("cut"),
        )
        .select(
            "document",
            coalesce("cut.kept", text).alias("kept"),
            "cut.removed",
            "n_groups",
        )
    )


def strip_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Apply ``remove_repeats``, preserving the columns of ``docs`` and dropping fully removed documents."""
    deduplicated = remove_repeats(docs, min_length, whole_characters=True)
    is_unchanged = F.size("removed") == 0
    text = when(is_unchanged, col("document.text")).otherwise(
        col("kept").cast("string")
    )
    retained_doc = when(
        is_unchanged | (F.length("kept") > 0),
        array(col("document").withField("text", text)),
    )
    return deduplicated.select(inline(retained_doc))


def _texts_with_offsets(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return texts with unique IDs and distinct texts with duplicate IDs, as ``doc_id``, ``text`` and ``start``."""
    prepare_session(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("bigint"), utf8_bytes("text").alias("text"))
    unique_texts, duplicate_id_texts = split_by_key_uniqueness(
        texts.filter(col("doc_id").isNotNull()), "doc_id"
    )
    doc_parts = duplicate_id_texts.distinct().withColumn(
        "start", exclusive_running_sum(F.length("text"), ["doc_id"], "text")
    )
    staged_parts = (
        doc_parts
        if duplicate_id_texts.isEmpty()
        else stage(doc_parts, "repeated-texts")
    )
    return unique_texts.withColumn("start", lit(0).cast("bigint")), staged_parts


def _rows_with_offsets(docs: DataFrame, doc_parts: DataFrame) -> DataFrame:
    """Wrap each row in a ``document`` struct, alongside its ``doc_id`` and its text's ``start`` and ``n_bytes``."""
    text = utf8_bytes("text")
    rows = docs.select(
        col("doc_id").cast("bigint"), xxhash64(text), F.length(text), struct("*")
    )
    offsets = broadcast_if_small(
        doc_parts.select("doc_id", xxhash64("text").alias("digest"), "start")
    )
    joined = rows.toDF("doc_id", "digest", "n_bytes", "document").join(
        offsets, ["doc_id", "digest"], "left"
    )
    return joined.fillna({"start": 0})


def _spans_within_row() -> Column:
    """Filter a document's ``spans`` to those within the row's byte range, ``[start, start + n_bytes)``."""
    return F.filter(
        "spans",
        lambda span: (span["start"] - col("start")).between(0, col("n_bytes") - 1),
    )


def _find_occurrences(
    texts: DataFrame, min_length: int, later_only: bool, family_bytes: int
) -> DataFrame:
    if min_length < 16:
        raise ValueError("repeats must be at least 16 bytes long")
    with Scratch(texts.sparkSession, "repeats") as scratch:
        n_bytes = _sum_column(texts, F.length("text"))
        wave_bytes = max(n_bytes // 2, _LEAST_WAVE_BYTES)
        spans = find_shared_spans(
            texts, n_bytes, MinimizerKeys(min_length), wave_bytes, scratch
        )
        waves = _batch_families(spans, family_bytes, 2 * wave_bytes, scratch)
        scanned = scratch.stage_in_turn(
            _scan(_extract_passages(texts, wave), min_length, later_only)
            for wave in waves
        )

        occurrences, unresolved = scanned.filter(col("text").isNull()), scanned.filter(
            col("text").isNotNull()
        )
        if n_windows := _sum_column(unresolved, F.length("text") - (min_length - 1)):
            cross_partition_spans = find_shared_spans(
                unresolved, n_windows, ExactWindowKeys(min_length), wave_bytes, scratch
            )
            waves = _batch_families(
                cross_partition_spans, family_bytes, 2 * wave_bytes, scratch
            )
            scans = (
                _scan(
                    _representative_passages(unresolved, wave), min_length, later_only
                )
                for wave in waves
            )
            occurrences = occurrences.union(scratch.stage_in_turn(scans))
        return stage(occurrences.drop("text"), "repeats")


def _sum_column(rows: DataFrame, column: Column) -> int:
    return rows.agg(F.sum(column)).first()[0] or 0


def _batch_families(
    spans: DataFrame, family_bytes: int, wave_bytes: int, scratch: Scratch
) -> list[DataFrame]:
    """Apply ``_with_partition_counts`` and batch whole families into waves of up to about ``wave_bytes`` each."""
    n_waves = max(
        1, math.ceil(_sum_column(spans, col("length") + _ROW_BYTES) / wave_bytes)
    )
    spans_with_counts = _with_partition_counts(spans, family_bytes, scratch)
    return [
        spans_with_counts.filter(pmod(xxhash64(*_FAMILY), n_waves) == wave)
        for wave in range(n_waves)
    ]


def _with_partition_counts(
    spans: DataFrame, family_bytes: int, scratch: Scratch
) -> DataFrame:
    """Add ``n_parts``, the number of salted partitions for each span's family, or null if it needs no salting."""
    size_ratio = F.sum("length") / family_bytes
    n_spans = count("*")
    is_skewed = (size_ratio > 1) | (n_spans > _FAMILY_SPANS)
    n_parts = when(is_skewed, ceil(greatest(size_ratio, n_spans / _PART_SPANS))).alias(
        "n_parts"
    )
    return lookup_join(
        spans,
        scratch.stage(spans.groupBy(*_FAMILY).agg(n_parts).dropna()),
        _FAMILY,
        "doc_id",
    )


def _partition_id() -> Column:
    return pmod(xxhash64("doc_id", "start"), col("n_parts"))


def _extract_passages(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Extract each span's bytes and assign it to a partition of its family."""
    partition_key = xxhash64(*_FAMILY, _partition_id())
    span = struct(
        "start",
        "length",
        partition_key.alias("part"),
        col("n_parts").isNotNull().alias("is_dealt"),
    )
    spans_by_doc = spans.groupBy("doc_id").agg(collect_list(span).alias("spans"))
    joined = texts.withColumn("n_bytes", F.length("text")).join(
        spans_by_doc.hint("shuffle_hash"), "doc_id"
    )
    return joined.withColumn("spans", _spans_within_row()).mapInArrow(
        _slice_passages, _PASSAGE_SCHEMA
    )


def _representative_passages(unresolved: DataFrame, spans: DataFrame) -> DataFrame:
    """Extract passages for the second pass, where all of a family's windows occur in one section of its owner.

    Unlike in ``_extract_passages``, that section's spans are replicated to every partition of the family, so each
    partition sees the first occurrences and no third pass is needed.
    """
    in_owner_section = expr(
        f"doc_id = owner AND section_start div {SECTION_BYTES} = owner_section"
    )
    all_partitions = when(in_owner_section, sequence(lit(0), col("n_parts") - 1))
    text = expr("substring(text, int(start - section_start) + 1, int(length))")
    return (
        spans.join(
            unresolved.selectExpr("doc_id", "start AS section_start", "text"),
            ["doc_id", "section_start"],
        )
        .select(
            *_FAMILY,
            "doc_id",
            "start",
            text.alias("text"),
            nvl(all_partitions, array(_partition_id())).alias("parts"),
        )
        .withColumn("part", explode("parts"))
        .select(
            "start",
            xxhash64(*_FAMILY, "part").alias("part"),
            lit(False).alias("is_dealt"),
            "doc_id",
            "text",
        )
    )


def _scan(passages: DataFrame, min_length: int, later_only: bool) -> DataFrame:
    partitioned = passages.repartition(
        shuffle_partitions(passages.sparkSession), "part"
    ).sortWithinPartitions("part")
    schema = ", ".join(
        [*(f"{name} bigint" for name in _OCCURRENCE_COLUMNS), "text binary"]
    )
    return partitioned.mapInArrow(
        partial(_scan_families, min_length, later_only), schema
    )


def _slice_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _CUT_BYTES):
        texts, spans = batch["text"].to_pylist(), pa.RecordBatch.from_struct_array(
            batch["spans"].flatten()
        )
        row_indices = np.repeat(np.arange(len(batch)), batch["spans"].value_lengths())
        offsets = spans["start"].to_numpy() - batch["start"].to_numpy()[row_indices]
        locations = zip(
            row_indices.tolist(), offsets.tolist(), spans["length"].to_pylist()
        )
        passages = pa.array(
            [
                texts[row_idx][start : start + length]
                for row_idx, start, length in locations
            ],
            pa.binary(),
        )
        metadata = spans.drop_columns("length").append_column(
            "doc_id", batch["doc_id"].take(row_indices)
        )
        yield metadata.append_column("text", passages)


def _scan_families(
    min_length: int, later_only: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield occurrences, then the passages (with ``text``) of salted families that may repeat across partitions."""
    for batch, bounds in align_batches_to_groups(batches, ["part"]):
        # Families have no windows in common, so small ones can share a suffix array.
        sizes = np.add.reduceat(pc.binary_length(batch["text"]).to_numpy(), bounds[:-1])
        for group_start, group_stop in chunk_bounds(sizes, _SORTED_BYTES):
            chunk = batch[bounds[group_start] : bounds[group_stop]]
            passages, doc_ids, starts = (
                chunk["text"].to_pylist(),
                chunk["doc_id"].to_numpy(),
                chunk["start"].to_numpy(),
            )
            tree = RepeatTree(passages, doc_ids, min_length)
            duplicates = tree.later_occurrences()
            occurrences = duplicates if later_only else tree.all_occurrences()
            location_columns = (
                doc_ids[occurrences.passage],
                starts[occurrences.passage] + occurrences.offset,
                occurrences.length,
            )
            null_texts = pa.nulls(len(occurrences.repeat), pa.binary())
            yield _to_scan_batch(
                _repeat_ids(occurrences, passages),
                occurrences.first_doc,
                *location_columns,
                null_texts,
            )
            if chunk["is_dealt"].true_count:
                is_salted = chunk["is_dealt"].to_numpy(zero_copy_only=False)
                passage_idx, offsets, lengths = _find_unresolved_spans(
                    duplicates,
                    np.array(list(map(len, passages))),
                    is_salted,
                    min_length,
                )
                texts = [
                    passages[idx][start : start + size]
                    for idx, start, size in zip(passage_idx, offsets, lengths)
                ]
                null_ids = pa.nulls(len(texts), pa.int64())
                location_columns = (
                    doc_ids[passage_idx],
                    starts[passage_idx] + offsets,
                    lengths,
                )
                yield _to_scan_batch(
                    null_ids, null_ids, *location_columns, pa.array(texts, pa.binary())
                )


def _to_scan_batch(*columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(list(columns), [*_OCCURRENCE_COLUMNS, "text"])


def _repeat_ids(occurrences: Occurrences, passages: list[bytes]) -> np.ndarray:
    _, first_idx, inverse = np.unique(
        occurrences.repeat, return_index=True, return_inverse=True
    )
    locations = zip(
        occurrences.passage[first_idx].tolist(),
        occurrences.offset[first_idx].tolist(),
        occurrences.length[first_idx].tolist(),
    )
    digests = (
        xxh3_64_digest(passages[idx][offset : offset + length])
        for idx, offset, length in locations
    )
    return np.frombuffer(b"".join(digests), np.int64)[inverse]


def _find_unresolved_spans(
    duplicates: Occurrences, sizes: np.ndarray, is_salted: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the passage index, offset and length of window runs in salted passages that no later occurrence covers."""
    n_windows = np.maximum(sizes - width + 1, 0)
    window_offsets = np.cumsum(n_windows) - n_windows
    passage_idx = np.repeat(np.arange(len(sizes)), n_windows)
    starts = window_offsets[duplicates.passage] + duplicates.offset
    resolved_ends = np.zeros(len(passage_idx), np.int64)
    resolved_ends[starts] = starts + duplicates.length - width + 1
    is_unresolved = (
        np.maximum.accumulate(resolved_ends) <= np.arange(len(passage_idx))
    ) & is_salted[passage_idx]
    bounds = run_bounds(passage_idx, is_unresolved)
    run_starts = bounds[:-1][is_unresolved[bounds[:-1]]]
    run_stops = bounds[1:][is_unresolved[bounds[:-1]]]
    return (
        passage_idx[run_starts],
        run_starts - window_offsets[passage_idx[run_starts]],
        run_stops - run_starts + width - 1,
    )


def _cut(
    text: bytes, spans: list[list[int]], whole_characters: bool
) -> tuple[bytes, list[tuple[int, int]]]:
    merged = []
    for start, length in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], start + length)
        else:
            merged.append((start, start + length))
    bounds = [0, *(bound for interval in merged for bound in interval), len(text)]
    retained = [text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])]
    return (
        b"".join(
            [part.decode(errors="ignore").encode() for part in retained]
            if whole_characters
            else retained
        ),
        merged,
    )
