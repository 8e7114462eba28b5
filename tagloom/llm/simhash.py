"""Near-duplicate document detection with SimHash (Charikar, 2002), using Golay codewords as join keys.

Each fingerprint is split into three segments. Two fingerprints within Hamming distance five differ by at most one
bit in at least one segment. The Golay code is perfect, so each segment decodes to exactly one of 4,096 codewords,
and every segment one bit away decodes to that codeword or to one of five others. Joining on those codewords
therefore yields no false negatives. Candidate pairs that share a key are then verified by exact Hamming distance.
"""

import functools
import math
from collections.abc import Iterator
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, min_by, struct, to_json
from xxhash import xxh64_intdigest

from tagloom.llm.batches import prepare_session, utf8_bytes, iter_values
from tagloom.llm.components import UnionFind, named_components
from tagloom.llm.skew import compare_in_buckets, lookup_join, split_by_key_uniqueness
from tagloom.runtime import Scratch, broadcast_if_small, stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

SEGMENTS = (range(0, 22), range(22, 43), range(43, 64))

# Binary Golay code: 23 bits, including 11 check bits, with generator x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_CODE_BITS = 23
_CHECK_BITS = 11
_GENERATOR = 0b110001110101

_PAIR_BATCH_SIZE = 1 << 18
_HASH_BATCH_SIZE = 1 << 16


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash as a bigint: the bits set in over half of its word shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than ``shingle_words``
    words forms a single shingle. Null texts and texts without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    prepare_session(SparkSession.active())

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _fingerprint(value.lower().split(), shingle_words)
            for value in iter_values(texts)
        )
        return pa.array(np.frombuffer(b"".join(fingerprints), "<i8"))

    return arrow_udf(compute_fingerprints, "bigint")(utf8_bytes(text))


def _fingerprint(words: list[bytes], shingle_words: int) -> bytes:
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.uint32)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return np.packbits(bit_counts > len(hashes) // 2, bitorder="little").tobytes()


def simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Null texts and texts without words all belong to one component. Rows with duplicate ids are fingerprinted
    independently, rows with a null id are dropped, and empty input produces empty output. Texts are never
    truncated. Other columns are ignored regardless of their names.
    """
    valid_df = docs.filter(col("doc_id").isNotNull())
    hashed_df = valid_df.select(
        col("doc_id").cast("bigint"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    return link_fingerprints(hashed_df, max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each connected component.

    All columns are preserved, as are rows with a null id. Among rows with the same id and fingerprint, only the one
    whose JSON representation sorts first is kept.
    """
    components = simhash_components(docs, shingle_words, max_distance)
    is_canonical = col("doc_id") == col("component_id")
    unique_df, duplicate_df = split_by_key_uniqueness(docs, "doc_id")
    drop_ids = components.filter(~is_canonical).select("doc_id")
    canonical_df = unique_df.join(
        broadcast_if_small(drop_ids),
        unique_df["doc_id"] == drop_ids["doc_id"],
        "left_anti",
    )

    keys = ["doc_id", "fingerprint"]
    hashed_df = duplicate_df.select(
        col("doc_id").cast("bigint"), fingerprint("text", shingle_words), struct("*")
    )
    deduped_df = (
        hashed_df.toDF(*keys, "row")
        .groupBy(*keys)
        .agg(min_by("row", to_json("row")).alias("row"))
    )
    return canonical_df.union(
        deduped_df.join(components.filter(is_canonical), keys, "left_semi").select(
            "row.*"
        )
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = 4096,
    tile_rows: int = 32_768,
) -> DataFrame:
    """Add ``component_id`` to ``(doc_id, fingerprint)`` rows, linking those within Hamming distance ``max_distance``.

    Fingerprints are deduplicated before comparison. Join keys widen with the corpus to keep the expected bucket size
    within ``bucket_rows``, and buckets larger than ``tile_rows`` are compared in tiles. Neither affects the result.
    """
    if not 0 <= max_distance < 2 * len(SEGMENTS):
        raise ValueError(f"the distance must be from 0 to {2 * len(SEGMENTS) - 1}")
    with Scratch(fingerprints.sparkSession, "simhash") as scratch:
        fingerprints = scratch.stage(fingerprints.select("doc_id", "fingerprint"))
        # Each distinct fingerprint is a graph node, with the fingerprint value as its node id.
        by_fingerprint = fingerprints.groupBy(col("fingerprint").alias("id"))
        nodes = scratch.stage(
            by_fingerprint.agg(
                F.min("doc_id").alias("name"), F.count("*").alias("n_copies")
            )
        )
        masks = _exact_masks(nodes.count(), max_distance, bucket_rows)
        keyed_df = nodes.select("id").mapInArrow(
            functools.partial(_with_keys, masks=masks),
            "id bigint, codeword int, exact_bits bigint, is_home boolean",
        )
        verify = functools.partial(_verified_links, max_distance=max_distance)
        join_keys = ["codeword", "exact_bits"]
        edges = compare_in_buckets(
            keyed_df, join_keys, verify, "id bigint, other bigint", tile_rows, scratch
        )
        components = scratch.stage(
            nodes.join(named_components(nodes, edges, scratch), "id", "left")
            .filter(col("component_id").isNotNull() | (col("n_copies") > 1))
            .select(
                col("id").alias("fingerprint"),
                coalesce("component_id", "name").alias("component_id"),
            )
        )
        labelled_df = lookup_join(fingerprints, components, ["fingerprint"], "doc_id")
        component_id = coalesce("component_id", "doc_id").alias("component_id")
        return stage(
            labelled_df.select("doc_id", "fingerprint", component_id),
            "simhash-components",
        )


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute the syndrome of each 23-bit word: its remainder modulo the generator polynomial."""
    for bit in range(_CODE_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return words


@functools.cache
def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the error patterns for the nearest codeword and up to five others, padded with -1."""
    patterns = np.array(
        [
            sum(1 << bit for bit in bits)
            for weight in range(5)
            for bits in combinations(range(_CODE_BITS), weight)
        ]
    )
    table = np.full((1 << _CHECK_BITS, 6), -1)
    counts = np.zeros(1 << _CHECK_BITS, int)
    for pattern, syndrome in zip(patterns, _syndromes(patterns)):
        table[syndrome, counts[syndrome]] = pattern
        counts[syndrome] += 1
    return table


def nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word index, codeword index and an is-nearest flag for each codeword within four bits of a word."""
    corrections = _build_correction_table()[_syndromes(words)]
    word_idx, pattern_idx = np.nonzero(corrections >= 0)
    return (
        word_idx,
        (words[word_idx] ^ corrections[word_idx, pattern_idx]) >> _CHECK_BITS,
        pattern_idx == 0,
    )


def _exact_masks(
    n_fingerprints: int, max_distance: int, bucket_rows: int
) -> list[tuple[range, int]]:
    """Build ``(segment, exact-match mask)`` pairs such that any two near-duplicates match on at least one pair.

    The bits outside a segment are split into ``max_distance + n`` slices, at least ``n`` of which must match exactly.
    """
    rows_per_codeword = 6 * n_fingerprints / 2 ** (_CODE_BITS - _CHECK_BITS)
    target_bits = min(math.log2(max(rows_per_codeword / bucket_rows, 1)), 21)
    n_equal = next(
        n for n in count() if 42 * n / max(max_distance + n, 1) >= target_bits
    )
    masks = []
    for segment in SEGMENTS:
        other_bits, n_slices = [
            bit for bit in range(64) if bit not in segment
        ], max_distance + n_equal
        slice_masks = [
            sum(1 << bit for bit in other_bits[offset::n_slices])
            for offset in range(n_slices)
        ]
        masks += [
            (segment, sum(subset)) for subset in combinations(slice_masks, n_equal)
        ]
    return masks


def _with_keys(
    batches: Iterator[pa.RecordBatch], masks: list[tuple[range, int]]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["id"].to_numpy()
        for mask_idx, (segment, mask) in enumerate(masks):
            row_idx, codewords, is_nearest = nearby_codewords(
                fingerprints >> segment.start & (1 << len(segment)) - 1
            )
            yield pa.record_batch(
                {
                    "id": fingerprints[row_idx],
                    "codeword": (codewords * len(masks) + mask_idx).astype(np.int32),
                    "exact_bits": fingerprints[row_idx]
                    & np.uint64(mask).view(np.int64),
                    "is_home": is_nearest,
                }
            )


def _verified_links(
    left: pa.RecordBatch, right: pa.RecordBatch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of a tile's near-duplicate pairs, which keeps the output small for dense clusters."""
    tile = left if left is right else pa.concat_batches([left, right])
    ids = tile["id"].to_numpy()
    is_nearest = tile["is_home"].to_numpy(zero_copy_only=False)
    fingerprints = ids.view(np.uint64)
    forest = UnionFind(len(tile))
    sides = slice(0, len(left)), slice(len(tile) - len(right), len(tile))
    for src, dst in [sides] if left is right else [sides, sides[::-1]]:
        src_rows, step = src.start + np.flatnonzero(is_nearest[src]), max(
            _PAIR_BATCH_SIZE // len(tile), 1
        )
        for rows in (
            src_rows[start : start + step] for start in range(0, len(src_rows), step)
        ):
            is_match = (
                np.bitwise_count(fingerprints[rows, None] ^ fingerprints[dst])
                <= max_distance
            )
            src_idx, dst_idx = np.divmod(np.flatnonzero(is_match), is_match.shape[1])
            forest.join(rows[src_idx], dst.start + dst_idx)
    if len(non_roots := np.flatnonzero(ids != ids[forest.roots])):
        yield pa.record_batch(
            {"id": ids[non_roots], "other": ids[forest.roots[non_roots]]}
        )
