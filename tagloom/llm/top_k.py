"""Exact top-k maximum inner product search with norm-based pruning (Li et al., 2017).

Candidates are scanned by descending norm, and a query terminates early once the product of the norms falls below
its k-th best score. Vectors are projected onto the candidates' singular vectors, which concentrates most of an inner
product in the leading coordinates. That partial inner product plus the product of the residual norms is an upper
bound by Cauchy-Schwarz. Exact integer scores are computed only for pairs whose bound reaches the k-th best score.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    sqrt,
    transform,
    when,
    xxhash64,
)

from tagloom.llm.batches import concat_ranges
from tagloom.llm.embedding_dedup import is_finite_vector
from tagloom.models.ragged import Ragged
from tagloom.operators.ranking import BUCKET_COL, with_range_bucket
from tagloom.runtime import (
    Scratch,
    TooLargeError,
    collect_with_limit,
    share,
    shuffle_partitions,
    stage,
)
from tagloom.training.sums import sum_over_partitions

MAX_DIMENSIONS = 4096

_SCORES = np.iinfo(np.int64)
_LEAST_BAND_ROWS, _BAND_VALUES = 1 << 14, 1 << 22
_LEADING_ENERGY = 0.85
# Tolerance well above a bound's relative rounding error, so pruning never drops a true match.
_SLACK = 1e-9
_TILE_QUERIES = 256
_TILE_CANDIDATES = 2048
_EXACT_PRODUCTS = 1 << 20
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantized(vector: Column | str, scale: int = 1024) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null if the vector is null or not entirely finite."""
    return when(
        is_finite_vector(vector),
        transform(vector, lambda x: floor(x.cast("double") * scale)),
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_own_id: bool = False,
    band_rows: int | None = None,
    block_rows: int | None = None,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``embedding``; see ``quantized``. Ties are broken by the smaller id.
    Rows with a null id, vector or component are dropped, ids are deduplicated by keeping the vector that sorts first,
    and short vectors are zero-padded. Scores are clamped to the bigint range. Other columns are ignored regardless
    of their names. The result is empty if either input is empty.

    Candidates are range-partitioned by norm into bands of about ``band_rows`` rows, and each task searches one band
    for about ``block_rows`` queries. The highest-norm band is searched first, and its scores determine which other
    bands each query must probe. Both sizes scale with the inputs, up to 32 MiB of vectors, because larger tiles
    reduce vector replication.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = candidates.sparkSession
    with Scratch(spark, "top-k") as scratch:
        queries, candidates = (
            scratch.stage(_vectors_with_norms(df)) for df in (queries, candidates)
        )
        n_candidates, dim = candidates.agg(
            count("*"), F.max(F.size("embedding"))
        ).first()
        if not (n_candidates and (n_queries := queries.count())):
            return spark.createDataFrame(
                [], "query_id bigint, rank int, vec_id bigint, score bigint"
            )
        dim, n_tasks = max(dim, 1), shuffle_partitions(spark)
        tile_rows = min(
            max(math.isqrt(n_candidates * n_queries // n_tasks), _LEAST_BAND_ROWS),
            _BAND_VALUES // dim,
        )
        n_bands = math.ceil(n_candidates / (band_rows or tile_rows))
        n_blocks = max(
            math.ceil(n_queries / (block_rows or tile_rows)), min(n_tasks // n_bands, 4)
        )
        by_norm = candidates.repartitionByRange(n_bands, desc("length"), "vec_id")
        bands = scratch.stage(by_norm.withColumn("band", spark_partition_id()))
        scan = _Scan(_top_singular_vectors(candidates, dim), k, skip_own_id)

        def search(probes: DataFrame, target_bands: DataFrame) -> DataFrame:
            return _search_bands(probes, target_bands, scan, n_blocks)

        initial_probes = queries.withColumns(
            {"band": lit(0), "floor": lit(_SCORES.min)}
        )
        matches = scratch.stage(search(initial_probes, bands.filter(col("band") == 0)))
        if n_bands > 1:
            probes = _remaining_band_probes(queries, matches, bands, n_bands, k)
            matches = matches.union(search(probes, bands.filter(col("band") > 0)))
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        ranked_df = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
        return stage(ranked_df.filter(col("rank") <= k), "top-k-matches")


def _vectors_with_norms(df: DataFrame) -> DataFrame:
    rows = df.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<bigint>")
    )
    valid_df = rows.filter(
        col("vec_id").isNotNull() & forall("embedding", lambda x: x.isNotNull())
    )
    norm_sq = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        valid_df.groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("length", sqrt(norm_sq))
    )


def _to_padded_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Pad or truncate vectors to ``dim`` integers. Components past the widest candidate would only multiply zeros."""
    rows = Ragged.from_arrow(embeddings).truncated(dim)
    matrix = np.zeros((len(rows), dim), np.int64)
    matrix.ravel()[
        concat_ranges(np.arange(len(rows)) * dim, rows.lengths)
    ] = rows.values
    return matrix


def _top_singular_vectors(candidates: DataFrame, dim: int) -> np.ndarray:
    """Compute the fewest right singular vectors capturing most of the candidates' energy, using their Gram matrix."""
    if dim > MAX_DIMENSIONS:
        raise TooLargeError(f"vectors may have {MAX_DIMENSIONS} components, not {dim}")

    def compute_gram(dim: int, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        matrices = (
            _to_padded_matrix(batch["embedding"], dim).astype(np.float64)
            for batch in batches
        )
        return sum(
            (matrix.T @ matrix for matrix in matrices), np.zeros((dim, dim))
        ).ravel()

    gram = sum_over_partitions(
        candidates, candidates.rdd.getNumPartitions(), dim, compute_gram, dim * dim
    )
    singular_vectors, energies, _ = np.linalg.svd(
        gram.reshape(dim, dim), hermitian=True
    )
    return singular_vectors[
        :, : 1 + np.searchsorted(np.cumsum(energies), _LEADING_ENERGY * energies.sum())
    ]


def _remaining_band_probes(
    queries: DataFrame, matches: DataFrame, bands: DataFrame, n_bands: int, k: int
) -> DataFrame:
    """Return one row per query and remaining band whose norm bound can reach the query's current k-th best score."""
    stats = collect_with_limit(
        bands.groupBy("band").agg(F.max("length").alias("longest")),
        n_bands,
        "the bands",
    )
    max_norms = np.zeros(n_bands)
    max_norms[stats["band"].to_numpy()] = stats["longest"].to_numpy()
    norm_bounds = np.maximum.accumulate(max_norms[:0:-1]) * (1 + _SLACK)

    thresholds = matches.groupBy(col("query_id").alias("vec_id")).agg(
        when(count("*") >= k, F.min("score")).alias("floor")
    )
    joined_df = queries.join(thresholds, "vec_id", "left").withColumn(
        "floor", coalesce("floor", lit(_SCORES.min))
    )
    required_norm = when(col("floor") > 0, col("floor") / col("length")).otherwise(-1.0)
    bucketed_df = with_range_bucket(
        joined_df.withColumn("needed", required_norm), "needed", norm_bounds.tolist()
    )
    last_band = n_bands - 1 - col(BUCKET_COL)
    probes = bucketed_df.filter(last_band > 0).withColumn(
        "band", explode(sequence(lit(1), last_band))
    )
    return probes.drop("needed", BUCKET_COL)


def _search_bands(
    probes: DataFrame, bands: DataFrame, scan: "_Scan", n_blocks: int
) -> DataFrame:
    spark = bands.sparkSession
    shared_scan = share(spark, scan)

    def search_band(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return shared_scan.value.best_matches(queries, candidates)

    def group_by_tile(rows: DataFrame, block: Column):
        partitioned_df = rows.withColumn("block", block).repartition(
            shuffle_partitions(spark), "band", "block"
        )
        return partitioned_df.groupBy("band", "block")

    query_groups = group_by_tile(probes, pmod(xxhash64("vec_id"), n_blocks).cast("int"))
    candidate_groups = group_by_tile(
        bands, explode(sequence(lit(0), lit(n_blocks - 1)))
    )
    return query_groups.cogroup(candidate_groups).applyInArrow(
        search_band, _MATCH_SCHEMA
    )


class _Vectors(NamedTuple):
    """A batch of vectors with their ids, norms and sketches.

    A sketch is a vector's leading coordinates followed by its residual norm. The inner product of two sketches is
    an upper bound on the score.
    """

    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray
    sketches: np.ndarray

    def take(self, rows: slice) -> Self:
        return _Vectors(*[column[rows] for column in self])


class _Scan(NamedTuple):
    """Top-k search over one band of candidates for one block of queries."""

    directions: np.ndarray
    k: int
    skip_own_id: bool

    def best_matches(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        query_vectors = self._vectors(queries)
        thresholds = queries["floor"].to_numpy().copy()
        candidate_vectors = self._vectors(
            candidates.sort_by([("length", "descending")])
        )
        blocks = (
            slice(start, start + _TILE_QUERIES)
            for start in range(0, len(queries), _TILE_QUERIES)
        )
        matches = [
            self._descend(
                query_vectors.take(block), thresholds[block], candidate_vectors
            )
            for block in blocks
        ]
        return pa.table(
            list(np.hstack([np.empty((3, 0), np.int64), *matches])),
            ["query_id", "vec_id", "score"],
        )

    def _vectors(self, rows: pa.Table) -> _Vectors:
        values = _to_padded_matrix(rows["embedding"], len(self.directions))
        proj = values @ self.directions
        residual = np.linalg.norm(values - proj @ self.directions.T, axis=1)
        return _Vectors(
            rows["vec_id"].to_numpy(),
            values,
            rows["length"].to_numpy(),
            np.column_stack([proj, residual]),
        )

    def _descend(
        self, queries: _Vectors, thresholds: np.ndarray, candidates: _Vectors
    ) -> np.ndarray:
        """Scan candidates in tiles of increasing size, raising each query's threshold to its k-th best score."""
        top_k = np.empty((3, 0), np.int64)
        start = 0
        size = min(4 * self.k, _TILE_CANDIDATES)
        while start < len(candidates.ids):
            tile = candidates.take(slice(start, start + size))
            start = start + size
            size = min(2 * size, _TILE_CANDIDATES)
            max_scores = queries.lengths * tile.lengths[0]
            relaxed_thresholds = thresholds - _SLACK * max_scores
            if not len(active_idx := np.flatnonzero(max_scores >= relaxed_thresholds)):
                break
            upper_bounds = np.maximum(
                queries.sketches[active_idx] @ tile.sketches.T, _SCORES.min
            )
            rows, columns = np.nonzero(
                upper_bounds >= relaxed_thresholds[active_idx, None]
            )
            rows = active_idx[rows]
            matches = np.stack(
                [rows, tile.ids[columns], _exact_scores(queries, rows, tile, columns)]
            )
            is_self_match = (matches[1] == queries.ids[rows]) & self.skip_own_id
            top_k = np.hstack(
                [top_k, matches[:, (matches[2] >= thresholds[rows]) & ~is_self_match]]
            )
            top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
            ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0]) + 1
            thresholds[top_k[0, ranks == self.k]] = top_k[2, ranks == self.k]
            top_k = top_k[:, ranks <= self.k]
        return np.stack([queries.ids[top_k[0]], top_k[1], top_k[2]])


def _exact_scores(
    queries: _Vectors, rows: np.ndarray, candidates: _Vectors, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows), np.int64)
    step = _EXACT_PRODUCTS // queries.values.shape[1]
    for start in range(0, len(rows), step):
        pairs = slice(start, start + step)
        scores[pairs] = np.einsum(
            "ij,ij->i", queries.values[rows[pairs]], candidates.values[columns[pairs]]
        )
    for pair in np.flatnonzero(
        queries.lengths[rows] * candidates.lengths[columns] > _SCORES.max / 2
    ):
        unclamped_score = queries.values[rows[pair]].astype(object) @ candidates.values[
            columns[pair]
        ].astype(object)
        scores[pair] = min(max(unclamped_score, _SCORES.min), _SCORES.max)
    return scores
