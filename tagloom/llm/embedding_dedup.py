"""Near-duplicate vector detection by collision counting over sorted projections (Huang et al., 2015).

Unit vectors are projected onto many random directions, and each projection is sorted. A vector collides with those
in a window centred on its own projected value. Pairs with enough collisions are verified exactly; the collision
threshold is derived from the allowed false negative rate.

Each label is searched in tiles of bounded size. A window covers a fixed fraction of the vectors, so this takes
quadratic time. Very large labels can therefore first be partitioned into cells by random hyperplanes, with as many
independent partitionings (*cuts*) as the miss rate requires. Vectors with a common mean fall on the same side of most
planes, so the number of planes is estimated from a sample of the label.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from tagloom.llm.components import UnionFind, named_components
from tagloom.llm.skew import compare_in_buckets, lookup_join
from tagloom.models.ragged import matrix_from_arrow
from tagloom.runtime import Scratch, ship_package, stage

# Window half-width, in standard deviations of the projected difference of a pair at the similarity threshold.
_WINDOW_DEVIATIONS = 2.0
_COUNT_BATCH_ROWS = 128
# A cell id uses one bit per plane.
_MAX_PLANES = 62


def is_finite_vector(vector: Column | str) -> Column:
    """Check that a vector is not null and has no null, NaN or infinite components."""
    return coalesce(
        forall(vector, lambda component: F.abs(component) < math.inf), lit(False)
    )


class Windows(NamedTuple):
    """For each projection, every vector's sorted position and the start and end positions of each query's window."""

    places: np.ndarray
    bounds: np.ndarray

    def collisions(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """For each query and target, count the projections in which the target falls inside the query's window."""
        counts = np.zeros((len(queries), len(targets)), np.uint8)
        for ranks, (low, high) in zip(
            self.places.take(targets, axis=1),
            self.bounds.take(queries, axis=2)[..., None],
        ):
            # Unsigned subtraction wraps around, so one comparison tests both ends of the window.
            counts += (ranks - low < high - low).view(np.uint8)
        return counts


@dataclass(frozen=True)
class CollisionSearch:
    """Similarity search that misses a pair at or above ``min_cosine`` with probability at most ``miss_rate``.

    Labels with more than ``cut_above`` distinct vectors are partitioned into cells of about ``cell_rows`` rows; None
    disables partitioning. In both cases, each side of a tile holds about ``tile_values`` vector components.
    Cuts are planned from about ``sample_rows`` vectors per label, which affects their cost but not the miss rate.
    """

    min_cosine: float = 0.98
    miss_rate: float = 1e-6
    n_projections: int = 32
    cut_above: int | None = 1 << 16
    cell_rows: int = 2048
    tile_values: int = 1 << 21
    sample_rows: int = 512
    seed: int = 42

    def __post_init__(self) -> None:
        if not (
            0 < self.min_cosine < 1
            and 0 < self.miss_rate < 1
            and 0 < self.n_projections < 256
        ):
            raise ValueError(
                f"cosine and miss rate must lie between 0 and 1, and projections below 256: {self}"
            )

    @property
    def half_window(self) -> float:
        """Half-width of the window centred on a vector's projection."""
        return _WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.min_cosine)

    @property
    def min_collisions(self) -> int:
        """Highest collision threshold that rejects a pair at ``min_cosine`` with probability <= ``miss_rate / 2``."""
        n = self.n_projections
        p_hit = math.erf(_WINDOW_DEVIATIONS / math.sqrt(2))
        cdf = accumulate(
            math.comb(n, k) * p_hit**k * (1 - p_hit) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= self.miss_rate / 2 for probability in cdf)

    def n_cuts(self, n_planes: int) -> int:
        """Return how many cuts limit the chance that all of them split a ``min_cosine`` pair to ``miss_rate / 2``."""
        p_same_cell = (1 - math.acos(self.min_cosine) / math.pi) ** n_planes
        return (
            math.ceil(math.log(self.miss_rate / 2) / math.log1p(-p_same_cell))
            if n_planes
            else 1
        )

    def n_planes(self, sample: np.ndarray, n_rows: int) -> int:
        """Choose the number of planes per cut for a label of ``n_rows`` vectors from the angles within ``sample``.

        For uniformly distributed directions, each plane halves the cell size. More planes are added as long as the
        smaller cells offset the cost of the extra cuts, which is not the case for a dense cluster.
        """
        normalized = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        cosines = (normalized @ normalized.T)[np.triu_indices(len(normalized), 1)]
        p_same_side = 1 - np.arccos(cosines.clip(-1, 1)) / math.pi

        def estimate_pairs_per_vector(n_planes: int) -> float:
            cell_rows = (
                n_rows * np.sum(p_same_side**n_planes) / max(len(p_same_side), 1)
            )
            return self.n_cuts(n_planes) * max(cell_rows, self.cell_rows)

        min_planes = max(math.ceil(math.log2(n_rows / self.cell_rows)), 0)
        return min(range(min_planes, _MAX_PLANES + 1), key=estimate_pairs_per_vector)

    def cells(self, vectors: np.ndarray, n_planes: int, cut: int) -> np.ndarray:
        """Return each vector's cell id for one cut, with one sign bit per hyperplane."""
        planes = np.random.default_rng([self.seed, 1, cut]).standard_normal(
            (vectors.shape[1], n_planes)
        )
        return (vectors @ planes > 0) @ (1 << np.arange(n_planes))

    def assign_cells(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replicate each row once per cut of its label, adding the ``cut`` and ``cell`` columns."""
        for batch in batches:
            shapes = np.stack(
                [
                    batch["embedding"].value_lengths().to_numpy(),
                    batch["n_planes"].to_numpy(),
                ],
                axis=1,
            )
            for shape in np.unique(shapes, axis=0):
                rows = batch.filter((shapes == shape).all(axis=1))
                n_planes = int(shape[1])
                vectors = _vectors(rows)
                for cut in range(self.n_cuts(n_planes)):
                    rows_with_cut = rows.append_column(
                        "cut", pa.array(np.full(len(rows), cut))
                    )
                    yield rows_with_cut.append_column(
                        "cell", pa.array(self.cells(vectors, n_planes, cut))
                    )

    def windows(self, queries: np.ndarray, targets: np.ndarray) -> Windows:
        """Sort the projections of the unit vectors ``targets``, and centre a window on each of the ``queries``."""
        directions = np.random.default_rng([self.seed, 0]).standard_normal(
            (self.n_projections, targets.shape[1])
        )
        projected = directions @ targets.T
        rank_dtype = np.min_scalar_type(len(targets))
        limits = (directions @ queries.T)[:, None] + [
            [-self.half_window],
            [self.half_window],
        ]
        bounds = np.array(
            list(map(np.searchsorted, np.sort(projected), limits)), rank_dtype
        )
        return Windows(np.argsort(np.argsort(projected)).astype(rank_dtype), bounds)

    def link(
        self, left: pa.RecordBatch, right: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        """Yield each matched vector in a tile with its number of matching rows and its local component's root."""
        tile = left if left is right else pa.concat_batches([left, right])
        vectors = _vectors(tile)
        n_copies = tile["n_copies"].to_numpy()
        right_offset = len(tile) - len(right)
        norms = np.linalg.norm(vectors, axis=1)
        n_links = np.zeros(len(tile), np.int64)
        forest = UnionFind(len(tile))
        normalized = vectors / norms[:, None]
        n_planes = tile["n_planes"][0].as_py()
        threshold = self.min_collisions
        windows = self.windows(normalized[: len(left)], normalized[right_offset:])
        previous_cells = [
            self.cells(vectors, n_planes, cut) for cut in range(tile["cut"][0].as_py())
        ]
        for rows, columns, is_new in _unseen_pairs(
            len(left), right_offset, len(tile), previous_cells
        ):
            is_match = is_new & (
                windows.collisions(rows, columns - right_offset) >= threshold
            )
            row_mask = is_match.any(axis=1)
            column_mask = is_match.any(axis=0)
            rows = rows[row_mask]
            columns = columns[column_mask]
            is_match = is_match[row_mask][:, column_mask]
            is_match &= (
                vectors[rows]
                @ vectors[columns].T
                / (norms[rows, None] * norms[columns])
                >= self.min_cosine
            )
            n_links[rows] += is_match @ n_copies[columns]
            n_links[columns] += n_copies[rows] @ is_match
            row_indices, column_indices = np.nonzero(
                is_match & (forest.roots[rows, None] != forest.roots[columns])
            )
            forest.join(rows[row_indices], columns[column_indices])
        ids = tile["id"].to_numpy()
        matched = np.flatnonzero(n_links)
        yield pa.record_batch(
            {
                "id": ids[matched],
                "other": ids[forest.roots[matched]],
                "n_links": n_links[matched],
            }
        )


def _unseen_pairs(
    n_left: int, right_offset: int, size: int, previous_cells: list[np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of a tile's rows and columns, with a mask of the pairs not covered by a previous block or cut.

    Rows are sorted by their previous cells so that dense clusters, which most cuts do not split, can be skipped.
    """
    order = np.lexsort(
        [np.arange(n_left), *(cells[:n_left] for cells in reversed(previous_cells))]
    )
    ranks = np.append(np.argsort(order), np.arange(n_left, size))
    for start in range(0, n_left, _COUNT_BATCH_ROWS):
        rows = order[start : start + _COUNT_BATCH_ROWS]
        columns = np.flatnonzero(ranks >= max(start, right_offset))
        for cells in previous_cells:
            if not np.ptp(cells[rows]):
                columns = columns[cells[columns] != cells[rows[0]]]
        is_new = ranks[rows, None] < ranks[columns]
        for cells in previous_cells:
            is_new &= cells[rows, None] != cells[columns]
        yield rows, columns, is_new


def _vectors(rows: pa.RecordBatch) -> np.ndarray:
    """Return the embeddings as float64, each scaled by a power of two to avoid overflow when squaring."""
    vectors = matrix_from_arrow(rows["embedding"], len(rows["embedding"][0])).astype(
        np.float64
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def embedding_components(
    embeddings: DataFrame,
    label: Column | str = "label",
    search: CollisionSearch = CollisionSearch(),
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` (its smallest reachable id) and ``kept`` flag.

    Only vectors with the same dimension and ``label`` are compared. A row never matches if its label is null or its
    vector is null, empty, zero or non-finite. Rows with duplicate ids are each evaluated on their own vector, rows
    with a null id are dropped, and empty input returns an empty result. Identical vectors are deduplicated before the
    search and matches are counted within each tile, so duplicates are never expanded into pairs. Other columns are
    ignored regardless of their names.
    """
    ship_package(embeddings.sparkSession)
    rows = embeddings.select(col("vec_id").cast("bigint"), "embedding", label).toDF(
        "vec_id", "embedding", "label"
    )
    is_valid = (
        col("label").isNotNull()
        & is_finite_vector("embedding")
        & exists("embedding", lambda x: x != 0)
    )
    digest = when(
        is_valid,
        array(*[xxhash64(lit(seed), "label", "embedding") for seed in range(2)]),
    )
    rows = rows.filter(col("vec_id").isNotNull()).withColumn("digest", digest)

    with Scratch(embeddings.sparkSession, "embedding-dedup") as scratch:
        # Vector ids may repeat, so assign each distinct vector a surrogate key and stage it to keep the key stable.
        deduped = scratch.stage(
            rows.filter(is_valid)
            .groupBy("digest", "label", "embedding", F.size("embedding").alias("width"))
            .agg(F.min("vec_id").alias("name"), count("*").alias("n_copies"))
            .withColumn("id", monotonically_increasing_id())
        )
        matches = scratch.stage(_search_labels(deduped, search, scratch))
        components = scratch.stage(
            deduped.join(
                matches.groupBy("id").agg(F.sum("n_links").alias("n_links")),
                "id",
                "left",
            )
            .join(named_components(deduped, matches, scratch), "id", "left")
            .select(
                "digest",
                (coalesce("n_links", lit(0)) + col("n_copies") - 1).alias("n_links"),
                coalesce("component_id", "name").alias("component_id"),
            )
            .filter(col("n_links") > 0)
        )
        component_id = coalesce("component_id", "vec_id")
        result = lookup_join(
            rows.select("vec_id", "digest"), components, ["digest"], "vec_id"
        ).select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            (component_id == col("vec_id")).alias("kept"),
        )
        return stage(result, "embedding-components")


def _plan_label_partitions(
    deduped: DataFrame, search: CollisionSearch, scratch: Scratch
) -> DataFrame:
    """Return a staged ``label_id`` for each label and width, with ``n_planes`` per cut (0 if not partitioned)."""

    def plan_cuts(sample: pa.Table) -> pa.Table:
        [rows] = sample.combine_chunks().to_batches()
        n_planes = search.n_planes(_vectors(rows), rows["n_rows"][0].as_py())
        return pa.table({"label_id": rows["label_id"][:1], "n_planes": [n_planes]})

    aggregations = F.min("id").alias("label_id"), count("*").alias("n_rows")
    labels = scratch.stage(deduped.groupBy("label", "width").agg(*aggregations))
    needs_partitioning = col("n_rows") > lit(search.cut_above).cast("bigint")
    if labels.filter(needs_partitioning).isEmpty():
        return labels.withColumn("n_planes", lit(0).cast("bigint"))
    in_hash_sample = pmod(col("digest")[0], col("n_rows")) < search.sample_rows
    is_sampled = needs_partitioning & (in_hash_sample | (col("id") == col("label_id")))
    samples = lookup_join(deduped, labels, ["label", "width"], "id").filter(is_sampled)
    by_label = samples.select("label_id", "n_rows", "embedding").groupBy("label_id")
    plans = by_label.applyInArrow(plan_cuts, "label_id bigint, n_planes bigint")
    return scratch.stage(labels.join(plans, "label_id", "left").fillna({"n_planes": 0}))


def _search_labels(
    deduped: DataFrame, search: CollisionSearch, scratch: Scratch
) -> DataFrame:
    labels = _plan_label_partitions(deduped, search, scratch)
    vectors = lookup_join(deduped, labels, ["label", "width"], "id")
    tile_rows = math.ceil(
        search.tile_values / (labels.agg(F.max("width")).first()[0] or 1)
    )
    vectors = vectors.select("id", "n_copies", "embedding", "label_id", "n_planes")
    bucketed = vectors.mapInArrow(
        search.assign_cells, f"{vectors.schema.toDDL()}, cut bigint, cell bigint"
    )
    schema = "id bigint, other bigint, n_links bigint"
    return compare_in_buckets(
        bucketed, ["label_id", "cut", "cell"], search.link, schema, tile_rows, scratch
    )
