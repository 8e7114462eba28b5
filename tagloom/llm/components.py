"""Connected components of an edge table, by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tagloom.llm.skew import lookup_join
from tagloom.runtime import Scratch, ship_package

MAX_EDGES_PER_TASK = 500_000


class UnionFind:
    """Vectorized union-find over ``range(size)``. ``roots`` maps each node to the smallest member of its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every ``i``."""
        edge_roots = self.roots[np.stack([left, right])]
        while (edge_roots := edge_roots[:, edge_roots[0] != edge_roots[1]]).size:
            np.minimum.at(self.roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents
            edge_roots = self.roots[edge_roots]


def connected_components(
    edges: DataFrame, scratch: Scratch, max_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each non-isolated ``id`` in ``edges(id, other)`` with its smallest reachable id as ``component_id``.

    Each iteration merges every node into the neighbour with the lowest random priority. This removes a constant
    fraction of the nodes for any graph shape, and high-degree nodes are only aggregated or looked up. Once at most
    ``max_edges`` edges remain, a single task finishes the graph. The result is staged in ``scratch``.
    """
    ship_package(edges.sparkSession)

    def stage_distinct_edges(pairs: DataFrame) -> DataFrame:
        ordered = pairs.select(
            greatest("id", "other").alias("id"), least("id", "other").alias("other")
        )
        return scratch.stage(ordered.filter(F.col("id") != F.col("other")).distinct())

    edges, mappings = stage_distinct_edges(edges), []
    while edges.count() > max_edges:
        mappings.append(mapping := _contract_neighbours(edges, len(mappings), scratch))
        for _ in range(2):
            edges = lookup_join(edges, mapping, ["id"], "other").select(
                F.col("other").alias("id"), F.col("component_id").alias("other")
            )
        edges = stage_distinct_edges(edges)

    labels = scratch.stage(
        edges.coalesce(1).mapInArrow(
            _local_components, "id bigint, component_id bigint"
        )
    )
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping.toDF("id", "parent"),
            labels.toDF("parent", "component_id"),
            ["parent"],
            "id",
        )
        labels = scratch.stage(
            joined.select(
                "id", coalesce("component_id", "parent").alias("component_id")
            )
        )
    return labels


def named_components(nodes: DataFrame, edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Like ``connected_components``, but label each component with its smallest ``name`` from ``nodes(id, name)``.

    Ids must be unique. Names may repeat, and sharing a name does not connect two nodes.
    """
    roots = connected_components(edges, scratch).toDF("id", "root")
    members = scratch.stage(nodes.select("id", "name").join(roots, "id"))
    names = scratch.stage(
        members.groupBy("root").agg(F.min("name").alias("component_id"))
    )
    return lookup_join(members, names, ["root"], "id").select("id", "component_id")


def _contract_neighbours(edges: DataFrame, seed: int, scratch: Scratch) -> DataFrame:
    """Group nodes by their lowest-priority neighbour (self included) and label each group with its smallest id."""
    min_node = least(
        *[
            struct(xxhash64(lit(seed), col), F.col(col).alias("node"))
            for col in ("id", "other")
        ]
    )
    candidates = edges.select(
        explode(array("id", "other")).alias("id"), min_node.alias("favourite")
    )
    merge_targets = scratch.stage(
        candidates.groupBy("id").agg(F.min("favourite")["node"].alias("chosen"))
    )
    labels = scratch.stage(
        merge_targets.groupBy("chosen").agg(F.min("id").alias("component_id"))
    )
    return scratch.stage(
        lookup_join(merge_targets, labels, ["chosen"], "id").select(
            "id", "component_id"
        )
    )


def _local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        edges = pa.concat_batches(edge_batches)
        ids, endpoints = np.unique(
            [edges["id"].to_numpy(), edges["other"].to_numpy()], return_inverse=True
        )
        union_find = UnionFind(len(ids))
        union_find.join(*endpoints.reshape(2, -1))
        yield pa.record_batch({"id": ids, "component_id": ids[union_find.roots]})
