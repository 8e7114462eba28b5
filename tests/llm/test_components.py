import random
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from tagloom.llm import skew
from tagloom.llm.batches import iter_groups
from tagloom.llm.components import connected_components
from tagloom.runtime import Scratch, create_summary_frame
from tests.helpers import sorted_rows
from tests.llm.rows import reference_connected_components


@pytest.mark.parametrize("task_links", [10_000, 60])
def test_connected_components_assigns_min_id_for_paths_stars_and_duplicate_edges(
    spark, monkeypatch, task_links
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 200)
    path = random.Random(1).sample(range(-100, 100), 150)
    edges = [
        *pairwise(path),
        *((500, leaf) for leaf in range(400, 500)),
        (900, 901),
        (901, 900),
        (900, 900),
    ]
    with Scratch(spark, "test") as scratch:
        result = connected_components(
            create_summary_frame(spark, edges, "id bigint, other bigint"),
            scratch,
            task_links,
        )
        assert dict(sorted_rows(result)) == reference_connected_components(
            {node for edge in edges for node in edge}, edges
        )


@pytest.mark.parametrize("broadcast_rows", [0, 3], ids=["salted", "broadcast"])
def test_lookup_join_matches_left_join(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    keys = [7] * 40 + [1, 2, None]
    df = create_summary_frame(spark, enumerate(keys), "id bigint, key bigint")
    lookup = create_summary_frame(
        spark, [(7, "hot"), (1, "rare"), (3, "unused")], "key bigint, value string"
    )
    joined = skew.lookup_join(df, lookup, ["key"], "id").select("id", "value")
    assert sorted_rows(joined) == [
        (index, {7: "hot", 1: "rare"}.get(key)) for index, key in enumerate(keys)
    ]


def test_oversized_bucket_compares_each_pair_once_in_small_tiles(spark):
    def emit_pairs(left, right):
        ids = left["id"].to_pylist(), right["id"].to_pylist()
        pairs = [
            (min(a, b), max(a, b))
            for a in ids[0]
            for b in ids[1]
            if a < b or left is not right
        ]
        if pairs:
            yield pa.record_batch(
                [*zip(*pairs), [len(left)] * len(pairs)], ["low", "high", "n_rows"]
            )

    df = create_summary_frame(
        spark,
        [(row_id, int(row_id >= 50)) for row_id in range(54)],
        "id bigint, bucket int",
    )
    with Scratch(spark, "test") as scratch:
        schema = "low bigint, high bigint, n_rows bigint"
        result = sorted_rows(
            skew.compare_in_buckets(df, ["bucket"], emit_pairs, schema, 8, scratch)
        )
    assert Counter(row[:2] for row in result) == Counter(
        [*combinations(range(50), 2), *combinations(range(50, 54), 2)]
    )
    assert max(row[2] for row in result) < 20


@pytest.mark.parametrize("size", [1, 2, 3, 10])
def test_iter_groups_preserves_groups_across_batch_boundaries(size):
    keys = [1, 1, 1, 2, 3, 3, 4, 4, 4, 4]
    batches = [
        pa.record_batch({"key": keys[start : start + size]})
        for start in range(0, len(keys), size)
    ]
    assert [group["key"].to_pylist() for group in iter_groups(batches, ["key"])] == [
        [1] * 3,
        [2],
        [3] * 2,
        [4] * 4,
    ]
