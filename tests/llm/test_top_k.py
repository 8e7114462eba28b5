import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tagloom.llm import queries, top_k
from tests.helpers import assert_same_table, evaluate_expression, sorted_rows
from tests.llm.rows import table

SCHEMA = "vec_id bigint, embedding array<bigint>"


def reference_top_k(
    query_vectors: dict, candidate_vectors: dict, k: int
) -> list[tuple]:
    rows = []
    for query_id, query in sorted(query_vectors.items()):
        scores = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, vector in candidate_vectors.items()
            if vec_id != query_id
        }
        top_matches = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), vec_id)
            for vec_id, score in scores.items()
        )[:k]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_matches, 1)
        ]
    return rows


def test_nearest_vectors_match_sql_reference(spark, large_dir):
    with duckdb.connect() as connection:
        connection.register(
            "embeddings", queries.read_table(spark, large_dir, "embeddings").toArrow()
        )
        expected = pa.table(connection.sql(queries.NEAREST_VECTORS_SQL))
    assert_same_table(queries.nearest_vectors(spark, large_dir), expected)


@pytest.mark.parametrize("band_rows", [10_000, 60, 4])
def test_pruning_is_exact_with_ties_and_edge_case_vectors(spark, band_rows):
    rng = np.random.default_rng(5)
    samples = (
        rng.standard_normal((300, 12))
        * rng.lognormal(2, 1, (300, 1))
        * 0.7 ** np.arange(12)
    )
    vectors = [
        *samples.astype(int).tolist(),
        *[[5] * 12] * 40,
        [0] * 12,
        [],
        [-9, 4],
        [-(2**40)] * 12,
        [2**40] * 3,
    ]
    candidate_vectors = dict(zip(rng.permutation(len(vectors)).tolist(), vectors))
    query_vectors = dict(
        list(candidate_vectors.items())[::7] + list(candidate_vectors.items())[-5:]
    ) | {1000: [1] * 20}
    invalid_rows = [(2000, None), (2001, [1, None]), (None, [9] * 12)]
    input_dfs = [
        table(spark, [*rows.items(), *list(rows.items())[:3], *invalid_rows], SCHEMA)
        for rows in (query_vectors, candidate_vectors)
    ]
    matches_df = top_k.top_inner_products(
        *input_dfs, k=6, skip_own_id=True, band_rows=band_rows, block_rows=20
    )
    assert sorted_rows(matches_df) == reference_top_k(
        query_vectors, candidate_vectors, 6
    )


@pytest.mark.parametrize(
    ("length_spread", "decay"),
    [(1.0, 1.0), (0.0, 0.6)],
    ids=["by length", "by residual"],
)
def test_each_bound_prunes_most_inner_products(monkeypatch, length_spread, decay):
    rng = np.random.default_rng(1)
    pair_counts = []
    exact_scores = top_k._exact_scores
    samples = rng.standard_normal((4000, 16)) * decay ** np.arange(16)
    samples *= (
        1000
        * rng.lognormal(0, length_spread, (4000, 1))
        / np.linalg.norm(samples, axis=1, keepdims=True)
    )
    vectors = samples.astype(np.int64)
    candidates = pa.table(
        {
            "vec_id": range(4000),
            "embedding": list(vectors),
            "length": np.linalg.norm(vectors, axis=1),
        }
    )
    monkeypatch.setattr(
        top_k,
        "_exact_scores",
        lambda *args: pair_counts.append(len(args[1])) or exact_scores(*args),
    )
    scan = top_k._Scan(np.eye(16)[:, : 4 if decay < 1 else 0], k=10, skip_own_id=False)
    matches = scan.best_matches(
        candidates[:50].append_column("floor", [[-(2**63)] * 50]), candidates
    )
    assert sorted(matches["score"].to_pylist()) == sorted(
        np.sort(vectors[:50] @ vectors.T)[:, -10:].ravel()
    )
    assert sum(pair_counts) < 50 * 4000 / 8


def test_duplicate_id_keeps_lexicographically_smallest_vector(spark):
    vectors_df = table(spark, [(1, [2, 9]), (1, [3, 0])], SCHEMA)
    assert sorted_rows(top_k.top_inner_products(vectors_df, vectors_df)) == [
        (1, 1, 1, 85)
    ]


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    vectors_df = table(spark, [(1, [2]), (2, [-3])], SCHEMA)
    empty_df = table(spark, [], SCHEMA)
    assert sorted_rows(top_k.top_inner_products(vectors_df, vectors_df)) == [
        (1, 1, 1, 4),
        (1, 2, 2, -6),
        (2, 1, 2, 9),
        (2, 2, 1, -6),
    ]
    assert (
        top_k.top_inner_products(vectors_df, empty_df).count()
        == top_k.top_inner_products(empty_df, vectors_df).count()
        == 0
    )


def test_quantization_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.0001, 0.0], None, [1.0, None], [math.nan], [-math.inf], []]
    assert evaluate_expression(spark, vectors, "array<float>", top_k.quantized) == [
        [512, -1, 0],
        None,
        None,
        None,
        None,
        [],
    ]
