import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tagloom.llm import queries
from tagloom.llm.embedding_dedup import CollisionSearch, embedding_components
from tests.helpers import assert_same_table, sorted_rows
from tests.llm.rows import table

SCHEMA = queries.SCHEMAS["embeddings"]


def reference_duplicates(embeddings: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        return pa.table(
            connection.register("embeddings", embeddings).sql(
                queries.EMBEDDING_DUPLICATES_SQL
            )
        )


def rotate_vector(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def make_embedding_rows() -> list[tuple]:
    """Build pairs just above and below the threshold, a chain, a dense cluster with duplicates, and edge cases."""
    rng, rows = np.random.default_rng(3), []
    for i, vector in enumerate(rng.standard_normal((150, 24))):
        rows += [
            (vector, i % 2),
            (7 * rotate_vector(rng, vector, (0.9801, 0.9799, 0.9801)[i % 3]), i % 2),
        ]
    for _ in range(30):
        rows.append((rotate_vector(rng, rows[-1][0], 0.985), 1))
    cluster = [(rotate_vector(rng, rows[0][0], 0.991), 0) for _ in range(150)]
    rows += (
        cluster
        + cluster[:5] * 4
        + [(cluster[0][0], 1), (cluster[0][0], None), (cluster[0][0], None)]
    )
    rows = [(vector.tolist(), label) for vector, label in rows]
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [3e38, 3e38],
        [1e-40, 1e-40],
    ]
    rows += [(vector, 0) for vector in edge_cases * 2]
    return [
        (int(vec_id), *row) for vec_id, row in zip(rng.permutation(len(rows)) - 5, rows)
    ]


@pytest.mark.parametrize(
    "search",
    [
        CollisionSearch(),
        CollisionSearch(cut_above=None, cell_rows=64, tile_values=64 * 24),
        CollisionSearch(cut_above=64, cell_rows=64, tile_values=64 * 24),
    ],
    ids=["whole", "tiled", "cut"],
)
def test_edges_and_components_match_all_pairs_reference(spark, search):
    embeddings = table(spark, make_embedding_rows(), SCHEMA)
    actual = embedding_components(embeddings, search=search)
    assert_same_table(actual, reference_duplicates(embeddings.toArrow()))


def make_correlated_vectors(
    rng: np.random.Generator, n_rows: int, cosine: float
) -> np.ndarray:
    """Generate vectors whose pairwise cosine similarity is approximately `cosine`."""
    return math.sqrt(cosine) + math.sqrt(1 - cosine) * rng.standard_normal((n_rows, 64))


@pytest.mark.parametrize("cosine", [0.0, 0.7])
def test_buckets_stay_near_target_size_even_with_nonzero_mean(cosine):
    vectors = make_correlated_vectors(np.random.default_rng(1), 100_000, cosine)
    search = CollisionSearch(cell_rows=512)
    n_planes = search.n_planes(vectors[: search.sample_rows], len(vectors))
    partitionings = [
        search.cells(vectors, n_planes, i) for i in range(search.n_cuts(n_planes))
    ]
    weighted_bucket_sizes = [
        np.sum(np.unique_counts(buckets).counts ** 2) / len(vectors)
        for buckets in partitionings
    ]
    assert 256 < np.mean(weighted_bucket_sizes) < 1024


def test_dense_cluster_or_single_vector_adds_no_hyperplanes():
    cluster = make_correlated_vectors(np.random.default_rng(1), 500, 0.99)
    search = CollisionSearch()
    assert (
        search.n_planes(cluster, 1 << 20) == search.n_planes(cluster[:1], 1 << 20) == 9
    )


def test_partitioning_label_with_nonzero_mean_preserves_all_edges(spark):
    rng = np.random.default_rng(2)
    vectors = list(make_correlated_vectors(rng, 1200, 0.7))
    vectors += [rotate_vector(rng, vector, 0.9801) for vector in vectors[:300]]
    rows = [
        (vec_id, vector.tolist(), int(vec_id % 30 == 0))
        for vec_id, vector in enumerate(vectors)
    ]
    embeddings = table(spark, rows, SCHEMA)
    search = CollisionSearch(cut_above=100, cell_rows=128, sample_rows=64)
    assert_same_table(
        embedding_components(embeddings, search=search),
        reference_duplicates(embeddings.toArrow()),
    )


def test_stored_embeddings_match_reference_sql(spark, medium_dir):
    embeddings = queries.read_table(spark, medium_dir, "embeddings").toArrow()
    assert_same_table(
        queries.embedding_duplicates(spark, medium_dir),
        reference_duplicates(embeddings),
    )


def test_duplicate_rows_null_ids_and_empty_table(spark):
    rows = [
        (2, [1.0, 0.0], 0),
        (2, [1.0, 0.0], 0),
        (1, [1.0, 0.01], 0),
        (None, [1.0, 0.0], 0),
    ]
    assert sorted_rows(embedding_components(table(spark, rows, SCHEMA))) == [
        (1, 2, 1, True),
        *[(2, 2, 1, False)] * 2,
    ]
    assert embedding_components(table(spark, [], SCHEMA)).count() == 0


def test_collision_threshold_meets_recall_target_and_rejects_dissimilar_pairs():
    rng = np.random.default_rng(0)
    false_negatives = 0
    false_positives = 0
    for seed in range(8):
        left = np.array(
            [
                rotate_vector(rng, vector, 1.0)
                for vector in rng.standard_normal((500, 64))
            ]
        )
        right = np.array([rotate_vector(rng, vector, 0.98) for vector in left])
        search = CollisionSearch(miss_rate=0.05, seed=seed)
        is_candidate = (
            search.windows(left, right).collisions(np.arange(500), np.arange(500))
            >= search.min_collisions
        )
        false_negatives = false_negatives + 500 - np.trace(is_candidate)
        false_positives = false_positives + is_candidate.sum() - np.trace(is_candidate)
    assert 0 < false_negatives <= 0.025 * 4000 and false_positives < 10


def test_duplicate_id_does_not_link_vectors_or_labels(spark):
    rows = [
        (1, [1.0, 0.0], 0),
        (1, [1.0, 0.01], 1),
        (1, [1.0, 0.0, 0.0], 0),
        (2, [1.0, 0.02], 0),
    ]
    rows += [(2, [0.0, 1.0], 0), (3, [0.01, 1.0], 0)]
    actual = sorted_rows(embedding_components(table(spark, rows, SCHEMA)))
    assert [row[:3] for row in actual] == [
        (1, 0, 1),
        (1, 0, 1),
        (1, 1, 1),
        (2, 1, 1),
        (2, 1, 2),
        (3, 1, 2),
    ]
