import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tagloom.llm import divergence, queries
from tagloom.llm.count_trees import CountTrees
from tagloom.llm.divergence import AuditConfig, audit_sources
from tagloom.runtime import create_summary_frame
from tests.helpers import assert_same_table, sorted_rows
from tests.llm.rows import EDGE_CASE_TEXTS, random_text, table

SCHEMA = "lang string, source string, text string"


def reference_term_counts(rows: list[tuple]) -> dict[str, dict[str, Counter]]:
    """Count terms by language and source, keeping only terms that appear in at least three rows of the language."""
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    for lang, sources in counts.items():
        for source, term_counts in sources.items():
            sources[source] = Counter(
                {
                    term: n
                    for term, n in term_counts.items()
                    if doc_freqs[lang][term] >= 3
                }
            )
    return counts


def reference_audit(
    counts: dict[str, dict[str, Counter]], top_terms: int = 200
) -> list[tuple]:
    def smoothed_probs(term_counts: Counter, terms: Counter) -> dict[bytes, int]:
        total = term_counts.total() + len(terms)
        return {term: 1 + 10**9 * (term_counts[term] + 1) // total for term in terms}

    def rank_by_score(scores: dict[bytes, int]) -> list[tuple]:
        order = sorted(scores, key=lambda item: (-scores[item], item))
        return [
            (item.decode(), scores[item], rank) for rank, item in enumerate(order, 1)
        ]

    result = []
    for lang, sources in counts.items():
        terms = sum(sources.values(), Counter())
        source_probs, lang_probs = {
            source: smoothed_probs(term_counts, terms)
            for source, term_counts in sources.items()
        }, smoothed_probs(terms, terms)
        for source, p in source_probs.items():
            others = {
                other.encode(): q
                for other, q in source_probs.items()
                if other != source
            }
            pair_scores = {
                other: sum((p[t] - q[t]) ** 2 // q[t] for t in terms)
                for other, q in others.items()
            }
            term_scores = {
                t: (p[t] - lang_probs[t]) ** 2 // lang_probs[t]
                for t in sources[source]
                if p[t] > lang_probs[t]
            }
            result += [
                (lang, source, "pair", *row) for row in rank_by_score(pair_scores)
            ]
            result += [
                (lang, source, "term", *row)
                for row in rank_by_score(term_scores)[:top_terms]
            ]
    return sorted(result)


def test_corpus_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.register(
            "documents", queries.read_table(spark, small_dir, "documents").toArrow()
        )
        expected = pa.table(connection.sql(queries.SOURCE_DIVERGENCE_SQL))
    assert_same_table(queries.source_divergence(spark, small_dir), expected)


def test_matches_hand_computed_example(spark):
    # Smoothed term probabilities are (3/4, 1/4) for source x, (1/2, 1/2) for source y and (11/16, 5/16) for the language.
    rows = [
        ("en", "x", "A a,a1a"),
        ("en", "x", "a b rare"),
        ("en", "y", "a b rare"),
        ("en", "y", "b a"),
    ]
    rows += [("en", "x", "a a a b")]
    x = (750_000_001, 250_000_001)
    y = (500_000_001, 500_000_001)
    lang_probs = 1 + 10**9 * 11 // 16, 1 + 10**9 * 5 // 16
    assert sorted_rows(audit_sources(table(spark, rows, SCHEMA))) == [
        ("en", "x", "pair", "y", 2 * (250_000_000**2 // y[0]), 1),
        ("en", "x", "term", "a", (x[0] - lang_probs[0]) ** 2 // lang_probs[0], 1),
        ("en", "y", "pair", "x", 250_000_000**2 // x[0] + 250_000_000**2 // x[1], 1),
        ("en", "y", "term", "b", (y[1] - lang_probs[1]) ** 2 // lang_probs[1], 1),
    ]


@pytest.mark.parametrize(
    "audit",
    [AuditConfig(), AuditConfig(top_terms=3, block_terms=8, band_sources=2)],
    ids=["whole", "tiled"],
)
def test_edge_cases_match_reference_regardless_of_tiling(spark, audit):
    rng = random.Random(4)
    words = [*random_text(1, 60).split(), "É", "￿", "😀", "Tie", "tIE"]
    sources = [None, "", "hot", "hot", "hot", "b", "é", "￿", "😀"]
    rows = [
        (
            rng.choice(["en", "de", None, ""]),
            rng.choice(sources),
            "_".join(rng.choices(words, k=20)),
        )
        for _ in range(150)
    ]
    rows += [("en", "odd", text) for text in EDGE_CASE_TEXTS * 3] + [
        ("en", "long", " ".join(words * 30_000))
    ]
    rows += [
        ("en", "silent", None),
        ("en", "mute", "123"),
        ("no terms", "a", "x y"),
        ("no terms", "b", None),
    ]
    rows += (
        [("one source", "a", "x y")] * 3
        + [("ties", "a", "￿ 😀 z")] * 3
        + [("ties", "b", "y")] * 3
    )
    expected = reference_audit(reference_term_counts(rows), audit.top_terms)
    assert sorted_rows(audit_sources(table(spark, rows, SCHEMA), audit)) == expected


def test_scores_stay_exact_when_products_exceed_int64(spark, monkeypatch):
    counts = {
        "x": Counter({b"a": 7 * 10**13 + 1, b"b": 3}),
        "y": Counter({b"a": 5, b"b": 9 * 10**12}),
    }
    lang_counts = counts["x"] + counts["y"]
    count_rows = [
        ("en", source, term, n, lang_counts[term], source == "x")
        for source, term_counts in counts.items()
        for term, n in term_counts.items()
    ]
    schema = "lang string, source string, term binary, count bigint, lang_count bigint, is_first boolean"
    monkeypatch.setattr(
        divergence,
        "_kept_counts",
        lambda *_: create_summary_frame(spark, count_rows, schema),
    )
    actual = audit_sources(
        table(spark, [("en", source, "") for source in counts], SCHEMA)
    )
    assert sorted_rows(actual) == reference_audit({"en": counts})


def test_empty_table(spark):
    assert audit_sources(table(spark, [], SCHEMA)).collect() == []


@settings(deadline=None)
@given(
    arrays(
        np.int64,
        st.tuples(st.integers(1, 4), st.integers(0, 40)),
        elements=st.integers(0, 3),
    )
)
def test_pair_sums_match_direct_sum_over_all_terms(counts):
    others = np.arange(1, len(counts))
    sums = CountTrees(counts).pair_sums(
        0, others, lambda other, left, right: other * left + 10 * left * right + right
    )
    assert sums.tolist() == [
        (i * counts[0] + 10 * counts[0] * counts[i] + counts[i]).sum() for i in others
    ]


@settings(deadline=None)
@given(
    arrays(
        np.int64, st.tuples(st.just(2), st.integers(0, 40)), elements=st.integers(0, 5)
    ),
    st.integers(1, 9),
)
def test_memoized_traversal_returns_top_k_terms_with_ties(counts, k):
    scores = (counts[0] - counts[1] - 1).tolist()
    expected = [
        (term, score)
        for term, score in enumerate(scores)
        if score >= 0 and sum(other > score for other in scores) < k
    ]
    assert (
        list(
            zip(
                *CountTrees(counts).dearest_terms(
                    0, 1, lambda _, left, right: left - right - 1, k
                )
            )
        )
        == expected
    )


def test_identical_subtrees_share_a_node_and_node_pairs_are_scored_once():
    trees = CountTrees(np.tile([[1, 0, 0, 2], [0, 2, 1, 0]], 1 << 14))
    scored_pairs = []

    def score(other: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        scored_pairs.extend(zip(left.tolist(), right.tolist()))
        return (left - right) ** 2

    assert trees.n_nodes == 3 + 2 * 16
    assert trees.pair_sums(0, np.array([1]), score).tolist() == [10 << 14]
    assert sorted(scored_pairs) == [(0, 1), (0, 2), (1, 0), (2, 0)]
