import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagloom.llm import periodic_runs
from tagloom.llm.periodic_runs import (
    RunRule,
    collapse_runs,
    find_runs,
    find_sequence_runs,
    find_seeds,
)
from tests.helpers import get_physical_plan, sorted_rows
from tests.llm.rows import EDGE_CASE_TEXTS, documents, random_text


def reference_periodic_runs(
    words: list, rule: RunRule = RunRule()
) -> list[tuple[int, int, int]]:
    """Find maximal periodic runs by trying every period, skipping runs that also have a smaller period."""
    runs = []
    for period in range(1, len(words) // rule.min_repeats + 1):
        mismatches = [
            i for i in range(len(words) - period) if words[i] != words[i + period]
        ]
        for before, after in zip([-1, *mismatches], [*mismatches, len(words) - period]):
            if after + period - before - 1 >= max(
                rule.min_length, rule.min_repeats * period
            ):
                run = words[before + 1 : after + period]
                if all(run[lag:] != run[:-lag] for lag in range(1, period)):
                    runs.append((before + 1, len(run), period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def remove_runs(words: list, runs: list[tuple[int, int, int]]) -> list:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]


def fibonacci_word(length: int) -> list[int]:
    previous, word = [0], [0, 1]
    while len(word) < length:
        previous, word = word, word + previous
    return word[:length]


nested_repeats = st.recursive(
    st.lists(st.integers(0, 2), max_size=7),
    lambda inner: st.lists(st.tuples(inner, st.integers(1, 6)), max_size=3).map(
        lambda parts: [word for part, n_repeats in parts for word in part * n_repeats][
            :400
        ]
    ),
)


@settings(max_examples=400, deadline=None)
@given(
    nested_repeats,
    st.sampled_from([RunRule(), RunRule(1, 3), RunRule(20, 3), RunRule(2, 6)]),
)
def test_seed_and_extend_matches_brute_force(words, rule):
    assert find_sequence_runs(
        np.array(words, np.int64), rule
    ) == reference_periodic_runs(words, rule)


@pytest.mark.parametrize("period", [1, 2, 5, 6, 18, 19, 57, 58, 174, 175])
def test_minimum_run_length_at_index_period_boundaries(period):
    length = RunRule().shortest_run(period)
    run = [i % period for i in range(length)]
    assert find_sequence_runs(np.array([900, *run, 901]), RunRule()) == [
        (1, length, period)
    ]
    assert find_sequence_runs(np.array(run), RunRule()) == [(0, length, period)]
    assert find_sequence_runs(np.array([900, *run[:-1], 901]), RunRule()) == []


def test_hash_collisions_do_not_affect_results(monkeypatch):
    monkeypatch.setattr(
        periodic_runs,
        "mixed_hash",
        lambda columns: np.zeros(len(columns[0]), np.uint64),
    )
    words = (fibonacci_word(30) + [2] * 7) * 5
    assert find_sequence_runs(np.array(words), RunRule()) == reference_periodic_runs(
        words
    )


@pytest.mark.parametrize(
    "words", [[0] * 50_000, fibonacci_word(50_000), ([0] * 9 + [1]) * 5000], ids=len
)
def test_repetitive_texts_have_few_seeds_and_extend_each_run_once(words, monkeypatch):
    words, extensions, original_first_mismatch = (
        np.array(words),
        [],
        periodic_runs._first_mismatch,
    )
    assert sum(1 for _ in find_seeds(words, RunRule())) < len(words) * math.log(
        len(words), 3
    )

    def first_mismatch_spy(words: np.ndarray, start: int, lag: int) -> int:
        extensions.append((lag, original_first_mismatch(words, start, lag)))
        return extensions[-1][1]

    monkeypatch.setattr(periodic_runs, "_first_mismatch", first_mismatch_spy)
    find_sequence_runs(words, RunRule())
    assert extensions and len(set(extensions)) == len(extensions)


def test_edge_case_and_duplicate_rows_are_processed_independently(spark):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *["a a a"] * 4,
        *["x y x y x"] * 4,
        "a A a a a a",
        "é\té\né\vé\fé\ré",
        "a\xa0a " * 5,
    ]
    texts += [
        " ".join(rng.choices(["a", "b", "a b a", "😀 " * 5], k=rng.randrange(40)))
        for _ in range(200)
    ]
    rows = [*enumerate(texts), (20, texts[20]), (None, "z " * 9)]
    actual = find_runs(documents(spark, rows)).collect()
    assert len(actual) == len(rows)
    for doc_id, runs, collapsed in actual:
        words = (dict(rows)[doc_id] or "").encode().split()
        assert list(map(tuple, runs)) == reference_periodic_runs(words)
        assert collapsed.encode().split() == remove_runs(
            words, reference_periodic_runs(words)
        )


def test_finds_long_period_at_end_of_long_text(spark):
    prefix = random_text(1, 200_000)
    pattern = random_text(2, 30_000)
    [(_, runs, collapsed)] = find_runs(
        documents(spark, [(1, " ".join([prefix, *[pattern] * 5]))])
    ).collect()
    assert (
        list(map(tuple, runs)) == [(200_000, 150_000, 30_000)]
        and collapsed == f"{prefix} {pattern}"
    )


def test_collapse_runs_preserves_whitespace_and_other_columns(spark):
    docs = documents(
        spark,
        [
            (1, " Title\n\n" + "buy now\t" * 5 + "\nThe  end\n"),
            (2, None),
            (3, " a  b "),
        ],
    )
    collapsed = collapse_runs(docs)
    assert collapsed.columns == docs.columns
    assert [row[1] for row in sorted_rows(collapsed)] == [
        " Title\n\nbuy now\t\nThe  end\n",
        None,
        " a  b ",
    ]


def test_empty_table_shuffle_free_plan_and_rule_validation(spark):
    actual = find_runs(spark.range(0).selectExpr("id AS doc_id", "string(id) AS text"))
    assert actual.count() == 0 and "Exchange" not in get_physical_plan(actual)
    with pytest.raises(ValueError, match="three periods"):
        RunRule(min_repeats=2)
