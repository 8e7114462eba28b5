import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tagloom.llm import mixing, queries
from tagloom.operators.ranking import DEFAULT_SEED, seeded_hash
from tests.helpers import read_rows, sorted_rows
from tests.llm.rows import EDGE_CASE_TEXTS, table

SCHEMA = "doc_id bigint, text string, source string"


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap():
    sizes = {"a": 1, "b": 10, "c": 89, "d": 0, "e": 5}
    weights = {"a": 3, "b": 2, "c": 1, "d": 4}
    assert mixing.source_targets(sizes, weights, Fraction(100), 3) == {
        "a": 3,
        "b": 30,
        "c": 67,
        "d": 0,
        "e": 0,
    }


def test_sampled_size_is_close_to_target_for_every_source(spark, large_dir):
    sizes = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_rows(large_dir, "documents")
    }
    rows = queries.source_mix(spark, large_dir).collect()
    by_source = defaultdict(list)
    assert {row.doc_id: row.size for row in rows} == sizes and len(rows) == len(sizes)
    for row in rows:
        by_source[row.source].append(row)
    weights = [i % 3 + 1 for i in range(len(by_source))]
    for (_, source_rows), weight in zip(sorted(by_source.items()), weights):
        rate = source_rows[0].target / source_rows[0].source_size
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert source_rows[0].target == pytest.approx(
            sum(sizes.values()) * weight / sum(weights)
        )
        assert abs(
            sum(row.taken for row in source_rows) - source_rows[0].target
        ) <= max(row.size for row in source_rows)
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }


def test_copy_counts_match_prefix_sum_reference(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, "word " * rng.randrange(9), rng.choice("aabc"))
        for doc_id in range(400)
    ]
    docs = table(spark, rows, SCHEMA)
    weights = {"a": 1, "b": 2, "c": 3}
    hashes = dict(
        sorted_rows(docs.select("doc_id", seeded_hash(DEFAULT_SEED, "mix", "doc_id")))
    )
    sizes = {doc_id: len(text.split()) for doc_id, text, _ in rows}
    expected = {}
    for source, weight in weights.items():
        doc_ids = sorted(
            (doc_id for doc_id, _, doc_source in rows if doc_source == source),
            key=lambda doc_id: (sizes[doc_id], hashes[doc_id]),
        )
        rate = Fraction(
            sum(sizes.values()) * weight, 6 * sum(sizes[doc_id] for doc_id in doc_ids)
        )
        prefix_sum = Fraction(
            random.Random(f"{DEFAULT_SEED} {source!r}").randrange(10**14), 10**14
        )
        for doc_id in doc_ids:
            expected[doc_id], prefix_sum = (
                math.floor(prefix_sum + rate) - math.floor(prefix_sum),
                prefix_sum + rate,
            )
    assert (
        dict(sorted_rows(mixing.plan_mix(docs, weights).select("doc_id", "copies")))
        == expected
    )


def test_mix_handles_edge_cases_ties_and_duplicates_regardless_of_partitioning(
    spark, set_conf
):
    rows = [(doc_id, "two words", "hot") for doc_id in range(600)] + [
        (600, "word " * 200_000, "long")
    ]
    rows += [
        (doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS, 700)
    ] + [(800, None, "mute"), (None, "x", None)]
    rows += [(900, "said twice", "tiny")] * 2
    docs = table(spark, rows, SCHEMA)
    weights = {"hot": 1, "long": 333, None: 1, "mute": 1, "tiny": 1}
    plan = mixing.plan_mix(docs, weights)
    copies = {row.doc_id: row.copies for row in plan.collect()}
    assert 299 <= sum(copies[doc_id] for doc_id in range(600)) <= 302
    assert (copies[700], copies[None], copies[800], copies[900]) == (3, 3, 0, 3)

    mixed = mixing.apply_mix(docs, plan)
    assert mixed.columns == docs.columns
    assert Counter(row[:3] for row in sorted_rows(mixed)) == Counter(
        row for row in rows for _ in range(copies[row[0]])
    )
    set_conf({"spark.sql.shuffle.partitions": "7"})
    assert sorted_rows(mixing.plan_mix(docs.coalesce(1), weights)) == sorted_rows(plan)


def test_empty_table(spark):
    docs = table(spark, [], SCHEMA)
    assert (
        mixing.apply_mix(
            docs, mixing.plan_mix(docs, queries.alternating_weights)
        ).count()
        == 0
    )
