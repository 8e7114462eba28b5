import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tagloom.llm import queries
from tagloom.llm.toxicity import Ftrl, ToxicityModel, drop_toxic, train_toxicity
from tagloom.sources.tables import get_table_path
from tests.helpers import evaluate_expression, read_rows, sorted_rows
from tests.llm.rows import EDGE_CASE_TEXTS, documents, random_text, table

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_held_out_precision_and_recall_meet_thresholds(spark, large_dir):
    labels_by_doc = {
        row["doc_id"]: row["toxic"] for row in read_rows(large_dir, "labels")
    }
    rows = sorted_rows(queries.toxicity_scores(spark, large_dir))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    true_labels, predicted = np.array(
        [
            (labels_by_doc[row[0]], row[3])
            for row in rows
            if row[1] and row[0] in labels_by_doc
        ]
    ).T
    assert (true_labels & predicted).sum() >= max(
        0.95 * predicted.sum(), 0.75 * true_labels.sum()
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    # "mudhead" is a made-up insult.
    docs = documents(
        spark,
        [
            (doc_id, random_text(doc_id, 9) + " mudhead" * (doc_id % 3 == 0))
            for doc_id in range(300)
        ],
    )
    scores = []
    for flip_held_out in (False, True):
        label_rows = [
            (
                doc_id,
                int(
                    (doc_id % 3 == 0)
                    ^ (flip_held_out and zlib.crc32(b"%d" % doc_id) % 5 == 0)
                ),
            )
            for doc_id in range(300)
        ]
        table(spark, label_rows, LABELS_SCHEMA).write.parquet(
            get_table_path(tmp_path / str(flip_held_out), "labels")
        )
        model = queries.toxicity_model(docs, str(tmp_path / str(flip_held_out)))
        scores.append(sorted_rows(docs.select("doc_id", model.score("text"))))
    assert (
        scores[0] == scores[1]
        and [score >= 0.5 for _, score in scores[0]] == [True, False, False] * 100
    )


def test_ftrl_matches_published_per_coordinate_update():
    rng = random.Random(1)
    ftrl = Ftrl(alpha=0.5, l1=1.0)
    z = defaultdict(float)
    n = defaultdict(float)
    examples = [sorted(rng.sample(range(30), 5)) for _ in range(400)]
    labels = [rng.random() < (0.9 if features[0] < 3 else 0.1) for features in examples]

    def compute_weight(i: int) -> float:
        thresholded_z = math.copysign(max(abs(z[i]) - ftrl.l1, 0), z[i])
        return -thresholded_z / ((ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2)

    for features, is_toxic in zip(examples, labels):
        gradient = 1 / (1 + math.exp(2 - sum(map(compute_weight, features)))) - is_toxic
        for i in features:
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / ftrl.alpha * compute_weight(i)
            n[i] += gradient**2
    [learned_weights] = ftrl.learn(
        iter([pa.record_batch({"features": examples, "is_toxic": labels})])
    )
    expected = {i: compute_weight(i) for i in range(30) if compute_weight(i)}
    assert (
        dict(zip(*learned_weights.to_pydict().values()))
        == pytest.approx(expected, abs=1e-5)
        and len(expected) < 30
    )


def test_bigram_and_skip_gram_model_is_sparse_and_independent_of_partitioning(spark):
    # Made-up insults: each word is harmless alone, and only the order "mud ... head" is toxic.
    rng, rows, label_rows = random.Random(0), [], []
    for doc_id in range(1200):
        first_word, last_word = [("mud", "head"), ("head", "mud"), ("", "")][doc_id % 3]
        filler = random_text(-doc_id, rng.randint(0, 1))
        rows.append(
            (
                doc_id,
                f"{random_text(doc_id, 10)} {first_word} {filler} {last_word} {random_text(doc_id + 5000, 10)}",
            )
        )
        label_rows.append((doc_id, int(doc_id % 3 == 0)))
    docs = documents(
        spark, [*rows, *rows[:9], *enumerate(EDGE_CASE_TEXTS, 2000), (None, "mud")]
    )
    labels_df = table(
        spark,
        [*label_rows, *label_rows[:9], (2000, 0), (2001, None), (9999, 1), (None, 1)],
        LABELS_SCHEMA,
    )
    model = train_toxicity(docs, labels_df, Ftrl(max_examples=1000))
    assert len(model.features) < 30
    assert np.array_equal(
        model.weights,
        train_toxicity(docs.coalesce(1), labels_df, Ftrl(max_examples=1000)).weights,
    )

    reloaded_model = ToxicityModel.from_frame(model.to_frame(spark))
    texts = [
        "“MUD head!”",
        f"{random_text(7000, 100_000)} mud old head",
        "head mud",
        "head old mud",
        *EDGE_CASE_TEXTS,
    ]
    non_toxic_df = drop_toxic(documents(spark, enumerate(texts)), reloaded_model)
    assert non_toxic_df.columns == docs.columns and [
        row[0] for row in sorted_rows(non_toxic_df)
    ] == list(range(2, len(texts)))


def test_detects_unseen_insult_variants_by_stem(spark):
    # Made-up insults: every toxic text has two words with the prefix "zzyx", and each such word is unique.
    rows = [
        (
            doc_id,
            random_text(doc_id, 20)
            + f" zzyx{doc_id}a zzyx{doc_id}b" * (doc_id % 4 == 0),
        )
        for doc_id in range(400)
    ]
    model = train_toxicity(
        documents(spark, rows),
        table(
            spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows], LABELS_SCHEMA
        ),
    )
    texts = [
        f"{random_text(-1, 20)} {words}"
        for words in ("zzyxish zzyxing", "zzy zzy", "azzyx bzzyx")
    ]
    assert [
        score >= 0.5
        for score in evaluate_expression(spark, texts, "string", model.score)
    ] == [True, False, False]


def test_sampling_retains_rare_toxic_examples(spark):
    # "mudhead" is a made-up insult. Its expected count in a uniform sample of these rows is below one.
    rows = [
        (doc_id, random_text(doc_id % 3000, 6) + " mudhead" * (doc_id < 60))
        for doc_id in range(50_000)
    ]
    labels_df = table(
        spark, [(doc_id, int(doc_id < 60)) for doc_id, _ in rows], LABELS_SCHEMA
    )
    model = train_toxicity(documents(spark, rows), labels_df, Ftrl(max_examples=500))
    texts = [f"{random_text(9000, 6)} mudhead", random_text(9001, 6)]
    assert [
        score >= 0.5
        for score in evaluate_expression(spark, texts, "string", model.score)
    ] == [True, False]


def test_empty_training_set_scores_all_texts_as_non_toxic(spark):
    model = train_toxicity(documents(spark, []), table(spark, [], LABELS_SCHEMA))
    scores = evaluate_expression(spark, [None, "", "anything"], "string", model.score)
    assert len(set(scores)) == 1 and 0 < scores[0] < 0.5
    assert drop_toxic(documents(spark, []), model).count() == 0
