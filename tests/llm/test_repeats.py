import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagloom.llm import parcels, queries, repeats
from tagloom.llm.repeats import find_repeats, remove_repeats, strip_repeats
from tagloom.llm.suffix_array import RepeatTree
from tagloom.runtime import Scratch
from tagloom.sources import files
from tests.helpers import read_rows, sorted_rows
from tests.llm.rows import EDGE_CASE_TEXTS, documents, random_text


def reference_remove_repeats(
    texts: dict[int, bytes], width: int = 50
) -> dict[int, tuple[bytes, list[tuple[int, int]]]]:
    """Return each text's retained bytes and removed spans after dropping windows seen in earlier texts."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        windows, mask = [
            text[start : start + width] for start in range(len(text) - width + 1)
        ], bytearray(len(text))
        for start, window in enumerate(windows):
            if window in seen:
                mask[start : start + width] = b"x" * width
        seen.update(windows)
        deduped = bytes(
            byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
        )
        result[doc_id] = deduped, [match.span() for match in re.finditer(b"x+", mask)]
    return result


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-1, 2), st.text("ab\0", max_size=25).map(str.encode)),
        min_size=1,
        max_size=5,
    )
)
def test_interval_tree_finds_all_occurrences_of_every_maximal_repeat(rows):
    doc_ids, passages = zip(*rows)
    occurrences = defaultdict(set)
    for passage_idx, text in enumerate(passages):
        for start in range(len(text)):
            for stop in range(start + 3, len(text) + 1):
                occurrences[text[start:stop]].add((passage_idx, start))

    def context_bytes(positions: set, offset: int) -> set:
        return {
            (
                passages[n][pos + offset]
                if 0 <= pos + offset < len(passages[n])
                else -1 - n
            )
            for n, pos in positions
        }

    expected = {
        text: positions
        for text, positions in occurrences.items()
        if min(
            len(context_bytes(positions, -1)),
            len(context_bytes(positions, len(text))),
            len({doc_ids[n] for n, _ in positions}),
        )
        > 1
    }
    actual = defaultdict(set)
    for _, length, first_doc, passage_idx, start in zip(
        *RepeatTree(passages, np.array(doc_ids), 3).all_occurrences()
    ):
        actual[text := passages[passage_idx][start : start + length]].add(
            (passage_idx, start)
        )
        assert first_doc == min(doc_ids[n] for n, _ in occurrences[text])
    assert actual == expected


def test_corpus_matches_sliding_window_reference(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(medium_dir, "documents")
    }
    expected = [
        (
            doc_id,
            len(texts[doc_id]),
            len(texts[doc_id]) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, (deduped, spans) in reference_remove_repeats(texts).items()
    ]
    assert (
        sorted_rows(queries.repeated_passages(spark, medium_dir).drop("n_groups"))
        == expected
    )


@pytest.mark.parametrize(("family_bytes", "fan_out"), [(1 << 20, 2048), (700, 2)])
def test_edge_cases_and_large_families_match_reference(
    spark, monkeypatch, set_conf, family_bytes, fan_out
):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    set_conf({"spark.sql.shuffle.partitions": "7"})
    rng = random.Random(2)
    base = random_text(1, 60)
    line = random_text(2, 12)
    long_text = random_text(3, 50_000)
    near_duplicates = [
        base[:pos] + rng.choice("XYZé") + base[pos:]
        for pos in rng.choices(range(0, len(base), 20), k=40)
    ]
    shared_line_texts = [
        f"{random_text(seed % 7, 3)} {line} {random_text(seed, 9)}"
        for seed in range(10, 50)
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *near_duplicates,
        *shared_line_texts,
        *[base] * 9,
        long_text,
        "shifted " + long_text[1000:],
        (random_text(4, 20) + " ") * 3,
    ]
    texts += [
        "x" * 49,
        "x" * 49,
        "y" * 50,
        "y" * 50,
        "é" + "z" * 60 + "é",
        "©" + "z" * 60 + "è",
        "\0" * 70,
        "\0" * 90,
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    expected = reference_remove_repeats(
        {doc_id: (text or "").encode() for doc_id, text in rows}
    ) | {None: (base.encode(), [])}
    rows += [*rows[30:40], (None, base)]
    actual = remove_repeats(documents(spark, rows), family_bytes=family_bytes).collect()
    assert len(actual) == len(rows)
    for document, deduped, removed, n_groups in actual:
        assert bool(n_groups) == bool(removed)
        assert (deduped, list(map(tuple, removed))) == expected[document.doc_id]


@pytest.mark.parametrize("family_bytes", [1 << 20, 300])
def test_texts_with_same_id_are_deduplicated_independently(spark, family_bytes):
    first, second, third = (random_text(seed, 30) for seed in range(3))
    rows = [
        (1, first),
        (1, first),
        (2, f"{second} {first}"),
        (2, second),
        (2, third),
        (2, "short"),
        (2, None),
    ]
    rows += [
        (3, first),
        (3, random_text(9, 70)),
        (3, f"{third}!"),
        (4, second),
        (5, "y" * 30),
        (5, "z" * 30),
    ]
    rows += [(6, "y" * 30 + "z" * 30)]
    actual = remove_repeats(documents(spark, rows), family_bytes=family_bytes).collect()
    assert len(actual) == len(rows)
    for document, deduped, removed, n_groups in actual:
        assert bool(n_groups) == bool(removed)
        texts = [
            *(text for doc_id, text in rows if doc_id < document.doc_id),
            document.text,
        ]
        expected = reference_remove_repeats(
            {i: (text or "").encode() for i, text in enumerate(texts)}
        )
        assert (deduped, list(map(tuple, removed))) == expected[len(texts) - 1]


def test_all_occurrences_of_a_repeat_form_one_group(spark):
    passage = random_text(1, 40).replace("é", "e")
    rows = [
        (7, f"A{passage}B"),
        (3, f"CC{passage}D{passage}"),
        (5, passage),
        (9, random_text(2, 40)),
    ]
    actual = sorted_rows(find_repeats(documents(spark, [*rows, rows[0]])))
    assert len({row[0] for row in actual}) == 1
    occurrences = [(3, 2), (3, len(passage) + 3), (5, 0), (7, 1)]
    assert [row[1:] for row in actual] == [
        (3, *occurrence, len(passage)) for occurrence in occurrences
    ]


def test_thousands_of_duplicates_form_one_group(spark):
    lines = {2_100: random_text(1, 12), 50_000: random_text(2, 12)}
    rows = [
        (n_copies + i, line)
        for n_copies, line in lines.items()
        for i in range(n_copies)
    ]
    actual = find_repeats(documents(spark, rows)).toArrow()
    assert len(actual["repeat_id"].drop_null().unique()) == 2
    expected = [
        (2_100 if doc_id < 50_000 else 50_000, doc_id, 0, len(line.encode()))
        for doc_id, line in rows
    ]
    assert sorted_rows(actual.drop_null().drop_columns("repeat_id")) == expected


def test_split_families_yield_same_groups_as_brute_force(spark):
    # Each text delimits its passages with a character no other text uses, so only the passages are maximal repeats.
    rng = random.Random(3)
    passages = [random_text(seed, 11 + 9 * seed) for seed in range(4)]
    delimiters = [chr(code) for code in (*range(1, 32), *range(33, 91))]
    texts = {
        doc_id: delimiter.join(["", *rng.sample(passages, 3), ""])
        for doc_id, delimiter in enumerate(delimiters, 5)
    }
    expected = []
    for passage in map(str.encode, passages):
        occurrences = [
            (doc_id, text.encode().find(passage))
            for doc_id, text in texts.items()
            if passage in text.encode()
        ]
        expected.append(
            [
                (occurrences[0][0], *occurrence, len(passage))
                for occurrence in occurrences
            ]
        )
    groups = defaultdict(list)
    for repeat_id, *rest in sorted_rows(
        find_repeats(documents(spark, texts.items()), family_bytes=400)
    ):
        groups[repeat_id].append(tuple(rest))
    assert None not in groups and sorted(groups.values()) == sorted(expected)


def test_strip_repeats_preserves_columns_and_utf8_boundaries(spark):
    docs = documents(
        spark,
        [
            (1, f"é{'z' * 60}é"),
            (2, f"ok©{'z' * 60}è!"),
            (3, "z" * 55),
            (4, None),
            (5, ""),
        ],
    )
    stripped = strip_repeats(docs)
    assert stripped.columns == docs.columns
    assert [row[:2] for row in sorted_rows(stripped)] == [
        (1, f"é{'z' * 60}é"),
        (2, "ok!"),
        (4, None),
        (5, ""),
    ]


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).count() == 0


def make_shared_phrase_texts(n_texts: int) -> dict[int, str]:
    """Generate synthetic texts from a common phrase pool, so nearly every window has a shared minimizer."""
    rng = random.Random(4)
    phrases = [random_text(seed, 12)[:44] for seed in range(60)]
    return {doc_id: " ".join(rng.choices(phrases, k=40)) for doc_id in range(n_texts)}


def assert_removals_match_reference(spark, texts: dict[int, str], **options) -> None:
    rows = remove_repeats(documents(spark, texts.items()), **options).collect()
    actual = {
        document.doc_id: (deduped, list(map(tuple, removed)))
        for document, deduped, removed, _ in rows
    }
    assert actual == reference_remove_repeats(
        {doc_id: text.encode() for doc_id, text in texts.items()}
    )


@pytest.mark.parametrize("fan_out", [2048, 2])
def test_split_family_keys_are_staged_compactly_and_shuffled_in_batches(
    spark, monkeypatch, fan_out
):
    texts = make_shared_phrase_texts(150)
    sizes = []
    original_stage = Scratch.stage

    def stage_spy(scratch: Scratch, df):
        staged_df = original_stage(scratch, df)
        sizes.append(sum(files.size(spark, path) for path in staged_df.inputFiles()))
        return staged_df

    monkeypatch.setattr(Scratch, "stage", stage_spy)
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    monkeypatch.setattr(repeats, "_LEAST_WAVE_BYTES", 2 << 20, raising=False)
    assert_removals_match_reference(spark, texts, family_bytes=2000)
    assert max(sizes) < 4 * sum(map(len, texts.values()))


def test_passages_exceeding_input_size_are_shuffled_in_batches(spark, monkeypatch):
    # Each synthetic text shares phrases only with its neighbours, which produces many families.
    rng = random.Random(5)
    phrases = [random_text(seed, 12)[:44] for seed in range(620)]
    texts = {
        doc_id: " ".join(rng.choices(phrases[4 * doc_id : 4 * doc_id + 20], k=40))
        for doc_id in range(150)
    }
    sizes, original_scan = [], repeats._scan

    def scan_spy(passages, *options):
        sizes.append(passages.selectExpr("sum(length(text))").first()[0] or 0)
        return original_scan(passages, *options)

    monkeypatch.setattr(repeats, "_scan", scan_spy)
    monkeypatch.setattr(repeats, "_LEAST_WAVE_BYTES", 1, raising=False)
    assert_removals_match_reference(spark, texts)
    assert max(sizes) < sum(map(len, texts.values())) < sum(sizes)
