import pickle

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tagloom.models.ragged import Ragged
from tagloom.models.tokenizers import (
    SPECIAL_TOKENS,
    TermTokenizer,
    WordPieceTokenizer,
    extract_terms,
)
from tagloom.operators.encoding import encode_padded
from tagloom.runtime import create_summary_frame
from tagloom.sources.checkpoints import load_tokenizer
from tagloom.sources.tables import get_table_path
from tests.awkward import FRAGMENTS
from tests.helpers import read_rows, sorted_rows

TOKENS = [*SPECIAL_TOKENS, "Sample", "text", ".", "class", "##ification", "for", "##s"]

ragged_rows = st.lists(st.lists(st.integers(0, 9), max_size=6), max_size=6)


def vocabulary(tokens) -> pa.Table:
    return pa.table({"token_id": np.arange(len(tokens)), "token": tokens})


def as_lists(ragged: Ragged) -> list[list]:
    return ragged.to_arrow().to_pylist()


def test_encoding_truncates_and_pads_on_the_right(spark):
    texts = [
        "Sample text.",
        "Sample text for classification.",
        "sample texts",
        "textx",
        "",
        None,
    ]
    texts_df = create_summary_frame(
        spark, enumerate(texts), "place int, abstract_text string"
    )
    encoded_df = encode_padded(
        texts_df, WordPieceTokenizer(vocabulary(TOKENS)), max_length=7
    )
    assert [
        row[1:]
        for row in sorted_rows(
            encoded_df.select("place", "input_ids", "attention_mask", "truncated")
        )
    ] == [
        ([2, 5, 6, 7, 3, 0, 0], [1, 1, 1, 1, 1, 0, 0], False),
        ([2, 5, 6, 10, 8, 9, 3], [1, 1, 1, 1, 1, 1, 1], True),
        ([2, 1, 6, 11, 3, 0, 0], [1, 1, 1, 1, 1, 0, 0], False),
        ([2, 1, 3, 0, 0, 0, 0], [1, 1, 1, 0, 0, 0, 0], False),
        ([2, 3, 0, 0, 0, 0, 0], [1, 1, 0, 0, 0, 0, 0], False),
        (None, None, None),
    ]


def test_wordpiece_tokenizer_matches_huggingface_tokenizers(medium_dir):
    tokenizer = pickle.loads(
        pickle.dumps(
            WordPieceTokenizer(pq.read_table(get_table_path(medium_dir, "wordpieces")))
        )
    )
    reference = tokenizers.Tokenizer(
        tokenizers.models.WordPiece(tokenizer.index, unk_token="[UNK]")
    )
    reference.normalizer = tokenizers.normalizers.BertNormalizer(
        lowercase=False, strip_accents=False
    )
    reference.pre_tokenizer = tokenizers.pre_tokenizers.BertPreTokenizer()
    texts = [row["abstract_text"] or "" for row in read_rows(medium_dir, "articles")]
    assert as_lists(tokenizer.tokenize(pa.array(["skipped", *texts])[1:])) == [
        reference.encode(text).ids for text in texts
    ]


def test_term_tokenizer_splits_text_like_extract_terms():
    texts = pa.array(["Aa-7b  Aa\tc", None, "e\N{COMBINING ACUTE ACCENT}?!"])
    expected = [
        ["Aa", "-", "7b", "Aa", "c"],
        [],
        ["e\N{COMBINING ACUTE ACCENT}", "?", "!"],
    ]
    terms, term_indices = extract_terms(texts)
    tokens = [*terms.to_pylist(), *SPECIAL_TOKENS]
    for token_ids in (term_indices, TermTokenizer(vocabulary(tokens)).tokenize(texts)):
        assert [
            [tokens[index] for index in row] for row in as_lists(token_ids)
        ] == expected


@settings(deadline=None)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=5),
    st.integers(1, 6),
)
def test_leading_tokens_match_truncated_full_tokenization(texts, count):
    tokenizer = WordPieceTokenizer(vocabulary(TOKENS))
    texts = pa.array(texts, pa.string())
    assert as_lists(tokenizer.leading_tokens(texts, count)) == as_lists(
        tokenizer.tokenize(texts).truncated(count)
    )


def test_load_tokenizer_reads_one_token_per_line(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("\n".join(TOKENS) + "\n")
    assert list(load_tokenizer(spark, str(tmp_path / "vocab.txt")).index) == TOKENS


def test_vocabulary_requires_special_tokens():
    with pytest.raises(ValueError, match="lacks"):
        WordPieceTokenizer(vocabulary(TOKENS[1:]))


@settings(deadline=None)
@given(ragged_rows, st.integers(0, 7))
def test_ragged_rows_behave_like_lists(rows, limit):
    ragged = Ragged.from_arrow(pa.array(rows, pa.list_(pa.int32())))
    assert as_lists(ragged.truncated(limit).prepended(1).appended(2)) == [
        [1, *row[:limit], 2] for row in rows
    ]
    assert as_lists(ragged.slice(0, limit)) == rows[:limit]
    assert ragged.sum_lookups(np.arange(10.0)[:, None] ** 2)[:, 0].tolist() == [
        sum(x * x for x in row) for row in rows
    ]
    distinct, counts = ragged.value_counts()
    assert as_lists(distinct) == [sorted(set(row)) for row in rows]
    assert counts.tolist() == [
        row.count(value) for row in rows for value in sorted(set(row))
    ]


class BoundedTokenizer(WordPieceTokenizer):
    """Tokenizer that asserts each input batch is smaller than 1.1 MiB."""

    def leading_tokens(self, texts: pa.Array, count: int) -> Ragged:
        assert texts.nbytes < 1.1 * (1 << 20)
        return super().leading_tokens(texts, count)


def test_large_batch_is_encoded_in_chunks(spark):
    rows = [(i, f"{'text ' * (i % 3)}{i}{' Sample' * 500}") for i in range(1500)]
    texts_df = create_summary_frame(
        spark, [*rows, (1500, rows[0][1])], "id bigint, abstract_text string"
    ).coalesce(1)
    encoded_df = encode_padded(
        texts_df, BoundedTokenizer(vocabulary(TOKENS)), 5
    ).select("id", "input_ids")
    expected_tokens = [
        ["[CLS]", *(["text"] * n + ["[UNK]", "Sample", "Sample"])[:3], "[SEP]"]
        for n in range(3)
    ]
    assert sorted_rows(encoded_df) == [
        (i, list(map(TOKENS.index, expected_tokens[i % 3]))) for i in range(1501)
    ]
