import os
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tagloom.llm import queries
from tagloom.llm.piece_lattice import max_plus
from tagloom.llm.piece_model import PieceModel
from tagloom.llm.sentence_pieces import decode, encode
from tests.helpers import evaluate_expression, read_rows, sorted_rows
from tests.llm.rows import EDGE_CASE_TEXTS, documents, random_text

UNIGRAM_SCORES = {
    "▁": -3.1,
    "a": -2.3,
    "b": -2.9,
    "ab": -3.7,
    "ba": -4.3,
    "aab": -4.9,
    "▁a": -4.1,
    "babab": -6.2,
}
USER_PIECES = ["<turn>", "<turn>>", "n><", "▁<sep>", "\n", "\n\n"]
# Includes the private-use characters that the encoder uses as placeholders.
USER_FRAGMENTS = [
    *USER_PIECES,
    "<sep>",
    "<",
    ">",
    "turn",
    " ",
    "a",
    "\U000f0000",
    "\U000f0006",
    "\U000f0106",
]


@pytest.fixture(scope="module")
def content() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL).read_bytes()


@pytest.fixture(scope="module")
def model(content) -> PieceModel:
    return PieceModel(content)


@pytest.fixture(scope="module")
def library(content) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=content)


def make_unigram_model() -> bytes:
    """Build a serialized unigram model with synthetic pieces and no byte fallback."""
    return serialize_pieces(
        [
            ("<unk>", 0.0, 2),
            *((piece, score, 1) for piece, score in UNIGRAM_SCORES.items()),
        ]
    )


def serialize_pieces(pieces: list[tuple[str, float, int]]) -> bytes:
    """Serialize (piece, score, type) tuples as protobuf. Append the result to a model file to extend its vocabulary."""
    messages = (
        b"\x0a%c%b\x15%b\x18%c"
        % (len(piece.encode()), piece.encode(), struct.pack("<f", score), piece_type)
        for piece, score, piece_type in pieces
    )
    return b"".join(b"\x0a%c%b" % (len(message), message) for message in messages)


def test_corpus_token_ids_match_sentencepiece(spark, medium_dir, library):
    ids_by_doc = {
        row["doc_id"]: library.encode(row["text"])
        for row in read_rows(medium_dir, "documents")
    }
    expected = [
        (doc_id, len(ids), True, ids) for doc_id, ids in sorted(ids_by_doc.items())
    ]
    assert sorted_rows(queries.sentence_piece_ids(spark, medium_dir)) == expected


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(" ab=-.e\n▁日") | st.text(), max_size=5))
def test_best_lattice_path_matches_bpe_merges(model, library, texts):
    ids = model.best_ids(
        model.normalize(pa.array([text.encode() for text in texts], pa.binary()))
    )
    assert ids.to_arrow().to_pylist() == [library.encode(text) for text in texts]


@pytest.mark.parametrize("chunk_chars", [1, 7, 64])
def test_token_ids_are_independent_of_chunk_boundaries(
    spark, model, library, chunk_chars
):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        " " * 70 + "x",
        random_text(1, 90),
        random_text(2, 60).replace(" ", ""),
        "=" * 90,
        "a ▁mark",
    ]
    rows = [(None, "no id"), *enumerate(texts), (len(texts) - 1, texts[-1])]
    expected = [
        (doc_id, library.encode(text or ""), "▁" not in (text or ""))
        for doc_id, text in rows
    ]
    assert (
        sorted_rows(
            encode(
                documents(spark, rows), model, giant_bytes=0, chunk_chars=chunk_chars
            )
        )
        == expected
    )


def test_large_documents_round_trip(spark, model, library):
    texts = [random_text(3, 150_000), "ab" * 20_000, "語" * 30_000]
    encoded_df = encode(documents(spark, enumerate(texts)), model)
    actual = sorted_rows(encoded_df.withColumn("text", decode("ids", model)))
    assert actual == [
        (doc_id, library.encode(text), True, text) for doc_id, text in enumerate(texts)
    ]


def test_unigram_path_scores_match_sentencepiece(spark):
    rng = random.Random(0)
    processor = SentencePieceProcessor(model_proto=make_unigram_model())
    texts = [
        "".join(rng.choices("ab x", weights=[9, 9, seed % 3, seed % 2], k=20 * seed))
        for seed in range(12)
    ]
    encoded_df = encode(
        documents(spark, enumerate(texts)),
        PieceModel(make_unigram_model()),
        giant_bytes=50,
        chunk_chars=6,
    )
    for (_, ids, _), expected in zip(
        sorted_rows(encoded_df), processor.encode(texts), strict=True
    ):
        assert processor.decode(ids) == processor.decode(expected)
        assert sum(map(processor.get_score, ids)) == pytest.approx(
            sum(map(processor.get_score, expected))
        )


def test_full_vocabulary_unigram_scores_at_least_as_high_as_sentencepiece(
    spark, small_dir, content
):
    # The appended field overrides the model type, so merge ranks are treated as log-probabilities.
    unigram_proto = content + b"\x12\x02\x18\x01"
    processor = SentencePieceProcessor(model_proto=unigram_proto)
    texts = [row["text"] for row in read_rows(small_dir, "documents")]
    actual = sorted_rows(
        encode(
            documents(spark, enumerate(texts)),
            PieceModel(unigram_proto),
            2000,
            chunk_chars=300,
        )
    )
    for (_, ids, round_trip), expected in zip(
        actual, processor.encode(texts), strict=True
    ):
        assert round_trip and sum(map(processor.get_score, ids)) >= sum(
            map(processor.get_score, expected)
        )


@pytest.mark.parametrize("is_bpe", [True, False])
def test_user_defined_pieces_are_not_split(spark, content, is_bpe):
    # SentencePiece's unigram search may resolve overlapping user-defined pieces differently.
    base_proto, pieces = (
        (content, USER_PIECES)
        if is_bpe
        else (make_unigram_model(), ["<turn>", "▁<sep>"])
    )
    extended_proto = base_proto + serialize_pieces(
        [(piece, 0.0, 4) for piece in pieces]
    )
    rng = random.Random(0)
    model = PieceModel(extended_proto)
    processor = SentencePieceProcessor(model_proto=extended_proto)
    texts = [
        "<sep>",
        *("".join(rng.choices(USER_FRAGMENTS, k=size % 40)) for size in range(200)),
    ]
    encoded_df = encode(
        documents(spark, enumerate(texts)), model, giant_bytes=60, chunk_chars=5
    )
    actual = sorted_rows(
        encoded_df.select("doc_id", "ids", decode("ids", model).alias("text"))
    )
    assert actual == [
        (doc_id, ids, processor.decode(ids) or "")
        for doc_id, ids in enumerate(processor.encode(texts))
    ]


def test_decodes_special_and_invalid_ids(spark, model, library):
    id_lists = [[1, 264, 2], [28705, 0, 264, 200], [35, 264], [229, 153], [], [1]]
    actual = evaluate_expression(
        spark,
        [*id_lists, None, [-1, None, 10**6]],
        "array<int>",
        lambda ids: decode(ids, model),
    )
    assert actual == [
        *(library.decode(ids) or "" for ids in id_lists),
        "",
        library.decode([0, 0, 0]),
    ]


def test_max_plus_product_is_associative():
    a, b, c = (
        np.random.default_rng(size).integers(-9, 0, (size, size + 1))
        for size in (2, 3, 4)
    )
    assert np.array_equal(max_plus(max_plus(a, b), c), max_plus(a, max_plus(b, c)))


def test_handles_empty_input(spark, model):
    assert encode(documents(spark, []), model).count() == 0
