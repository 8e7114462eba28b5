import os
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tagloom.llm import queries, word_cache
from tagloom.llm.byte_bpe import TokenizerFile
from tagloom.llm.token_files import (
    StorageLayout,
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.helpers import get_physical_plan, read_rows, sorted_rows
from tests.llm.rows import EDGE_CASE_TEXTS, documents, random_text

FRAGMENTS = [
    *" \n\t\r.,;:!?'sSa1é×÷ \u0085 \x1c日😀",
    "'ll",
    " the",
    "  ",
    "<|endoftext|>",
]


def get_tokenizer_path(name: str = queries.BYTE_BPE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_rows(rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    id_lists = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for _, text in rows
    ]
    return [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(
            rows, accumulate(map(len, id_lists), initial=0), id_lists
        )
    ]


@pytest.mark.parametrize("name", [queries.BYTE_BPE, "word_bpe_49k.json"])
def test_cached_encoding_matches_reference_when_word_cache_overflows(name, monkeypatch):
    monkeypatch.setattr(word_cache, "_SLOT_BITS", 7)
    monkeypatch.setattr(word_cache, "_POOLED_IDS", 400)
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    cached_tokenizer = TokenizerFile(Path(get_tokenizer_path(name)).read_text())

    @settings(max_examples=1000, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
            max_size=5,
        )
    )
    def assert_matches_reference(texts):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert (
            cached_tokenizer.encode(pa.array(texts, pa.string())).to_arrow().to_pylist()
            == expected
        )

    assert_matches_reference()


def test_stored_corpus_matches_reference_tokenizer(spark, medium_dir):
    rows = reference_token_rows(
        sorted(
            (row["doc_id"], row["text"]) for row in read_rows(medium_dir, "documents")
        )
    )
    expected = [
        (*row[:3], zlib.crc32(struct.pack(f"<{row[2]}I", *row[3]))) for row in rows
    ]
    assert sorted_rows(queries.token_file_index(spark, medium_dir)) == expected


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_custom_layout_round_trips_edge_cases_and_supports_selective_reads(
    spark, tmp_path, encoding, stored_as
):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 60_000),
        *(random_text(seed, 100) for seed in range(400)),
    ]
    rows = [(None, "no id"), (-1, "again"), (-1, "again"), *enumerate(texts)]
    layout = StorageLayout(encoding, row_group_bytes=50_000, page_documents=8)
    write_token_files(
        documents(spark, rows),
        str(tmp_path),
        get_tokenizer_path(),
        end_id=0,
        n_shards=2,
        layout=layout,
    )
    stored_df = read_token_files(spark, str(tmp_path))
    expected = reference_token_rows(rows)
    assert sorted_rows(stored_df) == expected
    assert "ids:" not in get_physical_plan(
        stored_df.select("doc_id", "start", "n_tokens")
    )

    for metadata in map(pq.read_metadata, tmp_path.glob("documents/*.parquet")):
        ids_column = metadata.row_group(0).column(4)
        assert metadata.num_row_groups > 1 and stored_as in ids_column.encodings
        assert (
            ids_column.has_offset_index
            and metadata.row_group(0).column(0).has_column_index
        )
    for start, stop in [
        (expected[30][1] + 1, expected[350][1]),
        (0, 1),
        (5, 5),
        (10**9, 10**9 + 5),
    ]:
        overlapping_rows = [
            row for row in expected if max(row[1], start) < min(row[1] + row[2], stop)
        ]
        assert (
            sorted_rows(read_token_range(spark, str(tmp_path), start, stop))
            == overlapping_rows
        )


def test_handles_empty_input(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), get_tokenizer_path())
    assert read_token_files(spark, str(tmp_path)).count() == 0
