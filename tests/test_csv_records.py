"""Tests for the CSV parser shared by whole-file and block reads. Edge-case and malformed files are synthetic."""

import csv
import gzip
import io
import random

import pytest

from tagloom.operators.records import clear_raw_record_if_valid, with_fields
from tagloom.plans.ingest import ingest_deliveries, load_corpus
from tagloom.runtime import Scratch, TooLargeError
from tagloom.sources import csv_records
from tagloom.sources.csv_files import read_csv
from tagloom.sources.csv_records import CsvFiles
from tagloom.sources.tables import RECORD_COLUMNS
from tests.awkward import BYTE_ORDER_MARK, make_csv_content
from tests.helpers import (
    assert_same_table,
    read_rows,
    sorted_rows,
    task_totals,
    write_rows,
)


@pytest.fixture
def use_blocks(set_conf):
    """Provide a function that forces files to be read in blocks of a given size, using small Arrow batches by default."""

    def configure_blocks(block_bytes: int, batch_lines: int = 7) -> None:
        set_conf({"spark.sql.files.maxPartitionBytes": str(block_bytes)})
        set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_lines)})

    return configure_blocks


@pytest.mark.parametrize(
    ("block_bytes", "line_end"), [(None, "\n"), (150, "\n"), (400, "\r")]
)
def test_parser_matches_python_csv_on_random_quotes_and_line_endings(
    spark, tmp_path, use_blocks, block_bytes, line_end
):
    rng, expected = random.Random(block_bytes), []
    alphabets = [
        ['"', '""', ",", ',"', "\n", "\r", "\r\n", "é", "a"],
        ['"\n', *["no quotes\n"] * 9],
        ['"', "\n", "b"],
    ]
    for file_index, alphabet in enumerate(alphabets):
        content = (
            f"header{line_end}h" + "".join(rng.choices(alphabet, k=1000))[:1200] + "\n"
        )
        (tmp_path / f"{file_index}.csv").write_text(
            BYTE_ORDER_MARK + content + '"\n', newline=""
        )
        records = list(
            filter(None, csv.reader(io.StringIO(content + '"\n', newline="")))
        )[1:]
        expected += [
            (f"{file_index}.csv", record_no, [field or None for field in fields])
            for record_no, fields in enumerate(records, 1)
        ]
    if block_bytes:
        use_blocks(block_bytes)
    records_df = CsvFiles(spark, str(tmp_path)).records(
        lambda raw_df: clear_raw_record_if_valid(with_fields(raw_df, 1))
    )
    rows = sorted_rows(
        records_df.selectExpr(
            "substring_index(uri, '/', -1)", "record_no", "fields", "reason"
        )
    )
    assert [row[:2] for row in rows] == [row[:2] for row in expected]
    assert all(
        row[:3] == expected_row
        for row, expected_row in zip(rows, expected)
        if row[3] != "ends inside a quote"
    )


@pytest.mark.parametrize("line_end", ["\n", "\r"])
def test_reads_single_file_in_parallel_with_minimal_shuffle(
    spark, tmp_path, use_blocks, line_end
):
    texts = [f'line{line_end}"{index}",{line_end}end' for index in range(5000)]
    texts[2500] = f"no quotes for several blocks{line_end}" * 3000
    quoted = ['"{}"'.format(text.replace('"', '""')) for text in texts]
    (tmp_path / "one.csv").write_text(line_end.join(["text", *quoted]), newline="")
    use_blocks(20_000, batch_lines=10_000)
    with task_totals(spark) as metrics:
        records_df = CsvFiles(spark, str(tmp_path)).records(
            lambda raw_df: raw_df, Scratch(spark, "test")
        )
    assert sorted_rows(records_df.select("record_no", "raw_record")) == list(
        enumerate(quoted, 1)
    )
    assert len(records_df.inputFiles()) >= 10 and metrics["shuffled"] < 40


def test_unclosed_quote_raises_when_record_exceeds_size_limit(
    spark, tmp_path, use_blocks, monkeypatch
):
    (tmp_path / "one.csv").write_text('text\nfine\n"open\n' + "plain\n" * 1000)
    use_blocks(2000, batch_lines=10_000)
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 5000)
    with pytest.raises(TooLargeError, match="record 2 of .*one.csv has 6,006 bytes"):
        read_csv(spark, str(tmp_path))


def test_csv_block_ingestion_matches_table_ingestion(
    spark, awkward_dir, tmp_path, use_blocks
):
    deliveries = [
        {**row, "file_id": 10 + index}
        for index, row in enumerate(read_rows(awkward_dir, "corpus_files"))
    ]
    table_path = write_rows(tmp_path / "table.parquet", "corpus_files", deliveries)
    (tmp_path / "files").mkdir()
    for row in deliveries:
        (tmp_path / "files" / f"{row['file_id']}.csv").write_bytes(
            (row["csv_text"] or "").encode()
        )
    use_blocks(2000)
    block_results = ingest_deliveries(
        spark, str(tmp_path / "files"), str(tmp_path / "a"), first_file_id=10
    )
    for actual, expected in zip(
        block_results, ingest_deliveries(spark, table_path, str(tmp_path / "b"))
    ):
        assert_same_table(actual, expected)


def test_load_and_ingest_return_same_records(spark, tmp_path):
    records = [
        f'a"b,{text}{"," * 18}'
        for text in ('"said" so', '"two\rlines"', 'back\\"slash')
    ]
    (tmp_path / "corpus.csv").write_text(
        make_csv_content([], "\r") + "\r".join(records), newline=""
    )
    loaded_df = load_corpus(spark, str(tmp_path / "corpus.csv"), str(tmp_path / "a"))[
        "articles"
    ]
    ingested_df, _ = ingest_deliveries(
        spark, str(tmp_path / "corpus.csv"), str(tmp_path / "b")
    )
    assert [row[2] for row in sorted_rows(loaded_df)] == [
        "said so",
        "two\rlines",
        'back\\"slash',
    ]
    assert_same_table(
        loaded_df.select(*RECORD_COLUMNS), ingested_df.select(*RECORD_COLUMNS)
    )


def test_reads_gzip_and_plain_files_with_partition_pruning(spark, tmp_path):
    contents = {
        "a/1.csv.gz": gzip.compress(b'id,text\n1,"x\ny"'),
        "b/2.csv": b"id,text\n2,z",
        "c/3.csv": b"id,text\n3",
    }
    for name, content in contents.items():
        (tmp_path / f"part={name}").parent.mkdir()
        (tmp_path / f"part={name}").write_bytes(content)
    assert sorted_rows(read_csv(spark, str(tmp_path), {"part": ["a", "b"]})) == [
        ("1", "x\ny", "a"),
        ("2", "z", "b"),
    ]


def test_splits_block_of_long_records_into_small_chunks(spark, tmp_path):
    records = [f'{index},"{"é" * 1500}\n{"b" * 1000}"' for index in range(3000)]
    (tmp_path / "long.csv").write_text(
        "\n".join(["number,text", *records, ""]), "utf-8"
    )

    def with_origin(raw_df):
        origin_expr = (
            "concat(block, '/', portion)"
            if "portion" in raw_df.columns
            else "'crossing'"
        )
        return raw_df.selectExpr("*", f"{origin_expr} AS origin")

    records_df = CsvFiles(spark, str(tmp_path)).records(with_origin)
    assert sorted_rows(records_df.select("record_no", "raw_record")) == list(
        enumerate(records, 1)
    )
    chunk_sizes = (
        records_df.selectExpr("origin", "octet_length(raw_record) AS size")
        .groupBy("origin")
        .sum("size")
        .collect()
    )
    assert max(size for _, size in chunk_sizes) < 1.1 * (1 << 20)
