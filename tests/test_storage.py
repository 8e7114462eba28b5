"""Tests for CSV I/O, versioned storage and checkpoints. Edge-case texts and partial writes are synthetic."""

import csv
import random
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest

from tagloom.queries.inputs import provided_checkpoint
from tagloom.runtime import (
    Scratch,
    TooLargeError,
    collect_with_limit,
    create_summary_frame,
    work_folder,
)
from tagloom.sources import csv_files, files
from tagloom.sources.checkpoints import Epoch, load_model, save_model
from tagloom.sources.splits import read_examples, splits_path, write_splits
from tagloom.sources.versions import (
    KeyedTable,
    VersionWriter,
    iter_committed_versions,
    get_latest_version,
    new_version,
    list_superseded_folders,
)
from tests import awkward
from tests.helpers import sorted_rows

EXAMPLE_SCHEMA = (
    "example_id bigint, split_name string, abstract_text string, labels array<int>"
)


def read_articles(spark, path: str):
    return csv_files.read_corpus(spark, path, Scratch(spark, "test")).articles()


@pytest.mark.parametrize(
    "line_ends", [["\n"], ["\r\n"], ["\n", "\r\n", "\r\n\r\n\n"]], ids=repr
)
def test_read_csv_strips_carriage_returns_only_from_line_endings(
    spark, tmp_path, line_ends
):
    rng = random.Random(8)
    texts = [
        "\r",
        "ends\r",
        "ends\r\n",
        "plain",
        None,
        'quote"',
        " ",
        *(awkward.text(rng) for _ in range(30_000)),
    ]
    with (tmp_path / "texts.csv").open("w", newline="", encoding="utf-8") as file:
        for row in [("row_id", "abstract_text"), *enumerate(texts)]:
            csv.writer(file, lineterminator=rng.choice(line_ends)).writerow(row)
    df = csv_files.read_csv(spark, str(tmp_path / "texts.csv")).selectExpr(
        "int(row_id)", "abstract_text"
    )
    assert sorted_rows(df) == list(enumerate(texts))


def test_read_csv_raises_on_malformed_record(spark, tmp_path):
    (tmp_path / "texts.csv").write_text("row_id,abstract_text\n1,one,two\n")
    with pytest.raises(Exception, match="has 3 fields, not 2: 1,one,two"):
        csv_files.read_csv(spark, str(tmp_path)).count()


def test_exported_text_round_trips_through_spark_and_python_csv_readers(
    spark, tmp_path
):
    rng = random.Random(4)
    texts = dict(enumerate(awkward.text(rng) for _ in range(3000)))
    write_splits(
        create_summary_frame(
            spark,
            [(n, "val", text, [0, 1]) for n, text in texts.items()],
            EXAMPLE_SCHEMA,
        ),
        tmp_path,
    )

    loaded_df = read_examples(spark, splits_path(tmp_path, "val"), ["val"])
    assert sorted_rows(loaded_df) == [
        (n, "val", text, "[0 1]") for n, text in texts.items()
    ]
    python_csv_texts = {}
    for path in tmp_path.rglob("part-*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            python_csv_texts |= {
                int(row["example_id"]): row["abstract_text"]
                for row in csv.DictReader(file)
            }
    assert python_csv_texts == texts


def test_write_splits_overwrites_all_splits_and_preserves_other_files(
    spark, tmp_path, set_conf
):
    set_conf({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    (tmp_path / "notes.txt").write_text("keep me")
    for row in [(1, "train", "old", [0]), (2, "val", "new", [1])]:
        path = write_splits(
            create_summary_frame(spark, [row], EXAMPLE_SCHEMA), tmp_path
        )
    assert sorted_rows(read_examples(spark, path, ["train", "val"])) == [
        (2, "val", "new", "[1]")
    ]
    assert (tmp_path / "notes.txt").exists()


def test_generated_row_ids_follow_file_order_regardless_of_partitioning(
    spark, tmp_path, set_conf
):
    folder = tmp_path / "raw files"
    folder.mkdir()
    bulk_texts = [f"text {n}" for n in range(300)]
    contents = {
        "a 1": (["first\r\nline"], "\r\n"),
        "b": (bulk_texts, "\n"),
        "c": (["NA"], "\r\n"),
    }
    for name, (texts, line_end) in contents.items():
        content = (
            awkward.make_csv_content(
                [{"abstract_text": text, "flag_z": 1} for text in texts], line_end
            )
            + line_end
        )
        (folder / f"{name}.csv").write_text(
            content.replace("abstract_text", "Abstract"), newline=""
        )
    rows = sorted_rows(
        read_articles(spark, str(folder)).select("row_id", "abstract_text", "flag_z")
    )
    assert [row[1:] for row in rows] == [
        (text, 1) for texts, _ in contents.values() for text in texts
    ]

    set_conf({"spark.sql.files.minPartitionNum": "1"})
    assert (
        sorted_rows(
            read_articles(spark, str(folder)).select(
                "row_id", "abstract_text", "flag_z"
            )
        )
        == rows
    )


@pytest.mark.parametrize(("block_bytes", "least"), [(700, 30), (9000, 3)])
def test_reading_csv_in_blocks_preserves_records(
    spark, tmp_path, set_conf, block_bytes, least
):
    rng = random.Random(6)
    records = [awkward.record(rng, awkward.text(rng)) for _ in range(150)]
    records[40]["abstract_text"] = 'one record,"x",\n' * 200 + "without quotes\n" * 200
    records[100:100] = [{"abstract_text": f"plain {n}"} for n in range(100)]
    (tmp_path / "a.csv").write_text(
        awkward.BYTE_ORDER_MARK + awkward.make_csv_content(records[:70], "\r\n"),
        newline="",
    )
    (tmp_path / "b.csv").write_text(
        awkward.make_csv_content(records[70:])[:-1], newline=""
    )

    set_conf({"spark.sql.files.maxPartitionBytes": str(block_bytes)})
    articles_df = read_articles(spark, str(tmp_path))
    assert len(articles_df.inputFiles()) >= least
    rows = sorted_rows(articles_df.select("row_id", "abstract_text", "flag_z"))
    assert rows == [
        (n, record["abstract_text"], record.get("flag_z"))
        for n, record in enumerate(records)
    ]


def test_read_corpus_accepts_integers_with_decimal_point(spark, tmp_path):
    (tmp_path / "corpus.csv").write_text(
        awkward.make_csv_content(
            [{"accession": value} for value in (7, -70.0, 7.5, "x", None)]
        )
    )
    articles_df = read_articles(spark, str(tmp_path / "corpus.csv"))
    assert sorted_rows(articles_df.select("row_id", "accession")) == [
        (0, 7),
        (1, -70),
        (4, None),
    ]


def test_read_corpus_rejects_schema_mismatch(spark, tmp_path):
    (tmp_path / "corpus.csv").write_text("title,abstract_text\na,b\n")
    with pytest.raises(ValueError, match="columns"):
        read_articles(spark, str(tmp_path / "corpus.csv"))


def test_failed_write_is_not_committed(spark, tmp_path):
    with new_version(spark, tmp_path, name="good"):
        pass
    with pytest.raises(KeyboardInterrupt), new_version(
        spark, tmp_path, name="stopped"
    ) as version:
        spark.range(1).write.parquet(version.path)
        raise KeyboardInterrupt
    assert get_latest_version(spark, tmp_path).note == {"name": "good"}
    with new_version(spark, tmp_path, name="next") as version:
        assert version.number == 3


def test_upserts_and_compaction_keep_latest_row_per_key(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key int, value string", ["key"], compact_after=3
    )
    expected = {}
    for step, keys in enumerate([(1, 2), (2, 3), (), (1,), (4, 2)]):
        assert dict(sorted_rows(table.read())) == expected
        changes = {key: None if step == 3 else f"step {step}" for key in keys}
        table.upsert(
            create_summary_frame(spark, changes.items(), table.schema), step=step
        )
        expected |= changes
    assert dict(sorted_rows(table.read())) == expected and table.last_note() == {
        "step": 4
    }
    assert not any("v000001" in path for path in table.read().inputFiles())


def test_compaction_is_size_tiered(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key int", ["key"], compact_after=2)
    for key in range(8):
        table.upsert(create_summary_frame(spark, [(key,)], table.schema))
    row_counts = [
        spark.read.parquet(version.path).count()
        for version in iter_committed_versions(spark, tmp_path)
    ]
    assert row_counts == [1, 1, 2, 4] and sorted_rows(table.read()) == [
        (key,) for key in range(8)
    ]


def test_compacted_versions_expire_unless_within_retention_or_from_another_run(
    spark, tmp_path
):
    def open_table() -> KeyedTable:
        return KeyedTable(
            spark, str(tmp_path), "key int", ["key"], compact_after=2, retained_writes=3
        )

    open_table().upsert(create_summary_frame(spark, [(0,)], "key int"))
    writer, snapshots = open_table(), []
    for key in range(1, 6):
        writer.upsert(create_summary_frame(spark, [(key,)], "key int"))
        snapshots.append(open_table().read())
    assert [sorted_rows(df) for df in snapshots[-2:]] == [
        [(key,) for key in range(n)] for n in (5, 6)
    ]
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        snapshots[0].collect()
    assert (
        list_superseded_folders(spark, tmp_path)[0] == str(tmp_path / "v000001")
        and not (tmp_path / "v000002").exists()
    )


def test_folder_count_stays_bounded_over_many_upserts(spark, tmp_path, monkeypatch):
    # Only version management is under test, so no rows are read or written.
    monkeypatch.setattr(KeyedTable, "_rows_of", lambda *_: Mock())
    table = KeyedTable(
        spark, str(tmp_path), "key int", ["key"], compact_after=3, retained_writes=4
    )
    folder_counts = []
    for step in range(60):
        table.upsert(Mock(), step=step)
        folder_counts.append(len(list(tmp_path.iterdir())))
    assert max(folder_counts) <= 20 and table.last_note() == {"step": 59}


def test_version_writer_bounds_folder_count_without_losing_writes(
    spark, tmp_path, monkeypatch
):
    def merge_write_counts(versions, target) -> None:
        target.note["n_writes"] = sum(version.note["n_writes"] for version in versions)

    # Hadoop spawns a process for every local file it creates, so bypass it for these small files.
    monkeypatch.setattr(
        files, "write_bytes", lambda _, path, content: Path(path).write_bytes(content)
    )
    monkeypatch.setattr(files, "read_bytes", lambda _, path: Path(path).read_bytes())
    monkeypatch.setattr(files, "exists", lambda _, path: Path(path).exists())
    writer = VersionWriter(spark, str(tmp_path), compact_after=16, retained_writes=10)
    folder_counts = []
    for _ in range(1000):
        writer.compact(merge_write_counts)
        with writer.write({"n_writes": 1}):
            folder_counts.append(len(list(tmp_path.iterdir())))
    assert (
        max(folder_counts) <= 64
        and sum(
            version.note["n_writes"]
            for version in iter_committed_versions(spark, tmp_path)
        )
        == 1000
    )


def test_list_folder_handles_special_characters(spark, tmp_path):
    assert (
        files.list_folder(spark, tmp_path)
        == files.list_folder(spark, tmp_path / "absent")
        == []
    )
    names = sorted(["a, b", "[c]", "100%25", "é😀", "two\nlines"])
    for name in names:
        (tmp_path / name).mkdir()
    assert files.list_folder(spark, tmp_path) == names


def test_model_round_trips_through_save_and_load(spark, awkward_dir, tmp_path):
    model = load_model(spark, provided_checkpoint(awkward_dir))
    for saved in (model.with_head(["A"]), model):
        save_model(spark, saved, str(tmp_path))
    assert list_superseded_folders(spark, tmp_path) == [str(tmp_path / "v000001")]
    loaded = load_model(spark, str(tmp_path))
    assert (type(loaded), loaded.codes, loaded.max_length) == (
        type(model),
        model.codes,
        model.max_length,
    )
    assert (
        loaded.tokenizer.vocabulary.to_pylist()
        == model.tokenizer.vocabulary.to_pylist()
    )
    np.testing.assert_array_equal(loaded.weights, model.weights, strict=True)


def test_load_model_raises_on_missing_checkpoint(spark, awkward_dir, tmp_path):
    for location in (
        str(tmp_path),
        Epoch(str(tmp_path), 1),
        provided_checkpoint(awkward_dir, 9),
    ):
        with pytest.raises(FileNotFoundError):
            load_model(spark, location)


def test_collect_with_limit_raises_instead_of_truncating(spark):
    assert collect_with_limit(spark.range(3), 3, "ids").num_rows == 3
    with pytest.raises(TooLargeError):
        collect_with_limit(spark.range(4), 3, "ids")


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    folder = work_folder(spark, "test")
    assert folder.startswith(
        spark.conf.get("spark.checkpoint.dir", "")
    ) and folder != work_folder(spark, "test")


def test_scratch_space_deletes_staged_tables_on_error(spark):
    with pytest.raises(KeyboardInterrupt), Scratch(spark, "test") as scratch:
        staged_path = scratch.stage(spark.range(3)).inputFiles()[0]
        assert files.exists(spark, staged_path)
        raise KeyboardInterrupt
    assert not files.exists(spark, staged_path)
