"""Tests for the prepare, profile, ingest and merge jobs, from input paths to output tables."""

import ast
import csv
import os
from collections import defaultdict

import pytest
from pyspark.sql.functions import expr, lit

from tagloom.operators.stratify import train_val_test_shares
from tagloom.plans.ingest import StoredCorpus, ingest_deliveries, load_corpus
from tagloom.plans.prepare import prepare_dataset, read_labels
from tagloom.plans.profile import profile_corpus
from tagloom.queries import corpus, deliveries, labels, splits, texts
from tagloom.sources.csv_files import csv_writer
from tagloom.sources.tables import (
    LEADING_COLUMNS,
    RECORD_COLUMNS,
    read_table,
    get_table_path,
)
from tagloom.sources.versions import iter_committed_versions
from tests.awkward import MALFORMED_LABEL_LISTS, make_csv_content
from tests.helpers import (
    assert_same_table,
    read_rows,
    run_sql,
    sorted_rows,
    mean_split_deviation,
    task_totals,
    write_rows,
)


def read_split_files(output_dir) -> dict[int, dict]:
    rows = []
    for path in output_dir.glob("splits/*/part-*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            rows += [
                row | {"split": path.parent.name.partition("=")[2]}
                for row in csv.DictReader(file)
            ]
    assert len({row["row_id"] for row in rows}) == len(rows)
    return {int(row["row_id"]): row for row in rows}


def test_prepare_dataset_from_csv_matches_python_reference(
    spark, awkward_dir, tmp_path
):
    raw_path = str(tmp_path / "raw")
    csv_writer(read_table(spark, awkward_dir, "articles").repartition(3)).save(raw_path)
    prepare_dataset(spark, raw_path, str(tmp_path), val_share=0.5, tst_share=0.3)
    prepared = prepare_dataset(spark, raw_path, str(tmp_path))

    articles = sorted(
        read_rows(awkward_dir, "articles"), key=lambda row: -row["row_id"]
    )
    deduplicated = {row["abstract_text"] or None: row for row in articles}.values()
    valid_rows = {
        row["row_id"]: row
        for row in deduplicated
        if row["meshroot"] not in MALFORMED_LABEL_LISTS
    }
    names = {
        row_id: ast.literal_eval(row["meshroot"]) for row_id, row in valid_rows.items()
    }
    codes = {
        row_id: {name.rpartition("[")[2][:-1] for name in row_names}
        for row_id, row_names in names.items()
    }
    label_order = sorted(set().union(*codes.values()))
    assert (
        list(prepared.labels)
        == list(read_labels(spark, str(tmp_path / "label_dictionary")))
        == label_order
    )

    written = read_split_files(tmp_path)
    positions = defaultdict(list)
    for row_id, row in written.items():
        bits = [str(int(code in codes[row_id])) for code in label_order]
        leading = [
            "" if valid_rows[row_id][name] is None else str(valid_rows[row_id][name])
            for name in LEADING_COLUMNS
        ]
        assert list(row.items())[:6] == list(zip(LEADING_COLUMNS, leading))
        assert ast.literal_eval(row["meshroot_labels"]) == names[row_id]
        assert (
            list(row.values())[7 : 7 + len(label_order)] == bits
            and row["labels"] == f"[{' '.join(bits)}]"
        )
        positions[row["split"]].append(int(row["position"]))
    assert all(
        sorted(split_positions) == list(range(len(split_positions)))
        for split_positions in positions.values()
    )
    assert (
        mean_split_deviation(
            codes,
            {row_id: row["split"] for row_id, row in written.items()},
            train_val_test_shares(),
        )
        < 1
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).select("row_id")
    assert sorted_rows(quarantine_df) == sorted(
        (row["row_id"],) for row in deduplicated if row["row_id"] not in valid_rows
    )


def test_malformed_records_are_quarantined_verbatim(spark, tmp_path):
    # These records are synthetic and intentionally malformed.
    flags = ",0" * 14
    malformed = {
        f"t,a,,12x,j,[]{flags}": "accession is not of type bigint",
        f"t,b,,1,j,[]{flags}.5": "flag_z is not of type int",
        f't,"c,\nc",,1,j,[]{flags},surplus': "has 21 fields, not 20",
        f"t,d,,1,j,[]{flags},,": "has 22 fields, not 20",
        "t,e,,1,j,[],0": "has 7 fields, not 20",
        f't,f,,1,j,[]{flags[:-1]}"0': "ends inside a quote",
    }
    valid_csv = make_csv_content(
        [
            {"abstract_text": "good", "meshroot": "['x [A]']"},
            {"abstract_text": "other", "meshroot": "?"},
        ]
    )
    (tmp_path / "corpus.csv").write_text(valid_csv + "\n".join(malformed))
    prepare_dataset(spark, str(tmp_path / "corpus.csv"), str(tmp_path))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "row_id", "raw_record", "reason"
    )
    expected = enumerate(
        [(None, "meshroot is not a plain list"), *malformed.items()], 1
    )
    assert sorted_rows(quarantine_df) == [(row_id, *rest) for row_id, rest in expected]
    assert list(read_split_files(tmp_path)) == [0]


def test_null_markers_require_exact_field_match(spark, tmp_path):
    records = [
        {"title": "NA", "accession": "n/a", "journal": "Na"},
        {"title": "NA ", "accession": 3, "journal": " "},
    ]
    (tmp_path / "corpus.csv").write_text(
        make_csv_content(records, quoting=csv.QUOTE_ALL)
    )
    loaded = load_corpus(
        spark, str(tmp_path / "corpus.csv"), str(tmp_path), ["NA", "n/a"]
    )
    assert loaded["articles"].dtypes == [("row_id", "bigint"), *RECORD_COLUMNS.items()]
    articles_df = loaded["articles"].select("row_id", "title", "accession", "journal")
    assert sorted_rows(articles_df) == [(0, None, None, "Na"), (1, "NA ", 3, " ")]
    assert (
        sorted_rows(loaded["marked_records"]) == [(0, 2)]
        and loaded["quarantine"].isEmpty()
    )
    null_counts = dict(
        sorted_rows(loaded["missing_values"].select("column_name", "n_null"))
    )
    assert (null_counts["title"], null_counts["journal"], null_counts["meshroot"]) == (
        1,
        0,
        2,
    )


def test_incremental_directory_merges_match_single_merge(spark, tmp_path):
    contents = {
        "1 a.csv": ["one", "two"],
        "2.csv": [],
        "3.csv": ["three", "one"],
        "4.csv": ["four"],
    }
    for name, abstracts in contents.items():
        for folder in ("all", "early" if name < "3" else "late"):
            (tmp_path / folder).mkdir(exist_ok=True)
            (tmp_path / folder / name).write_text(
                make_csv_content([{"abstract_text": text} for text in abstracts])
                + "bad" * len(abstracts)
            )
    bulk_store, incremental_store = (
        StoredCorpus(spark, str(tmp_path / name)) for name in ("at-once", "in-turn")
    )
    bulk_store.merge(str(tmp_path / "all"))
    for folder in ("early", "late", "early"):
        incremental_store.merge(str(tmp_path / folder))
    expected = [(0, 1, "one"), (0, 2, "two"), (2, 1, "three"), (3, 1, "four")]
    for store in (bulk_store, incremental_store):
        assert (
            sorted_rows(store.rows().select("source_id", "record_no", "abstract_text"))
            == expected
        )
        assert sorted_rows(store.quarantine().select("file_id", "record_no")) == [
            (0, 3),
            (2, 3),
            (3, 2),
        ]


def test_merges_are_compacted_without_rewriting_base_corpus(
    spark, tmp_path, monkeypatch
):
    def compact_then_fail(corpus: StoredCorpus, versions, target) -> None:
        original_compact(corpus, versions, target)
        raise OSError("stopped before the folded version was marked")

    corpus_dir = tmp_path / "corpus"
    landing_dir = tmp_path / "inbox"
    original_compact = StoredCorpus._fold
    store = StoredCorpus(spark, str(corpus_dir), compact_after=2, retained_writes=1)
    store.create(
        spark.read.parquet(
            write_rows(
                tmp_path / "start", "articles", [{"row_id": 7, "abstract_text": "0"}]
            )
        )
    )
    landing_dir.mkdir()
    for day in range(5):
        (landing_dir / f"{day}.csv").write_text(
            make_csv_content([{"abstract_text": text} for text in range(day + 2)])
            + "bad"
        )
        if day == 2:
            with monkeypatch.context() as patch, pytest.raises(
                OSError, match="stopped before"
            ):
                patch.setattr(StoredCorpus, "_fold", compact_then_fail)
                store.merge(str(landing_dir))
            assert store.rows().count() == 3
        store.merge(str(landing_dir))

    merged = sorted_rows(store.rows().select("abstract_text", "source_id", "record_no"))
    assert merged == [("0", 7, 0), *[(str(day + 1), day, day + 2) for day in range(5)]]
    assert sorted_rows(store.quarantine().select("file_id", "record_no")) == [
        (day, day + 3) for day in range(5)
    ]
    assert sorted_rows(store.ledger().select("file_id")) == [(day,) for day in range(5)]
    assert [version.tier for version in iter_committed_versions(spark, corpus_dir)] == [
        0,
        2,
        None,
    ]
    # Versions superseded by compaction have expired; the fourth directory is left over from the failed attempt.
    assert len(list(corpus_dir.iterdir())) == 4


def test_merge_shuffle_scales_with_delivery_size_and_processed_files_are_skipped(
    spark, tmp_path, set_conf
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    null_columns = {
        name: lit(None).cast(dtype) for name, dtype in RECORD_COLUMNS.items()
    }
    store = StoredCorpus(spark, str(tmp_path / "corpus"))
    landing_dir = tmp_path / "inbox"
    store.create(
        spark.range(100_000)
        .toDF("row_id")
        .withColumns(null_columns | {"abstract_text": expr("string(row_id)")})
    )
    landing_dir.mkdir()
    numbers = [*range(99_950, 100_050), *[100_000] * 1000]
    (landing_dir / "a.csv").write_text(
        make_csv_content([{"abstract_text": number} for number in numbers])
    )
    with task_totals(spark) as task_metrics:
        store.merge(str(landing_dir))
    assert 100 <= task_metrics["shuffled"] < 400

    # Change the content but keep the size and mtime, so the ledger sees no change and a re-read would add rows.
    original_stat = (landing_dir / "a.csv").stat()
    (landing_dir / "a.csv").write_text(
        (landing_dir / "a.csv").read_text().replace("1000", "2000")
    )
    os.utime(
        landing_dir / "a.csv", ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns)
    )
    store.merge(str(landing_dir))
    inserted_df = store.rows().filter("origin = 'corpus_files'").select("abstract_text")
    assert sorted_rows(inserted_df) == [
        (str(number),) for number in range(100_000, 100_050)
    ]
    assert sorted_rows(store.ledger().select("n_bytes", "file_id")) == [
        (original_stat.st_size, 0)
    ]


def test_prepare_dataset_validates_arguments_before_reading(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="output folder"):
        prepare_dataset(spark, "no-such-corpus", str(tmp_path / "absent"))
    with pytest.raises(ValueError, match="no room"):
        prepare_dataset(
            spark, "no-such-corpus", str(tmp_path), val_share=0.7, tst_share=0.3
        )


def test_profile_detail_tables_match_reference_sql(spark, awkward_dir, tmp_path):
    paths = get_table_path(awkward_dir, "articles"), get_table_path(
        awkward_dir, "wordpieces"
    )
    profile = profile_corpus(spark, *paths, str(tmp_path))
    assert_same_table(profile.columns, run_sql(corpus.COLUMN_INFO_SQL, awkward_dir))
    assert_same_table(
        profile.label_counts, run_sql(labels.LABEL_DISTRIBUTION_SQL, awkward_dir)
    )
    assert_same_table(
        profile.labelset_frequencies,
        run_sql(labels.LABELSET_FREQUENCIES_SQL, awkward_dir),
    )
    assert_same_table(
        profile.length_histograms, run_sql(texts.LENGTH_HISTOGRAMS_SQL, awkward_dir)
    )


def test_ingest_from_directory_matches_ingest_from_table(spark, awkward_dir, tmp_path):
    file_rows = [
        {**row, "file_id": 100 + index}
        for index, row in enumerate(read_rows(awkward_dir, "corpus_files"))
    ]
    table_path = write_rows(tmp_path / "table.parquet", "corpus_files", file_rows)
    (tmp_path / "files").mkdir()
    for row in file_rows:
        (tmp_path / "files" / f"{row['file_id']}.csv").write_bytes(
            (row["csv_text"] or "").encode()
        )

    records_df, quarantine_df = ingest_deliveries(
        spark, str(tmp_path / "files"), str(tmp_path / "a"), first_file_id=100
    )
    for actual, expected in zip(
        (records_df, quarantine_df),
        ingest_deliveries(spark, table_path, str(tmp_path / "b")),
    ):
        assert_same_table(actual, expected)
    assert records_df.columns == ["file_id", "record_no", *RECORD_COLUMNS]
    reasons = {"ends inside a quote", "has 21 fields, not 20"}
    reasons |= {"accession is not of type bigint", "flag_z is not of type int"}
    assert reasons <= {
        reason for _, _, reason, raw_record in sorted_rows(quarantine_df) if raw_record
    }


def test_incremental_repeated_and_interrupted_merges_match_single_merge(
    spark, awkward_dir, tmp_path
):
    first_batch = [
        row for row in read_rows(awkward_dir, "corpus_files") if row["file_id"] < 12
    ]
    all_files_path = get_table_path(awkward_dir, "corpus_files")
    store = StoredCorpus(spark, str(tmp_path / "corpus"))
    store.create(read_table(spark, awkward_dir, "articles"))
    store.merge(write_rows(tmp_path / "early.parquet", "corpus_files", first_batch))
    snapshot = store.rows().toArrow()

    store.merge(all_files_path)
    (tmp_path / "corpus" / "v000003" / "_COMPLETE").unlink()
    assert_same_table(store.rows(), snapshot)

    store.merge(all_files_path)
    store.merge(all_files_path)
    merged_df = store.rows().select(
        "origin", "source_id", "record_no", "abstract_text", "accession"
    )
    assert_same_table(
        merged_df, run_sql(deliveries.MERGE_CORPUS_FILES_SQL, awkward_dir)
    )
    bad_records_sql = f"SELECT file_id, record_no FROM ({deliveries.CSV_SCAN_SQL}) WHERE status = 'bad'"
    assert_same_table(
        store.quarantine().select("file_id", "record_no"),
        run_sql(bad_records_sql, awkward_dir),
    )
    assert set(RECORD_COLUMNS) < set(store.rows().columns)
    with pytest.raises(FileExistsError):
        store.create(read_table(spark, awkward_dir, "articles"))


def test_select_split_rows_also_writes_unlisted_rows(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(splits, "work_folder", lambda *_: str(tmp_path))
    listed_df = splits.select_split_rows(spark, awkward_dir)
    unlisted_df = spark.read.parquet(str(tmp_path / "examples" / "is_listed=false"))
    assert not listed_df.isEmpty() and not unlisted_df.isEmpty()
    assert_same_table(
        listed_df.union(unlisted_df), read_table(spark, awkward_dir, "split_examples")
    )
