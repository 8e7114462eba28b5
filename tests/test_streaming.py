"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

import json
import os
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, now, pmod, when, xxhash64

from tagloom.operators.dedup import DIGEST_COL
from tagloom.queries import streams
from tagloom.queries.inputs import KEPT_SQL, provided_checkpoint
from tagloom.sources import checkpoints
from tagloom.sources.csv_records import CsvFiles
from tagloom.sources.tables import read_table
from tagloom.sources.versions import KeyedTable
from tagloom.streaming import corpus, metrics, requests
from tagloom.streaming.runner import StreamOptions, deduplicate_by_id
from tests import awkward
from tests.helpers import (
    assert_same_table,
    get_physical_plan,
    read_rows,
    run_sql,
    sorted_rows,
    task_totals,
    write_rows,
)

ONE_FILE_PER_BATCH = {"options": StreamOptions(files_per_batch=1)}


def responses(spark, data_dir, *folders):
    return requests.predict_stream(
        spark, *folders, provided_checkpoint(data_dir), **ONE_FILE_PER_BATCH
    )


def request_status(spark, data_dir, *folders):
    return requests.track_request_status(spark, *folders, **ONE_FILE_PER_BATCH)


def predicted_labels(spark, data_dir, *folders):
    return requests.track_predicted_labels(
        spark, *folders, provided_checkpoint(data_dir), **ONE_FILE_PER_BATCH
    )


def first_copies(spark, data_dir, *folders):
    return corpus.track_first_copies(spark, *folders, **ONE_FILE_PER_BATCH)


def label_distribution(spark, data_dir, *folders):
    return corpus.track_label_distribution(spark, *folders, **ONE_FILE_PER_BATCH)


def macro_metrics(spark, data_dir, *folders):
    return metrics.track_macro_metrics(
        read_table(spark, data_dir, "split_examples"), *folders, **ONE_FILE_PER_BATCH
    )


JOBS = {
    responses: ("predict_requests", streams.PREDICT_STREAM_SQL),
    request_status: ("predict_requests", streams.STREAM_REQUEST_STATUS_SQL),
    predicted_labels: ("predict_requests", streams.STREAM_PREDICTED_LABELS_SQL),
    first_copies: ("articles", streams.STREAM_DEDUP_KEEP_FIRST_SQL),
    label_distribution: ("corpus_files", streams.STREAM_LABEL_DISTRIBUTION_SQL),
    macro_metrics: ("logit_log", streams.STREAM_MACRO_METRICS_SQL),
}


@pytest.mark.parametrize("start", JOBS)
def test_output_is_exactly_once_when_restart_replays_batch(
    spark, awkward_dir, tmp_path, set_conf, start
):
    set_conf({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    table, sql = JOBS[start]
    rows = read_rows(awkward_dir, table)
    random.Random(5).shuffle(rows)
    folders = str(tmp_path / "in"), str(tmp_path / "out")

    for part in (0, 1):
        write_rows(tmp_path / "in" / f"{part}.parquet", table, rows[part::3])
    assert not start(spark, awkward_dir, *folders).result().isEmpty()

    # Simulate a crash after a batch writes its output but before it commits.
    for commit in (tmp_path / "out" / "progress" / "commits").glob("*1*"):
        commit.unlink()
    write_rows(tmp_path / "in" / "2.parquet", table, rows[2::3])
    job = start(spark, awkward_dir, *folders)
    expected = run_sql(sql, awkward_dir)
    assert_same_table(job.result().select(expected.column_names), expected)
    assert [progress.batchId for progress in job.queries[0].recentProgress] == [1, 2]


def test_late_file_retracts_labels_of_superseded_duplicate(
    spark, tmp_path, monkeypatch
):
    folders = str(tmp_path / "in"), str(tmp_path / "out")

    def ingest_file(file_id: int, **labels_by_text: str):
        content = awkward.make_csv_content(
            [
                {"abstract_text": text, "meshroot": cell}
                for text, cell in labels_by_text.items()
            ]
        )
        write_rows(
            tmp_path / "in" / f"{file_id}.parquet",
            "corpus_files",
            [{"file_id": file_id, "csv_text": content}],
        )
        return sorted_rows(corpus.track_label_distribution(spark, *folders).result())

    assert ingest_file(5, one="['x [V]']", two="['x [A]']", three="[]") == [
        ("A", 2, 1),
        ("V", 2, 1),
    ]

    def fail_replace(*args, **kwargs):
        raise OSError("stopped between the state and the counts")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped between"
    ):
        patch.setattr(KeyedTable, "replace", fail_replace)
        ingest_file(3, one="['x [A]']", three="not a list")
    assert ingest_file(4, one="['x [B]']") == [("A", 0, 2)]


def test_counts_stay_correct_per_batch_when_duplicates_are_repeatedly_superseded(
    spark, tmp_path, monkeypatch
):
    folders, rng, records = (
        (str(tmp_path / "in"), str(tmp_path / "out")),
        random.Random(1),
        [],
    )
    codes_by_cell = {"['x [A]']": "A", "['x [B]', 'x [A]']": "AB", "[]": "", None: None}
    published = []
    original_replace = KeyedTable.replace

    def spy_replace(table: KeyedTable, df, **metadata) -> None:
        original_replace(table, df, **metadata)
        published.append(sorted_rows(table.read()))

    def reference_label_counts() -> list[tuple]:
        first_codes_by_text = {
            text: codes_by_cell[cell] for _, text, cell in sorted(records, reverse=True)
        }
        labelled = [
            codes for codes in first_codes_by_text.values() if codes is not None
        ]
        return sorted(
            (code, len(labelled) - n, n)
            for code, n in Counter("".join(labelled)).items()
        )

    monkeypatch.setattr(KeyedTable, "replace", spy_replace)
    (tmp_path / "in").mkdir()
    job = corpus.track_label_distribution(
        spark, *folders, StreamOptions(interval="50 milliseconds")
    )
    expected = []
    try:
        for file_id in (9, 7, 8, 3, 1):
            batch = [
                (f"text {rng.randrange(40)}", rng.choice(list(codes_by_cell)))
                for _ in range(40)
            ]
            records += [
                ((file_id, position), *record) for position, record in enumerate(batch)
            ]
            content = awkward.make_csv_content(
                [{"abstract_text": text, "meshroot": cell} for text, cell in batch]
            )
            staged_path = write_rows(
                tmp_path / str(file_id),
                "corpus_files",
                [{"file_id": file_id, "csv_text": content}],
            )
            (tmp_path / "in" / f"{file_id}.parquet").hardlink_to(staged_path)
            job.queries[0].processAllAvailable()
            expected.append(reference_label_counts())
        plan = job.queries[0]._jsq.explainInternal(False)
    finally:
        job.stop()
    assert published == expected
    assert "StateStoreSave" in plan and not any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow")
    )


def test_label_distribution_raises_on_clock_rollback(spark, tmp_path):
    def ingest_file(name: str) -> list[tuple]:
        (tmp_path / "in" / name).write_text(
            awkward.make_csv_content(
                [{"abstract_text": "same", "meshroot": "['x [A]']"}]
            )
        )
        job = corpus.track_label_distribution(
            spark, str(tmp_path / "in"), str(tmp_path), StreamOptions("csv")
        )
        return sorted_rows(job.result())

    (tmp_path / "in").mkdir()
    assert ingest_file("a.csv") == [("A", 0, 1)]
    # Replay the first batch with a fake batch timestamp far in the future.
    offset_log = tmp_path / "progress" / "offsets" / "0"
    offset_log.write_text(
        offset_log.read_text().replace('"batchTimestampMs":', '"batchTimestampMs":1')
    )
    for stale_file in (
        *tmp_path.glob("progress/commits/*"),
        *tmp_path.glob("progress/offsets/.*.crc"),
    ):
        stale_file.unlink()
    with pytest.raises(Exception, match="the clock was set back"):
        ingest_file("b.csv")


def test_raw_csv_files_are_deduplicated_in_filename_order(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, cell in {"b.csv": "['x [B]']", "a.csv": "['x [A]']"}.items():
        (tmp_path / "in" / name).write_text(
            awkward.make_csv_content(
                [{"abstract_text": "two\nlines", "meshroot": cell}]
            )
        )
    options = StreamOptions("csv", files_per_batch=1)
    job = corpus.track_label_distribution(
        spark, str(tmp_path / "in"), str(tmp_path), options
    )
    assert sorted_rows(job.result()) == [("A", 0, 1)]


def test_multi_block_csv_counts_match_batch_after_restart(
    spark, awkward_dir, tmp_path, set_conf
):
    set_conf({"spark.sql.files.maxPartitionBytes": "300"})
    corpus_files = read_rows(awkward_dir, "corpus_files")
    input_dir = tmp_path / "in box"
    assert max(len(row["csv_text"] or "") for row in corpus_files) > 3 * 300
    input_dir.mkdir()
    for part in (1, 0):
        for row in corpus_files[part::2]:
            (input_dir / f"file {row['file_id']:06}.csv").write_bytes(
                (row["csv_text"] or "").encode()
            )
        # Simulate a crash after the first files' records are emitted downstream, so they are delivered twice.
        for commit in tmp_path.glob("arrivals-progress/commits/*"):
            commit.unlink()
        counts_df = corpus.track_label_distribution(
            spark, str(input_dir), str(tmp_path), StreamOptions("csv")
        ).result()
    assert_same_table(
        counts_df, run_sql(streams.STREAM_LABEL_DISTRIBUTION_SQL, awkward_dir)
    )
    arrivals_df = spark.read.parquet(str(tmp_path / "arrivals"))
    assert (
        "abstract_text" not in arrivals_df.columns
        and arrivals_df.distinct().count() < arrivals_df.count()
    )


def test_upstream_query_failure_propagates_and_stops_job(spark, tmp_path, monkeypatch):
    def fail_read(*args):
        raise OSError("a made-up failure of the storage")

    monkeypatch.setattr(CsvFiles, "records", fail_read)
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        awkward.make_csv_content([{"abstract_text": "one"}])
    )
    options = StreamOptions("csv", interval="50 milliseconds")
    job = corpus.track_label_distribution(
        spark, str(tmp_path / "in"), str(tmp_path), options
    )
    with pytest.raises(Exception, match="made-up failure"):
        job.result()
    assert len(job.queries) == 2 and not any(query.isActive for query in job.queries)


def test_predicted_labels_stream_resumes_with_join_based_scoring(
    spark, awkward_dir, tmp_path, monkeypatch
):
    rows = read_rows(awkward_dir, "predict_requests")
    folders = (str(tmp_path / "in"), str(tmp_path))
    write_rows(tmp_path / "in" / "0.parquet", "predict_requests", rows[::2])
    predicted_labels(spark, awkward_dir, *folders).result()

    monkeypatch.setattr(checkpoints, "MAX_FETCHED_WEIGHTS", 100)
    write_rows(tmp_path / "in" / "1.parquet", "predict_requests", rows)
    counts_df = predicted_labels(spark, awkward_dir, *folders).result()
    assert_same_table(
        counts_df, run_sql(streams.STREAM_PREDICTED_LABELS_SQL, awkward_dir)
    )


def test_late_file_is_read_regardless_of_modification_time(spark, tmp_path):
    for request_id, modified_at in enumerate([1_700_000_000, 1_000_000_000]):
        path = write_rows(
            tmp_path / "in" / f"{request_id}.parquet",
            "predict_requests",
            [{"request_id": request_id}],
        )
        os.utime(path, (modified_at, modified_at))
        source = StreamOptions().open(spark, str(tmp_path / "in"), "predict_requests")
        output_df = source.append(
            source.rows.select("request_id"), str(tmp_path), "passed"
        ).result()
    assert sorted_rows(output_df) == [(0,), (1,)]


def test_null_ids_bypass_deduplication_and_add_no_state(spark, tmp_path):
    ids = [1, None, 2, 1, None, None]
    write_rows(
        tmp_path / "in" / "0.parquet",
        "predict_requests",
        [{"request_id": request_id} for request_id in ids],
    )
    source = StreamOptions().open(spark, str(tmp_path / "in"), "predict_requests")
    job = source.append(
        deduplicate_by_id(source.rows.select("request_id"), "request_id"),
        str(tmp_path),
        "passed",
    )
    assert sorted_rows(job.result()) == [(None,)] * 3 + [(1,), (2,)]
    assert job.queries[0].lastProgress.stateOperators[0].numRowsUpdated == 2


@pytest.mark.parametrize("n_logged", [3, 3000])
def test_bucketed_join_does_not_shuffle_or_broadcast_labels(spark, set_conf, n_logged):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "9",
        }
    )
    columns = (
        "id AS example_id",
        "'' AS abstract_text",
        "string(id % 2) AS label_vector",
    )
    bucketed_labels = metrics.build_bucketed_labels(
        spark.range(50_000).selectExpr(*columns), n_labels=1
    )
    # Skew the join key: a third of the rows have example_id 1, and the rest are spread over the even IDs.
    skewed_key = (
        when(col("id") % 3 == 0, 1)
        .otherwise(2 * pmod(xxhash64("id"), 25_000))
        .alias("example_id")
    )
    log_df = spark.range(n_logged).select(
        skewed_key, lit([1.0]).alias("logits"), now().alias("logged_at")
    )
    log_df = log_df.withColumns(
        {"run_name": lit("run"), "epoch": lit(1), "phase": lit("train")}
    )
    counts_df = metrics.compute_batch_totals(
        log_df, bucketed_labels, n_labels=1
    ).select("n", "tp", "fp", "fn")
    with task_totals(spark) as totals:
        assert counts_df.collect() == [(n_logged, n_logged // 3, n_logged // 3 * 2, 0)]
    assert (
        totals["shuffled"] <= n_logged * 4 // 3 + 12
        and totals["read"] < 50_000 * min(n_logged, 4) / 3.5
    )
    assert "Bucketed: true" in get_physical_plan(
        counts_df
    ) and "Broadcast" not in get_physical_plan(counts_df)
    assert not spark.catalog.listTables(pattern="tagloom*")


@pytest.mark.parametrize(
    "answer", [requests.predict_stream, requests.answer_request_lines]
)
def test_valid_truncated_and_body_only_lines_each_get_one_response_across_restart(
    spark, awkward_dir, tmp_path, answer
):
    # The requests are synthetic, and one is deliberately truncated.
    body_only = '{"texts":"Sample text."}'
    valid = json.dumps({"request_id": 1, "body": body_only, "texts": "Sample text."})
    truncated = '{"request_id": 2, "bo'
    (tmp_path / "in").mkdir()
    for name, lines in {
        "0.json": [valid, truncated, body_only],
        "1.json": [body_only, ""],
    }.items():
        (tmp_path / "in" / name).write_text("\n".join(lines) + "\n")
        for commit in tmp_path.glob("progress/commits/*"):
            commit.unlink()
        folders = str(tmp_path / "in"), str(tmp_path)
        rows = (
            answer(
                spark,
                *folders,
                provided_checkpoint(awkward_dir),
                options=StreamOptions("json"),
            )
            .result()
            .collect()
        )

    raw_texts = [
        row.line if "line" in row else valid if row.request_id == 1 else row.body
        for row in rows
    ]
    expected = [
        (valid, "ok"),
        (truncated, "missing"),
        (body_only, "ok"),
        (body_only, "ok"),
        ("", "missing"),
    ]
    assert sorted(zip(raw_texts, [row.status for row in rows])) == sorted(expected)
    [prediction] = {row.prediction for row in rows if row.status == "ok"}
    assert prediction


def test_corpus_stream_quarantines_invalid_lines(spark, tmp_path):
    # The second and third lines are deliberately invalid.
    lines = [
        '{"row_id": 1, "abstract_text": "a"}',
        '{"row_id": 2, "abs',
        '{"abstract_text": "no id"}',
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "0.json").write_text("\n".join(lines))
    valid_df = corpus.track_first_copies(
        spark, str(tmp_path / "in"), str(tmp_path), StreamOptions("json")
    ).result()
    assert sorted_rows(valid_df.select("row_id", "abstract_text", "n_copies")) == [
        (1, "a", 1)
    ]
    assert [
        line
        for (line,) in sorted_rows(spark.read.parquet(str(tmp_path / "unreadable")))
    ] == sorted(lines[1:])


def test_later_batches_write_full_rows_without_reading_stored_corpus(
    spark, awkward_dir, tmp_path
):
    rows = read_rows(awkward_dir, "articles")
    folders = (str(tmp_path / "in"), str(tmp_path / "out"))
    backups = {}
    for part in range(3):
        write_rows(tmp_path / "in" / f"{part}.parquet", "articles", rows[part::3])
        (job := corpus.track_first_copies(spark, *folders)).queries[
            0
        ].awaitTermination()
        for path in set(tmp_path.glob("out/first_copies/*/*.parquet")) - backups.keys():
            backups[path] = path.read_bytes()
            path.write_bytes(b"made up, so that any read fails")
    for path, content in backups.items():
        path.write_bytes(content)
    assert_same_table(
        job.read().drop(DIGEST_COL, "n_copies"),
        run_sql(f"WITH {KEPT_SQL} FROM kept", awkward_dir),
    )


def test_metrics_stream_does_not_reread_examples_after_start(
    spark, awkward_dir, tmp_path
):
    examples_path = tmp_path / "split_examples.parquet"
    write_rows(
        examples_path, "split_examples", read_rows(awkward_dir, "split_examples")
    )
    (tmp_path / "in").mkdir()
    examples_df = read_table(spark, str(tmp_path), "split_examples")
    folders = str(tmp_path / "in"), str(tmp_path / "out")
    job = metrics.track_macro_metrics(
        examples_df, *folders, options=StreamOptions(interval="100 milliseconds")
    )
    try:
        examples_path.write_bytes(b"made up, so that any read fails")
        for part in range(2):
            rows = read_rows(awkward_dir, "logit_log")[part::2]
            (tmp_path / "in" / f"{part}.parquet").hardlink_to(
                write_rows(tmp_path / str(part), "logit_log", rows)
            )
            job.queries[0].processAllAvailable()
    finally:
        job.stop()
    assert_same_table(
        job.read(), run_sql(streams.STREAM_MACRO_METRICS_SQL, awkward_dir)
    )
