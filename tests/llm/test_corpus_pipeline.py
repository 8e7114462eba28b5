from collections import Counter

import corpus_pipeline
from tagloom.llm import queries
from tagloom.sources import files
from tagloom.sources.tables import get_table_path
from tests.llm.rows import EDGE_CASE_TEXTS, random_text, table


def write_tables(spark, data_dir, documents: list[tuple], labels: list[tuple]) -> str:
    for name, rows in {"documents": documents, "labels": labels}.items():
        table(spark, rows, queries.SCHEMAS[name]).write.parquet(
            get_table_path(data_dir, name)
        )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # "mudhead" is a made-up insult.
    texts = {
        doc_id: random_text(doc_id, 40) + " mudhead" * (doc_id % 4 == 0)
        for doc_id in range(200)
    }
    passage = random_text(500, 60)
    long_text = random_text(501, 20_000)
    texts |= {
        300: long_text,
        301: long_text,
        302: f"{long_text} more",
        303: f"{random_text(502, 300)}\n{passage}",
    }
    texts |= {
        304: f"{passage}\n{random_text(503, 300)}",
        **dict(enumerate(EDGE_CASE_TEXTS, 400)),
    }
    rows = [
        (doc_id, text, None, ("a", "b", None)[doc_id % 3], len(text or ""))
        for doc_id, text in texts.items()
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        [*rows, rows[1]],
        [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id in range(160)],
    )

    docs = queries.read_table(spark, data_dir, "documents")
    results = []
    columns = docs.columns
    for name, stage_fn in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage_fn(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results.append(docs.collect())
    filtered, doc_deduped, passage_deduped = (
        {row.doc_id: row.text for row in result} for result in results[:3]
    )

    assert filtered == {
        doc_id: text for doc_id, text in texts.items() if "mudhead" not in (text or "")
    }
    assert filtered.keys() - doc_deduped.keys() == {301, 302, 401, 402, 403}
    assert passage_deduped == doc_deduped | {304: texts[304].removeprefix(passage)}
    assert all(row.n_chars == len(row.text) for row in results[2] if row.text)
    copy_counts = Counter(row.doc_id for row in results[3])
    assert all(row.text == passage_deduped[row.doc_id] for row in results[3])
    assert max(copy_counts.values()) > 1 and len(copy_counts) < len(passage_deduped)
    assert Counter(row.doc_id for row in results[4]) == copy_counts and all(
        row.round_trip for row in results[4]
    )


def test_pipeline_tokenizes_documents_end_to_end(spark, small_dir):
    rows = corpus_pipeline.run(spark, small_dir).collect()
    assert len(rows) > 100 and all(
        row.round_trip and row.n_tokens == len(row.ids) for row in rows
    )


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0
    )


def test_intermediate_tables_are_deleted_once_consumed(spark, small_dir, monkeypatch):
    input_paths, stored_counts = [], []

    def track_input(spark, docs, sf_dir):
        input_paths.append(docs.inputFiles()[0])
        stored_counts.append(sum(files.exists(spark, path) for path in input_paths[1:]))
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", track_input)] * 4)
    assert (
        corpus_pipeline.run(spark, small_dir).count()
        == queries.read_documents(spark, small_dir).count()
    )
    assert stored_counts == [0, 1, 1, 1]
    assert [files.exists(spark, path) for path in input_paths] == [
        True,
        False,
        False,
        False,
    ]
