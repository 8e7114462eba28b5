"""End-to-end tests that run the CLI commands in the order a user would."""

import csv
import json

import pytest

from tagloom import cli
from tagloom.plans.ingest import StoredCorpus


@pytest.fixture
def run(spark, tmp_path, medium_dir, capsys):
    """Provide a CLI runner that fills in the ``{out}`` and ``{data}`` directory placeholders and returns stdout."""

    def run_command(command: str) -> str:
        cli.main([arg.format(out=tmp_path, data=medium_dir) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_deliveries_are_ingested_merged_and_monitored(spark, tmp_path, run):
    assert "reason" in run(
        "ingest --deliveries {data}/corpus_files.parquet --output {out}"
    )
    run(
        "merge --deliveries {data}/corpus_files.parquet --store {out}/corpus --start-from {data}/articles.parquet"
    )
    assert (
        StoredCorpus(spark, str(tmp_path / "corpus"))
        .rows()
        .select("origin")
        .distinct()
        .count()
        == 2
    )
    assert "n_copies" in run(
        "monitor --what first-copies --watch {data}/articles.parquet --output {out}/copies"
    )
    assert run("superseded --location {out}/corpus") == ""
    with pytest.raises(ValueError, match="needs --model"):
        run(
            "monitor --what predicted-labels --watch {data}/predict_requests.parquet --output {out}/labels"
        )


def test_reports_are_run_by_name(spark, tmp_path, run):
    run("report --name label_distribution --data-dir {data} --output {out}")
    assert spark.read.parquet(str(tmp_path / "label_distribution")).count() == 15
    with pytest.raises(ValueError, match="choose from"):
        run("report --name nothing --data-dir {data}")
