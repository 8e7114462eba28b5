"""Shared test helpers for building small tables, running SQL and comparing results."""

from __future__ import annotations

import datetime
import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagloom.runtime import create_summary_frame
from tagloom.sources.tables import SCHEMAS, get_table_path


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> str:
    """Write rows to Parquet with the schema of a standard table, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        path,
    )
    return str(path)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(get_table_path(data_dir, table_name)).to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if name in sql:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{get_table_path(data_dir, name)}')"
                )
        return pa.table(connection.sql(sql))


def _normalize_value(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime.datetime) else value


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted by the non-float columns so that rounding errors do not affect the order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*[map(_normalize_value, column.to_pylist()) for column in table.columns])
    key_mask = [not pa.types.is_floating(field.type) for field in table.schema]
    return sorted(
        rows,
        key=lambda row: [
            (value is not None, value) for value, is_key in zip(row, key_mask) if is_key
        ],
    )


def _type_name(kind: pa.DataType) -> str:
    if pa.types.is_list(kind):
        return f"list of {_type_name(kind.value_type)}"
    return "timestamp" if pa.types.is_timestamp(kind) else str(kind)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names, actual.column_names
    assert list(map(_type_name, actual.schema.types)) == list(
        map(_type_name, expected.schema.types)
    ), actual.schema
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row!r:.600} != {expected_row!r:.600}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on ``df``, this is the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def task_totals(spark) -> Iterator[Counter]:
    """Yield metrics populated on exit: ``jobs`` run, rows ``read`` from files or caches, and rows ``shuffled``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    totals = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = [
        sc.statusTracker().getJobInfo(job_id)
        for job_id in sc.statusTracker().getJobIdsForGroup(job_group)
    ]
    for stage_id in {job_stage_id for job in jobs for job_stage_id in job.stageIds}:
        # In a long session, Spark quickly evicts skipped stages from the status store.
        with suppress(Py4JJavaError):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            totals.update(
                read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
            )
    totals["jobs"] = len(jobs)


def evaluate_expression(spark, values: Iterable, kind: str, expression) -> list:
    """Apply ``expression`` to each of ``values`` and return the results in input order."""
    df = create_summary_frame(spark, enumerate(values), f"place int, value {kind}")
    return [
        result for _, result in sorted_rows(df.select("place", expression(df["value"])))
    ]


def macro_f1(y_pred: np.ndarray, y_true: np.ndarray) -> float:
    return float(
        np.mean(
            2 * (y_pred * y_true).sum(0) / np.maximum(y_pred.sum(0) + y_true.sum(0), 1)
        )
    )


def macro_roc_auc(logits: np.ndarray, y_true: np.ndarray) -> float:
    """Return the fraction of correctly ranked positive-negative pairs, averaged over labels with both classes."""
    class_scores = [
        (scores[targets == 1], scores[targets == 0])
        for scores, targets in zip(logits.T, y_true.T)
    ]
    return float(
        np.mean(
            [
                (pos[:, None] > neg).mean()
                for pos, neg in class_scores
                if len(pos) and len(neg)
            ]
        )
    )


def mean_split_deviation(
    labels: Mapping[int, Iterable],
    splits: Mapping[int, str],
    ratios: Mapping[str, float],
) -> float:
    """Return the mean absolute difference between actual and target row counts over all (label, split) pairs."""
    assert splits.keys() == labels.keys()
    totals = Counter(label for row_labels in labels.values() for label in row_labels)
    counts = Counter(
        (label, splits[row_id])
        for row_id, row_labels in labels.items()
        for label in row_labels
    )
    deviations = [
        abs(counts[label, split] - ratio * n)
        for label, n in totals.items()
        for split, ratio in ratios.items()
    ]
    return float(np.mean(deviations))
