"""Tests that each query with reference SQL returns the same result as that SQL in DuckDB."""

import inspect

import pytest

from tagloom.queries import corpus, deliveries, labels, scoring, splits, streams, texts
from tagloom.queries.catalog import all_queries
from tests.helpers import assert_same_table, get_physical_plan, run_sql

QUERIES_WITH_SQL = [
    pytest.param(query, sql, id=name)
    for name, query in all_queries().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
]


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
@pytest.mark.parametrize(("query", "sql"), QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, tables, query, sql):
    data_dir = request.getfixturevalue(tables)
    result_df = query(spark, data_dir)
    assert_same_table(result_df, run_sql(sql, data_dir))
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (corpus.describe_numeric, corpus.DESCRIBE_NUMERIC_SQL),
        (corpus.duplicate_groups, corpus.DUPLICATE_GROUPS_SQL),
        (corpus.head_rows, corpus.HEAD_ROWS_SQL),
        (corpus.profile_corpus, corpus.PROFILE_CORPUS_SQL),
        (deliveries.csv_column_types, deliveries.CSV_COLUMN_TYPES_SQL),
        (labels.stale_indicator_audit, labels.STALE_INDICATOR_AUDIT_SQL),
        (scoring.publish_best_checkpoint, scoring.PUBLISH_BEST_CHECKPOINT_SQL),
        (splits.split_sink, splits.SPLIT_SINK_SQL),
        (streams.stream_macro_metrics, streams.STREAM_MACRO_METRICS_SQL),
        (texts.recommend_max_length, texts.RECOMMEND_MAX_LENGTH_SQL),
        (texts.token_length_percentiles, texts.TOKEN_LENGTH_PERCENTILES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql_on_empty_input(spark, empty_dir, query, sql):
    assert_same_table(query(spark, empty_dir), run_sql(sql, empty_dir))
