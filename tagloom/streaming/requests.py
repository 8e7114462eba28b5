"""Streaming scoring and monitoring of prediction requests.

Requests are validated and scored before deduplication to avoid shuffling the texts of accepted requests. The exception
is a model too large to broadcast, which is joined to each batch after deduplication.

Each JSON line is either an envelope with the ``predict_requests`` columns or is treated as the request body itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    floor,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tagloom.functions.requests import EMPTY, MISSING, OK
from tagloom.functions.scores import DEFAULT_THRESHOLD, is_predicted
from tagloom.operators.dedup import DIGEST_COL, with_digest
from tagloom.operators.requests import is_accepted, parse_requests
from tagloom.operators.scoring import (
    predict,
    explode_logits,
    with_predictions,
    with_logits,
)
from tagloom.plans.apply import Scorer
from tagloom.runtime import Scratch, cached
from tagloom.sources import files
from tagloom.sources.checkpoints import ModelLocation
from tagloom.sources.versions import KeyedTable
from tagloom.streaming.runner import (
    StreamJob,
    StreamOptions,
    StreamSource,
    is_batch_applied,
    deduplicate_by_id,
)

_HOUR_SECONDS = 3_600
_DAY_SECONDS = 86_400


def _utc_period_index(period_seconds: int) -> Column:
    """Return the UTC hour or day index of ``sent_at``, independent of the session time zone."""
    return floor(unix_seconds("sent_at") / period_seconds)


def _read_validated_requests(
    spark: SparkSession, input_folder: str, options: StreamOptions
) -> StreamSource:
    if options.input_format != "json":
        return StreamSource(
            options,
            parse_requests(options.open(spark, input_folder, "predict_requests").rows),
        )
    records = options.json_records(spark, input_folder, "predict_requests")
    # Null out the id of a corrupt line so that a retry of the request is not dropped as a duplicate.
    masked_columns = {
        name: when(col("is_readable"), col(name)) for name in ("request_id", "body")
    }
    requests = records.withColumns(masked_columns).withColumn(
        "body", coalesce("body", "line")
    )
    return StreamSource(options, parse_requests(requests))


def _with_joined_logits(
    batch_df: DataFrame, scorer: Scorer, scratch: Scratch
) -> DataFrame:
    """Score each distinct text in a batch once, regardless of how many requests contain it."""
    return scorer.apply(
        with_digest(batch_df, "texts"), DIGEST_COL, "texts", scratch=scratch
    )


def _start_response_stream(
    source: StreamSource,
    columns: Sequence[Column | str],
    output_folder: str,
    model: ModelLocation,
    threshold: float,
    id_col: str | None = None,
) -> StreamJob:
    """Append ``columns`` of the scored requests. A model too large to broadcast is joined to each batch."""
    scorer = Scorer(source.rows.sparkSession, model)

    def deduplicate(df: DataFrame) -> DataFrame:
        return deduplicate_by_id(df, id_col) if id_col else df

    def predict_with_join(batch_df: DataFrame, scratch: Scratch) -> DataFrame:
        scored = _with_joined_logits(batch_df, scorer, scratch)
        return with_predictions(scored, scorer.codes, "texts", threshold).select(
            *columns
        )

    if scorer.model is None:
        return source.append_each_batch(
            deduplicate(source.rows), predict_with_join, output_folder, "responses"
        )
    responses = predict(source.rows, scorer.model, "texts", threshold).select(*columns)
    return source.append(deduplicate(responses), output_folder, "responses")


def answer_request_lines(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    model: ModelLocation,
    threshold: float = DEFAULT_THRESHOLD,
    options: StreamOptions = StreamOptions(),
) -> StreamJob:
    """Write exactly one row to ``responses`` per line of the input text files, such as ``{"texts": "one text"}``.

    Each row has the raw ``line``, its ``status`` and, if the status is ok, a ``prediction``. The stream is stateless.
    """
    source = StreamSource(
        options,
        parse_requests(
            options.lines(spark, input_folder).withColumn("body", col("line"))
        ),
    )
    return _start_response_stream(
        source, ["line", "status", "prediction"], output_folder, model, threshold
    )


def predict_stream(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    model: ModelLocation,
    threshold: float = DEFAULT_THRESHOLD,
    options: StreamOptions = StreamOptions(),
) -> StreamJob:
    """Write exactly one row to ``responses`` per request: its ``status`` and, if the status is ok, a ``prediction``.

    The raw ``body`` is also retained for requests that are rejected or have no ``request_id`` to identify them.
    """
    body = when(~is_accepted() | col("request_id").isNull(), col("body")).alias("body")
    columns = "request_id", "caller", "status", "prediction", body
    source = _read_validated_requests(spark, input_folder, options)
    return _start_response_stream(
        source, columns, output_folder, model, threshold, id_col="request_id"
    )


def track_request_status(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    options: StreamOptions = StreamOptions(),
) -> StreamJob:
    """Maintain ``hourly_status``: counts of accepted, empty and malformed requests per UTC hour (null if unknown)."""
    hour = timestamp_seconds(_utc_period_index(_HOUR_SECONDS) * _HOUR_SECONDS).alias(
        "hour_start"
    )
    source = _read_validated_requests(spark, input_folder, options)
    counts = (
        deduplicate_by_id(
            source.rows.select("request_id", hour, "status"), "request_id"
        )
        .groupBy("hour_start")
        .agg(
            *[
                count_if(col("status") == status).alias(f"n_{status}")
                for status in (OK, EMPTY, MISSING)
            ]
        )
    )
    schema = "hour_start timestamp, n_ok bigint, n_empty bigint, n_missing bigint"
    table = KeyedTable(
        spark, files.join(output_folder, "hourly_status"), schema, ["hour_start"]
    )
    return source.keep_current(counts, table, output_folder)


def track_predicted_labels(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    model: ModelLocation,
    threshold: float = DEFAULT_THRESHOLD,
    options: StreamOptions = StreamOptions(),
) -> StreamJob:
    """Maintain ``daily_labels``: the fraction of accepted requests predicted to have each code, per UTC day.

    Streaming state is used only for deduplication, and each batch's counts are added to the totals exactly once. The
    model can be any size, and the job can be restarted with a different model, which then scores subsequent requests.
    """
    scorer = Scorer(spark, model)
    key_cols = ["sent_day", "code"]
    n_requests = F.sum("n_requests").alias("n_requests")
    n_predicted = F.sum("n_predicted").alias("n_predicted")
    merge_expr = struct(
        *key_cols, n_requests, n_predicted, (n_predicted / n_requests).alias("share")
    )
    schema = "sent_day date, code string, n_requests bigint, n_predicted bigint, share double"
    table = KeyedTable(
        spark,
        files.join(output_folder, "daily_labels"),
        schema,
        key_cols,
        lambda _: merge_expr,
    )
    count_columns = {
        "n_requests": lit(1),
        "n_predicted": is_predicted(col("logit"), threshold).cast("int"),
    }

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), Scratch(spark, "daily-labels") as scratch:
            # Deduplication state is committed only when the batch is fully consumed, so run count() on replays too.
            if batch_df.count() and not is_batch_applied(table, batch_id):
                scored = (
                    batch_df
                    if scorer.model
                    else _with_joined_logits(batch_df, scorer, scratch)
                )
                predictions = explode_logits(
                    scored, ["sent_day"], scorer.codes
                ).withColumns(count_columns)
                table.upsert(table.combined(predictions), batch_id=batch_id)

    source = _read_validated_requests(spark, input_folder, options)
    sent_day = date_from_unix_date(_utc_period_index(_DAY_SECONDS).cast("int")).alias(
        "sent_day"
    )
    accepted = source.rows.filter(is_accepted()).select("request_id", sent_day, "texts")
    if scorer.model:
        accepted = with_logits(accepted, scorer.model, "texts").drop("texts")
    writer = deduplicate_by_id(accepted, "request_id").writeStream.foreachBatch(
        apply_batch
    )
    return source.run(writer, output_folder, table.read)
