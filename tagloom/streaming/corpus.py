"""Incremental corpus deduplication and label counts for rows that may arrive out of order.

Neither job reads the corpus built by earlier micro-batches. Executors run no Python, except to split large CSV files
into records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    explode,
    lit,
    min_by,
    raise_error,
    struct,
    when,
)

from tagloom.operators.dedup import DIGEST_COL, with_digest
from tagloom.operators.deliveries import DELIVERY_ORDER
from tagloom.operators.labels import with_code_sets
from tagloom.runtime import Scratch, cached
from tagloom.sources import files
from tagloom.sources.versions import KeyedTable
from tagloom.streaming.deliveries import read_record_stream
from tagloom.streaming.runner import StreamJob, StreamOptions, is_batch_applied


def track_first_copies(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    options: StreamOptions = StreamOptions(),
) -> StreamJob:
    """Maintain ``first_copies``: for each text, the full row with the lowest ``row_id`` so far, plus ``n_copies``.

    The stream is stateless. Each batch upserts its own deduplicated rows and counts, and the table merges them.
    """
    source = options.open(spark, input_folder, "articles")
    articles = with_digest(source.rows).withColumn("n_copies", lit(1).cast("bigint"))

    def merge_duplicates(columns: Sequence[str]) -> Column:
        return min_by(struct(*columns), "row_id").withField(
            "n_copies", F.sum("n_copies")
        )

    schema = ", ".join(f"{name} {dtype}" for name, dtype in articles.dtypes)
    table = KeyedTable(
        spark,
        files.join(output_folder, "first_copies"),
        schema,
        [DIGEST_COL],
        merge_duplicates,
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(table, batch_id):
            table.upsert(table.combined(batch_df), batch_id=batch_id)

    return source.run(
        articles.writeStream.foreachBatch(apply_batch), output_folder, table.read
    )


def track_label_distribution(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    options: StreamOptions = StreamOptions(),
) -> StreamJob:
    """Maintain ``label_counts``: the number of deduplicated delivery records with and without each code.

    A text's canonical record is its first occurrence in delivery order. Each batch adds the labels of its new canonical
    records and retracts those of the records they replace. Streaming state holds each text's current and initial
    canonical records. Intermediate ones are stored in ``overturned``, which contains only texts whose canonical record
    was replaced by a late-arriving file, and is read only by batches that contain such a file.
    """
    counts_schema = "code string, n_zero bigint, n_one bigint"
    overrides_schema = f"{DIGEST_COL} binary, meshroot string"
    counts_table = KeyedTable(
        spark, files.join(output_folder, "label_counts"), counts_schema, ["code"]
    )
    overrides_table = KeyedTable(
        spark, files.join(output_folder, "overturned"), overrides_schema, [DIGEST_COL]
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(spark, "winners") as scratch:
            # State is committed only when the batch is fully consumed, so stage replayed batches too.
            canonical_df = scratch.stage(batch_df)
            n_late = (
                late_df := canonical_df.filter(col("opening").isNotNull())
            ).count()
            # Update the counts first, because they depend on ``overrides_table`` as it was before this batch.
            if not is_batch_applied(counts_table, batch_id):
                deltas = canonical_df.select("meshroot", lit(1).alias("change"))
                if n_late:
                    superseded = late_df.drop("meshroot").join(
                        overrides_table.read_around(late_df), DIGEST_COL, "left"
                    )
                    deltas = deltas.union(
                        superseded.select(coalesce("meshroot", "opening"), lit(-1))
                    )
                _update_label_counts(counts_table, deltas, batch_id)
            if n_late and not is_batch_applied(overrides_table, batch_id):
                overrides_table.upsert(
                    late_df.select(DIGEST_COL, "meshroot"), batch_id=batch_id
                )

    def select_dedup_columns(records: DataFrame) -> DataFrame:
        return with_digest(records).select(*DELIVERY_ORDER, DIGEST_COL, "meshroot")

    source = read_record_stream(
        spark, input_folder, output_folder, select_dedup_columns, options
    )
    writer = (
        deduplicate_record_stream(source.rows)
        .writeStream.outputMode("update")
        .foreachBatch(apply_batch)
    )
    return source.run(writer, output_folder, counts_table.read)


def deduplicate_record_stream(records: DataFrame) -> DataFrame:
    """Deduplicate a record stream in update mode, emitting the digest and ``meshroot`` of each new canonical record.

    ``opening`` is null for a new text; otherwise it is the canonical label list from the batch where the text first
    appeared. Batches are identified by their start timestamp, which Spark logs and reuses on replay. Partial
    aggregation reduces a hot key to one row per task. A redelivered record does not replace the original.
    """
    # Treat a null label list as empty (both are invalid), which reserves null for "no earlier canonical record".
    derived_columns = {
        "meshroot": coalesce("meshroot", lit("")),
        "arrived_at": current_timestamp(),
    }
    state = (
        records.withColumns(derived_columns)
        .groupBy(DIGEST_COL)
        .agg(
            F.min(struct(*DELIVERY_ORDER, "arrived_at", "meshroot")).alias("winner"),
            F.min(struct("arrived_at", *DELIVERY_ORDER, "meshroot")).alias("opener"),
            F.max("arrived_at").alias("now"),
        )
    )
    initial_labels = (
        when(
            col("now") > current_timestamp(),
            raise_error("the clock was set back past an earlier batch"),
        )
        .when(col("opener.arrived_at") < col("now"), col("opener.meshroot"))
        .alias("opening")
    )
    is_new = (col("winner.arrived_at") == col("now")) | (
        col("now") > current_timestamp()
    )
    return state.filter(is_new).select(DIGEST_COL, "winner.meshroot", initial_labels)


def _update_label_counts(
    counts_table: KeyedTable, deltas: DataFrame, batch_id: int
) -> None:
    with cached(
        with_code_sets(deltas.groupBy("meshroot").agg(F.sum("change").alias("change")))
    ) as net_deltas:
        n_records = counts_table.last_note().get("n_records", 0) + (
            net_deltas.agg(F.sum("change")).first()[0] or 0
        )
        counts = (
            counts_table.read()
            .select("code", "n_one")
            .union(net_deltas.select(explode("codes"), "change"))
        )
        n_one = F.sum("n_one")
        totals = counts.groupBy("code").agg(
            (lit(n_records) - n_one).alias("n_zero"), n_one.alias("n_one")
        )
        counts_table.replace(
            totals.filter(col("n_one") > 0), batch_id=batch_id, n_records=n_records
        )
