"""Queries on the delivered CSV files: ingestion, schema inference and merging into the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tagloom.operators.deliveries import DELIVERY_ORDER, infer_column_types
from tagloom.plans.ingest import StoredCorpus, ingest_deliveries
from tagloom.queries.inputs import read_repartitioned
from tagloom.runtime import work_folder
from tagloom.sources.tables import RECORD_COLUMNS, read_table, get_table_path

_OPENED_SQL = '"((?:[^"]|"")*)'
_FIELD_SQL = r'(?:"(?:[^"]|"")*"?)?[^,\r\n]*'

RECORDS_SQL = rf"""
lines AS (
    SELECT file_id, unnest(found) AS line, (generate_subscripts(found, 1) - 1)::INT AS record_no
    FROM (SELECT file_id,
                 [one FOR one IN regexp_extract_all(regexp_replace(csv_text, '^\x{{FEFF}}', ''),
                                                    '{_FIELD_SQL}(?:,{_FIELD_SQL})*') IF one <> ''] AS found
          FROM corpus_files)),
cut AS (
    SELECT file_id, record_no, regexp_extract_all(',' || line, ',({_FIELD_SQL})', 1) AS raw,
           len(raw) = 20 AND NOT regexp_full_match(raw[-1], '{_OPENED_SQL}') AS has_shape,
           [nullif(replace(regexp_extract(one, '^{_OPENED_SQL}', 1), '""', '"')
                   || regexp_replace(one, '^{_OPENED_SQL}"?', ''), '') FOR one IN raw] AS fields
    FROM lines WHERE record_no > 0),
ok_records AS (
    SELECT file_id, record_no, fields[1] AS title, fields[2] AS abstract_text,
           try_cast(fields[4] AS BIGINT) AS accession, fields[6] AS meshroot, try_cast(fields[20] AS INT) AS flag_z
    FROM cut
    WHERE has_shape AND (fields[4] IS NULL OR regexp_full_match(fields[4], '[+-]?[0-9]+') AND accession IS NOT NULL)
      AND list_bool_and([one IS NULL OR regexp_full_match(one, '[+-]?[0-9]+') AND try_cast(one AS INT) IS NOT NULL
                         FOR one IN fields[7:]]))"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the deliveries and return each record as ``ok`` (with its main fields) or ``bad`` (quarantined)."""
    records, quarantine = ingest_deliveries(
        spark, get_table_path(data_dir, "corpus_files"), work_folder(spark, "ingest")
    )
    output_cols = "title", "abstract_text", "accession", "meshroot", "flag_z"
    valid_records = records.select(
        *DELIVERY_ORDER, lit("ok").alias("status"), *output_cols
    )
    return valid_records.unionByName(
        quarantine.select(*DELIVERY_ORDER, lit("bad").alias("status")),
        allowMissingColumns=True,
    )


CSV_SCAN_SQL = f"""
WITH {RECORDS_SQL}
SELECT file_id, record_no, coalesce(status, 'bad') AS status, title, abstract_text, accession, meshroot, flag_z
FROM cut LEFT JOIN (SELECT *, 'ok' AS status FROM ok_records) USING (file_id, record_no)"""


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each CSV column to detect schema mismatches."""
    return infer_column_types(read_repartitioned(spark, data_dir, "corpus_files"))


CSV_COLUMN_TYPES_SQL = rf"""
WITH {RECORDS_SQL},
counts AS (
    SELECT position::INT AS position, column_name, count(value) AS n_values,
           count(*) FILTER (regexp_full_match(value, '[+-]?[0-9]{{1,18}}')) AS n_integers,
           count(*) FILTER (regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS n_numbers
    FROM (SELECT unnest(range(20)) AS position, unnest({list(RECORD_COLUMNS)}) AS column_name)
    LEFT JOIN (SELECT unnest(range(20)) AS position, unnest(fields) AS value FROM cut WHERE has_shape) USING (position)
    GROUP BY ALL)
SELECT position, column_name,
       CASE n_values WHEN 0 THEN 'string' WHEN n_integers THEN 'bigint' WHEN n_numbers THEN 'double' ELSE 'string' END
           AS inferred_type,
       n_values, n_integers, n_numbers
FROM counts"""


def merge_corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated articles, merge in the deliveries and return the resulting corpus."""
    corpus = StoredCorpus(spark, work_folder(spark, "corpus"))
    corpus.create(read_table(spark, data_dir, "articles"))
    corpus.merge(get_table_path(data_dir, "corpus_files"))
    return corpus.rows().select(
        "origin", "source_id", "record_no", "abstract_text", "accession"
    )


MERGE_CORPUS_FILES_SQL = f"""
WITH {RECORDS_SQL}
SELECT * FROM (
    SELECT 'articles' AS origin, row_id AS source_id, 0 AS record_no,
           nullif(abstract_text, '') AS abstract_text, accession
    FROM articles
    UNION ALL
    SELECT 'corpus_files', file_id, record_no, abstract_text, accession FROM ok_records)
QUALIFY row_number() OVER (PARTITION BY abstract_text ORDER BY origin, source_id, record_no) = 1"""
