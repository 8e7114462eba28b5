"""Parse and validate raw prediction requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tagloom.functions.arrays import with_pushdown_barrier
from tagloom.functions.requests import OK, request_text, text_status


def parse_requests(requests: DataFrame) -> DataFrame:
    """Decode each request body into ``texts`` and add its ``status``. Malformed bodies never fail the job."""
    decoded_df = requests.withColumn(
        "texts", with_pushdown_barrier(request_text("body"))
    )
    return decoded_df.withColumn("status", text_status(col("texts")))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id`` and apply ``parse_requests``."""
    return parse_requests(requests.dropDuplicates(["request_id"]))


def is_accepted() -> Column:
    """Return whether a parsed request has valid text to score."""
    return col("status") == OK
