"""Helpers for writing job output tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tagloom.sources import files


def write_table(
    frame: DataFrame, output_folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the Parquet table ``name`` inside a job's output folder and return it as stored.

    A rerun replaces that table and leaves everything else in the folder alone.
    """
    path = files.join(output_folder, name)
    frame.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", list(partition_by) or None
    )
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def at_once(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that their small stages can overlap, and return the results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [
            future.result()
            for future in [
                pool.submit(inheritable_thread_target(spark)(step)) for step in steps
            ]
        ]


def write_tables(
    frames: Mapping[str, DataFrame], output_folder: str
) -> dict[str, DataFrame]:
    """Write independent tables concurrently with ``write_table`` and return them by name."""
    writes = [
        partial(write_table, frame, output_folder, name)
        for name, frame in frames.items()
    ]
    return dict(zip(frames, at_once(next(iter(frames.values())).sparkSession, *writes)))
