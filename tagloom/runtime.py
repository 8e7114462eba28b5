"""Spark runtime utilities: session setup, shared scratch space and size-limited collects and broadcasts."""

from __future__ import annotations

import io
import itertools
import math
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from pathlib import Path
from typing import Self, TypeVar
from urllib.parse import unquote

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagloom.sources import files

T = TypeVar("T")

SESSION_DEFAULTS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the call site of every column doubles the time needed to build a query plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Below this range the shuffle overhead outweighs the benefit; above it the shuffle moves too much data.
_REPARTITION_BYTE_RANGE = range(1 << 20, 1 << 30)
_GROUPS_PER_TASK = 16

_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


class TooLargeError(ValueError):
    """Raised when data that must fit in the memory of a single process exceeds its size limit."""


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults. If ``master`` is omitted, it comes from ``spark-submit``."""
    builder = SparkSession.builder.appName("tagloom").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tagloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _create_managed_folder(spark: SparkSession, prefix: str) -> files.ManagedFolder:
    return files.ManagedFolder(
        spark,
        files.join(shared_folder(spark), "tagloom", f"{prefix}-{uuid.uuid4().hex}"),
    )


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Create a new, empty directory on shared storage for persistent output."""
    return _create_managed_folder(spark, prefix).path


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to shared storage so that it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


class Scratch:
    """Intermediate tables on shared storage that survive executor loss and are deleted on context exit."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._folder = _create_managed_folder(spark, prefix)
        self._folder.remove_at_exit()
        self._numbers = itertools.count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the staged tables immediately."""
        self._folder.remove()

    def new_path(self) -> str:
        """Return an unused path in the scratch directory."""
        return files.join(self._folder.path, f"table-{next(self._numbers)}")

    def stage(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame`` as Parquet and clean up its shuffle files."""
        spark, path = frame.sparkSession, self.new_path()
        with session_settings(
            spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
        ):
            frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    def stage_in_turn(self, frames: Iterable[DataFrame]) -> DataFrame:
        """Union one or more DataFrames, staging them sequentially so that only one has shuffle files at a time."""
        return reduce(DataFrame.union, map(self.stage, frames))

    def stage_bucketed(self, frame: DataFrame, key: str, n_buckets: int) -> DataFrame:
        """Stage ``frame`` as one sorted file per bucket of ``key``, so that joins on that key avoid shuffling it."""
        spark = frame.sparkSession
        table_name = f"tagloom_{uuid.uuid4().hex}"
        writer = (
            frame.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
        )
        writer.saveAsTable(table_name, "parquet", path=self.new_path())
        try:
            return spark.table(table_name)
        finally:
            # Bucketing requires a catalog entry. After the drop, the plan retains the bucket spec and the files remain.
            spark.sql(f"DROP TABLE {table_name}")


def stage(frame: DataFrame, prefix: str) -> DataFrame:
    """Stage ``frame`` with ``Scratch.stage``, keeping it until application exit so lazy results can read it."""
    return Scratch(frame.sparkSession, prefix).stage(frame)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def repartition_if_needed(frame: DataFrame, id_col: str) -> DataFrame:
    """Repartition an input with few splits across all cores before expensive per-row processing.

    Inputs that are very small, are large, or already have enough files or row groups are returned unchanged.
    """
    spark = frame.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    paths = [unquote(uri) for uri in frame.inputFiles()]
    should_repartition = (
        2 * len(paths) <= parallelism
        and sum(files.size(spark, path) for path in paths) in _REPARTITION_BYTE_RANGE
        and 2 * sum(files.count_input_splits(spark, path) for path in paths)
        <= parallelism
    )
    return frame.repartition(parallelism, id_col) if should_repartition else frame


def task_count(spark: SparkSession, n_groups: int) -> int:
    """Return the task count for distributing numbered groups of compute-heavy rows with ``repartitionById``.

    Hash partitioning would cause skew with few groups, and adaptive execution would coalesce small partitions.
    """
    return min(
        n_groups,
        max(
            spark.sparkContext.defaultParallelism,
            math.ceil(n_groups / _GROUPS_PER_TASK),
        ),
    )


def broadcast_if_small(frame: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Add a broadcast join hint to a narrow, materialized ``frame`` if it has at most ``max_rows`` rows."""
    return frame.hint("broadcast") if frame.count() <= max_rows else frame


def collect_with_limit(frame: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a dimension table such as a vocabulary, raising ``TooLargeError`` if it exceeds ``max_rows`` rows."""
    table = frame.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise TooLargeError(f"{description} has more than {max_rows:,} rows")
    return table


def create_summary_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small number of summary rows without launching any Spark tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    # If the package is not a directory, it was imported from an archive already distributed by --py-files.
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = files.join(work_folder(spark, "code"), f"tagloom-{uuid.uuid4().hex}.zip")
    files.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(files.qualify_path(spark, path))
    _contexts_with_package.add(sc)


def share(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a tokenizer or model. Size limits are already enforced by their constructors."""
    ship_package(spark)
    return spark.sparkContext.broadcast(value)
