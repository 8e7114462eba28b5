"""File system utilities for any storage that Spark can access. Only a ``ManagedFolder`` is ever deleted."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode

_CHUNK_BYTES = 16 << 20


def join(folder: str, *parts: str) -> str:
    """Append path components to a path or URI."""
    return posixpath.join(str(folder), *parts)


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including the scheme of its file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is ``folder`` or one of its descendants."""

    def to_qualified_prefix(raw_path: str) -> str:
        fs, hadoop_path = _get_fs_and_path(spark, raw_path)
        return f"{fs.makeQualified(hadoop_path).toString()}/"

    return to_qualified_prefix(path).startswith(to_qualified_prefix(folder))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


class ManagedFolder:
    """A folder created and owned by this object. The path must not already exist, so it is safe to delete."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._located = _get_fs_and_path(spark, path)
        if self._system.exists(self._located):
            raise FileExistsError(f"{path} exists already")
        self._system.mkdirs(self._located)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._located, True)
        self._system.cancelDeleteOnExit(self._located)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._system.deleteOnExit(self._located)


def size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size setting from the session config, converted to bytes."""
    return _get_jvm_class(
        spark, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(spark.conf.get(key))


def count_input_splits(spark: SparkSession, path: str) -> int:
    """Return how many tasks can read a file in parallel: the row group count for Parquet, otherwise 1."""
    if not path.endswith(".parquet"):
        return 1
    fs, hadoop_path = _get_fs_and_path(spark, path)
    file = _get_jvm_class(
        spark, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath(hadoop_path, fs.getConf())
    reader = _get_jvm_class(spark, "org.apache.parquet.hadoop.ParquetFileReader").open(
        file
    )
    try:
        return reader.getRowGroups().size()
    finally:
        reader.close()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    # Fetch all paths as one string; a JVM round trip per name would take longer than the listing itself.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = (
        _get_jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(posixpath.basename(path) for path in joined_paths.split("\0") if path)


def first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the URI of the first data file at or under ``path``, or None. Marker and checksum files are skipped."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    for status in fs.listStatus(hadoop_path):
        if not (child := status.getPath()).getName().startswith(("_", ".")):
            if uri := (
                child.toUri().toString()
                if status.isFile()
                else first_data_file(spark, child.toString())
            ):
                return uri
    return None


def input_uris(scan_df: DataFrame) -> DataFrame:
    """Return the URIs of a scan's input files, including empty files, as a DataFrame with one ``value`` column."""
    uris = _get_jvm_class(scan_df.sparkSession, "org.apache.spark.sql.functions").lit(
        scan_df._jdf.inputFiles()
    )
    return scan_df.sparkSession.range(1, numPartitions=1).select(
        explode(Column(uris)).alias("value")
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file, creating parent folders as needed. Fails without overwriting if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        for offset in range(0, len(content), _CHUNK_BYTES):
            stream.write(content[offset : offset + _CHUNK_BYTES])
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read an entire file into memory. Use only for files whose size is known to be bounded."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return b"".join(iter(lambda: stream.readNBytes(_CHUNK_BYTES), b""))
    finally:
        stream.close()


def read_head(spark: SparkSession, path: str, n_bytes: int) -> bytes:
    """Read up to ``n_bytes`` from the start of a file of any size."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(n_bytes))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file as a string."""
    return read_bytes(spark, path).decode()
