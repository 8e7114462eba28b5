"""Read and write prepared dataset splits as CSV or Parquet, partitioned by ``split_name``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.types import ArrayType

from tagloom.functions.labels import print_label_vector, print_names
from tagloom.runtime import create_summary_frame
from tagloom.sources import files
from tagloom.sources.csv_files import csv_writer, read_parquet_or_csv
from tagloom.sources.tables import SCHEMAS

_ID_COLUMNS = ("example_id", "row_id")


def splits_path(output_folder: str, split_name: str | None = None) -> str:
    """Return the root path used by ``write_splits``, or the partition path for ``split_name`` if given."""
    path = files.join(output_folder, "splits")
    return files.join(path, f"split_name={split_name}") if split_name else path


def write_splits(df: DataFrame, output_folder: str, fmt: str = "csv") -> str:
    """Write all splits in one pass, overwriting existing ones, and return the output path.

    CSV has no array type, so label vectors are serialized like ``[0 1 0]`` and string arrays as list literals.
    """
    if fmt == "csv":
        serializers = {"array<int>": print_label_vector, "array<string>": print_names}
        serialized_cols = {
            name: serializers[dtype](col(name))
            for name, dtype in df.dtypes
            if dtype in serializers
        }
        writer = csv_writer(df.withColumns(serialized_cols))
    elif fmt == "parquet":
        writer = df.write.format(fmt)
    else:
        raise ValueError(f"splits are written as csv or parquet, not {fmt}")
    path = splits_path(output_folder)
    writer.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "split_name"
    ).save(path)
    return path


def read_examples(
    spark: SparkSession,
    path: str,
    split_names: Sequence[str],
    text_col: str = "abstract_text",
    label_col: str | None = "labels",
) -> DataFrame:
    """Read examples as ``example_id``, ``split_name``, ``abstract_text`` and the serialized ``label_vector``.

    If the data has a ``split_name`` column, it is filtered to ``split_names``. Otherwise all rows are
    assigned to the first of ``split_names``. If there is no ID column, IDs are generated in scan order.
    """
    if files.first_data_file(spark, path) is None:
        return create_summary_frame(spark, [], SCHEMAS["split_examples"])
    df = read_parquet_or_csv(spark, path, {"split_name": split_names})
    if "split_name" not in df.columns:
        df = df.withColumn("split_name", lit(split_names[0]))

    id_cols = [col(name).cast("bigint") for name in _ID_COLUMNS if name in df.columns]
    label_vector = col(label_col) if label_col else lit(None).cast("string")
    if label_col and isinstance(df.schema[label_col].dataType, ArrayType):
        label_vector = print_label_vector(label_vector)
    return df.filter(col("split_name").isin(*split_names)).select(
        (id_cols[0] if id_cols else monotonically_increasing_id()).alias("example_id"),
        "split_name",
        col(text_col).alias("abstract_text"),
        label_vector.alias("label_vector"),
    )
