"""Save and load model checkpoints.

A checkpoint is a version (see ``versions``) with two Parquet tables, ``vocabulary`` and
``parameters``, plus metadata holding the code order and settings. Each save adds a new version, so a
location remains loadable during a write. A training run has one checkpoint location per epoch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    lit,
    map_from_arrays,
    posexplode,
    rtrim,
    size,
    split,
)

from tagloom.functions.labels import SUBJECT_CODES, code_array
from tagloom.functions.scores import is_finite_vector
from tagloom.models.base import MAX_PARAMETERS, TrainableModel, check_model_size
from tagloom.models.dense import EMBEDDING_WIDTH, DenseHead
from tagloom.models.encoder import N_HEADS, TOKEN_VECTORS, EncoderModel
from tagloom.models.linear import TfidfModel, TokenSumModel
from tagloom.models.ragged import matrix_from_arrow, matrix_to_arrow
from tagloom.models.tokenizers import (
    DEFAULT_MAX_LENGTH,
    MAX_VOCABULARY_SIZE,
    TermTokenizer,
    Tokenizer,
    WordPieceTokenizer,
)
from tagloom.runtime import TooLargeError, collect_with_limit, create_summary_frame
from tagloom.sources import files
from tagloom.sources.tables import SCHEMAS
from tagloom.sources.versions import (
    FULL_SNAPSHOT_METADATA,
    Version,
    get_latest_version,
    new_version,
)

_MODELS = {model.kind: model for model in (TokenSumModel, TfidfModel, EncoderModel)}
_WEIGHT_TABLE = "weight_table"
_TOKENIZERS = {
    tokenizer.scheme: tokenizer for tokenizer in (WordPieceTokenizer, TermTokenizer)
}

# Each collected weight takes 20 bytes, so this limit corresponds to 160 MiB.
MAX_FETCHED_WEIGHTS = 1 << 23
_MAX_EPOCHS = 100_000


@dataclass(frozen=True)
class WeightTable:
    """Externally trained linear models: a sparse table of ``epoch``, ``code``, ``token_id`` and ``weight``."""

    weights_path: str
    vocabulary_path: str
    codes: Sequence[str] = SUBJECT_CODES
    max_length: int = DEFAULT_MAX_LENGTH

    def read(self, spark: SparkSession, epoch: int | None = None) -> DataFrame:
        """Read the weights for the model's codes, optionally filtered to one epoch."""
        weights_df = spark.read.schema(SCHEMAS["checkpoint_weights"]).parquet(
            self.weights_path
        )
        weights_df = weights_df.filter(col("code").isin(list(self.codes)))
        return weights_df if epoch is None else weights_df.filter(col("epoch") == epoch)

    def epochs(self, spark: SparkSession) -> list[int]:
        """Return the epochs that have weights, in ascending order."""
        table = collect_with_limit(
            self.read(spark).select("epoch").distinct(),
            _MAX_EPOCHS,
            "the list of epochs",
        )
        return sorted(table["epoch"].to_pylist())


@dataclass(frozen=True)
class Epoch:
    """Reference to one checkpoint of a training run. ``run`` is a save folder or a weight table."""

    run: str | WeightTable
    number: int


@dataclass(frozen=True)
class EncoderTables:
    """An externally trained encoder: a table of token embeddings and a table of its other tensors, keyed by name.

    ``codes`` labels the classifier outputs, if the encoder has a classifier.
    """

    tokens_path: str
    layers_path: str
    vocabulary_path: str
    n_heads: int
    codes: Sequence[str] = SUBJECT_CODES
    max_length: int = DEFAULT_MAX_LENGTH


ModelLocation = str | Epoch | EncoderTables


def get_checkpoint_path(save_folder: str, epoch: int) -> str:
    """Return the checkpoint path for a 1-based epoch of a run."""
    return files.join(save_folder, f"epoch-{epoch}")


def list_saved_epochs(spark: SparkSession, save_folder: str) -> dict[int, Version]:
    """Return the complete checkpoints of the latest run in ``save_folder``, for consecutive epochs starting at 1."""
    versions: dict[int, Version] = {}
    while version := get_latest_version(
        spark, get_checkpoint_path(save_folder, len(versions) + 1)
    ):
        if versions and version.note.get("run_id") != versions[1].note.get("run_id"):
            break
        versions[len(versions) + 1] = version
    return versions


def load_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Load a tokenizer from a table of ``token_id`` and ``token``, or a ``.txt`` file with one token per line."""
    if str(path).endswith(".txt"):
        lines = split(rtrim("value", lit("\r\n")), r"\r?\n")
        vocabulary_df = spark.read.text(path, wholetext=True).select(
            posexplode(lines).alias("token_id", "token")
        )
    else:
        vocabulary_df = spark.read.schema(SCHEMAS["wordpieces"]).parquet(path)
    vocabulary_df = vocabulary_df.withColumn("token_id", col("token_id").cast("bigint"))
    return WordPieceTokenizer(
        collect_with_limit(vocabulary_df, MAX_VOCABULARY_SIZE, "the vocabulary")
    )


def save_model(
    spark: SparkSession,
    model: TrainableModel,
    location: str,
    optimizer_state: Mapping[str, np.ndarray] | None = None,
    **note: Any,
) -> None:
    """Save everything needed for scoring. ``note`` adds JSON-serializable metadata, such as settings or metrics."""
    model_config = {
        "kind": model.kind,
        "tokenizer": model.tokenizer.scheme,
        "codes": model.codes,
        "max_length": model.max_length,
    }
    tables = {"vocabulary": model.tokenizer.vocabulary}
    dtypes = {}
    for table_name, matrices in (
        ("parameters", model.parameters),
        ("optimizer", optimizer_state),
    ):
        if matrices:
            tables[table_name] = _matrices_to_table(matrices)
            dtypes[table_name] = {
                name: matrix.dtype.name for name, matrix in matrices.items()
            }
    with new_version(
        spark,
        location,
        model=model_config,
        dtypes=dtypes,
        **note,
        **FULL_SNAPSHOT_METADATA,
    ) as version:
        for name, table in tables.items():
            _write_table(spark, version, name, table)


def save_weight_table(
    spark: SparkSession, table: WeightTable, epoch: int, location: str, **note: Any
) -> None:
    """Like ``save_model``, but for one epoch of a weight table of any size. Weights are copied on the executors."""
    weights_df = table.read(spark, epoch)
    tokenizer = load_tokenizer(spark, table.vocabulary_path)
    write_weight_table(
        {"weights": weights_df},
        tokenizer,
        table.codes,
        table.max_length,
        epoch,
        location,
        **note,
    )


def write_weight_table(
    tables: Mapping[str, DataFrame],
    tokenizer: Tokenizer,
    codes: Sequence[str],
    max_length: int,
    epoch: int,
    location: str,
    **note: Any,
) -> None:
    """Write a checkpoint from the executors. ``tables`` holds the epoch's sparse ``weights`` and any extra tables."""
    spark = tables["weights"].sparkSession
    model_config = {
        "kind": _WEIGHT_TABLE,
        "codes": codes,
        "max_length": max_length,
        "epoch": epoch,
    }
    with new_version(
        spark,
        location,
        model=model_config,
        epoch=epoch,
        **note,
        **FULL_SNAPSHOT_METADATA,
    ) as version:
        for name, df in tables.items():
            df.write.parquet(files.join(version.path, name))
        _write_table(spark, version, "vocabulary", tokenizer.vocabulary)


def _write_table(
    spark: SparkSession, version: Version, name: str, table: pa.Table
) -> None:
    buffer = pa.BufferOutputStream()
    pq.write_table(table, buffer, use_dictionary=["name"])
    files.write_bytes(
        spark,
        files.join(version.path, f"{name}.parquet"),
        buffer.getvalue().to_pybytes(),
    )


def _read_table(spark: SparkSession, version: Version, name: str) -> pa.Table:
    """Read a table written by ``_write_table``. Its size is bounded because it had to fit in one process's memory."""
    return pq.read_table(
        pa.BufferReader(
            files.read_bytes(spark, files.join(version.path, f"{name}.parquet"))
        )
    )


def resolve_weight_table(spark: SparkSession, location: ModelLocation) -> Epoch | None:
    """Return the weight table epoch referenced by or published at ``location``, or None if there is none."""
    if isinstance(location, Epoch):
        if isinstance(location.run, WeightTable):
            return location
        location = get_checkpoint_path(location.run, location.number)
    version = isinstance(location, str) and get_latest_version(spark, location)
    if not version or (model_config := version.note["model"])["kind"] != _WEIGHT_TABLE:
        return None
    paths = (
        files.join(version.path, name) for name in ("weights", "vocabulary.parquet")
    )
    return Epoch(
        WeightTable(*paths, model_config["codes"], model_config["max_length"]),
        model_config["epoch"],
    )


def load_model(spark: SparkSession, location: ModelLocation) -> TrainableModel:
    """Load a saved or published model.

    Raises ``FileNotFoundError`` if no complete model exists, and ``TooLargeError`` before collecting an oversized one.
    """
    if isinstance(location, EncoderTables):
        return _import_encoder(spark, location)
    if epoch := resolve_weight_table(spark, location):
        return _import_epochs(spark, epoch.run, epoch.number)[epoch.number]
    if isinstance(location, Epoch):
        location = get_checkpoint_path(location.run, location.number)
    version = get_latest_version(spark, location)
    if version is None:
        raise FileNotFoundError(f"there is no complete checkpoint at {location}")
    return read_model(spark, version)


def load_epochs(
    spark: SparkSession, run: str | WeightTable
) -> dict[int, TrainableModel]:
    """Load all checkpoints of a run, keyed by epoch. Raises ``TooLargeError`` if their total size exceeds the limit."""
    if isinstance(run, WeightTable):
        return _import_epochs(spark, run)
    models: dict[int, TrainableModel] = {}
    for epoch, version in (versions := list_saved_epochs(spark, run)).items():
        models[epoch] = read_model(
            spark, version, models[1].tokenizer if models else None
        )
        check_model_size(len(versions) * models[epoch].n_parameters)
    if not models:
        raise FileNotFoundError(f"there is no complete checkpoint in {run}")
    return models


def read_model(
    spark: SparkSession, version: Version, tokenizer: Tokenizer | None = None
) -> TrainableModel:
    """Read the model from a checkpoint. Pass a loaded ``tokenizer`` to reuse it across checkpoints of the same run."""
    model_config = version.note["model"]
    if model_config["kind"] == _WEIGHT_TABLE:
        raise TooLargeError(
            f"{version.path} was written as a table, because it is too large for one process"
        )
    if tokenizer is None:
        tokenizer = _TOKENIZERS[model_config["tokenizer"]](
            _read_table(spark, version, "vocabulary")
        )
    params = read_matrices(spark, version, "parameters")
    return _MODELS[model_config["kind"]](
        tokenizer, tuple(model_config["codes"]), model_config["max_length"], params
    )


def read_matrices(
    spark: SparkSession, version: Version, table: str
) -> dict[str, np.ndarray]:
    """Read the matrices from a checkpoint's ``parameters`` or ``optimizer`` table."""
    rows = _read_table(spark, version, table)
    matrices = {}
    for name, dtype in version.note["dtypes"][table].items():
        values = rows.filter(pc.equal(rows["name"], name)).sort_by("row")["values"]
        matrices[name] = matrix_from_arrow(values, len(values[0])).astype(dtype)
    return matrices


def _matrices_to_table(matrices: Mapping[str, np.ndarray]) -> pa.Table:
    dtype = np.result_type(*matrices.values())
    return pa.concat_tables(
        pa.table(
            {
                "name": pa.repeat(name, len(matrix)),
                "row": np.arange(len(matrix), dtype=np.int32),
                "values": matrix_to_arrow(matrix.astype(dtype)),
            }
        )
        for name, matrix in matrices.items()
    )


def _import_epochs(
    spark: SparkSession, source: WeightTable, only: int | None = None
) -> dict[int, TrainableModel]:
    weights_df = source.read(spark, only)
    tokenizer = load_tokenizer(spark, source.vocabulary_path)
    if not (n_weights := weights_df.count()):
        raise FileNotFoundError(
            f"{source.weights_path} has no checkpoint"
            + (f" for epoch {only}" if only else "")
        )
    if n_weights > MAX_FETCHED_WEIGHTS:
        raise TooLargeError(f"{n_weights:,} weights are too many to fetch")
    epochs = [only] if only else source.epochs(spark)
    check_model_size(len(epochs) * len(tokenizer) * len(source.codes))
    label_index = (
        (array_position(code_array(source.codes), col("code")) - 1)
        .cast("int")
        .alias("label")
    )
    rows = weights_df.select("epoch", label_index, "token_id", "weight").toArrow()
    return {
        epoch: _build_dense_model(
            rows.filter(pc.equal(rows["epoch"], epoch)), tokenizer, source
        )
        for epoch in epochs
    }


def _build_dense_model(
    rows: pa.Table, tokenizer: Tokenizer, source: WeightTable
) -> TokenSumModel:
    """Build a model from sparse weights. Missing weights default to 0, and out-of-vocabulary tokens are dropped."""
    matched = rows.append_column(
        "token", pc.index_in(rows["token_id"], pa.array(tokenizer.token_ids))
    ).drop_null()
    weights = np.zeros((len(tokenizer), len(source.codes)))
    weights[matched["token"].to_numpy(), matched["label"].to_numpy()] = matched[
        "weight"
    ].to_numpy()
    return TokenSumModel(
        tokenizer, tuple(source.codes), source.max_length, {"weights": weights}
    )


def _import_encoder(spark: SparkSession, source: EncoderTables) -> EncoderModel:
    for path in (source.tokens_path, source.layers_path):
        if not files.exists(spark, path):
            raise FileNotFoundError(f"there is no encoder table at {path}")
    tokens = spark.read.schema(SCHEMAS["pretrained_tokens"]).parquet(source.tokens_path)
    layers_df = spark.read.schema(SCHEMAS["pretrained_layers"]).parquet(
        source.layers_path
    )
    weights_df = tokens.select("weights").union(layers_df.select("weights"))
    check_model_size(weights_df.agg(F.sum(size("weights"))).first()[0] or 0)

    tokenizer = load_tokenizer(spark, source.vocabulary_path)
    tokens = tokens.toArrow().sort_by("token_id")
    if not np.array_equal(tokens["token_id"], tokenizer.token_ids):
        raise ValueError(
            f"{source.tokens_path} does not have one vector for each token of {source.vocabulary_path}"
        )
    if len(pc.unique(pc.list_value_length(tokens["weights"]))) != 1:
        raise ValueError(f"the vectors in {source.tokens_path} differ in length")
    params = {
        TOKEN_VECTORS: matrix_from_arrow(tokens["weights"], len(tokens["weights"][0])),
        N_HEADS: np.array([[source.n_heads]], np.float32),
    }
    for name, shape, weights in zip(*layers_df.toArrow().sort_by("tensor").columns):
        if len(weights) != np.prod(shape.as_py()):
            raise ValueError(
                f"{name} in {source.layers_path} has {len(weights)} entries, but the shape {shape}"
            )
        params[name.as_py()] = weights.values.to_numpy().reshape(-1, shape.as_py()[-1])
    n_outputs = len(params.get("classifier.weight", ()))
    if n_outputs not in (0, len(source.codes)):
        raise ValueError(
            f"the classifier in {source.layers_path} has {n_outputs} outputs, not {len(source.codes)}"
        )
    encoder = EncoderModel(
        tokenizer, tuple(source.codes) if n_outputs else (), source.max_length, params
    )
    if errors := encoder.faults():
        raise ValueError(
            f"{source.layers_path} is not a complete encoder: {'; '.join(errors)}"
        )
    return encoder


def weights_frame(spark: SparkSession, model: TokenSumModel) -> DataFrame:
    """Convert a linear model to a DataFrame of ``code``, ``token_id`` and ``weight``."""
    token_weights = pa.table(
        {
            "token_id": model.tokenizer.token_ids,
            "weights": matrix_to_arrow(model.weights),
        }
    )
    weights = map_from_arrays(
        lit(list(model.codes)), col("weights").cast("array<double>")
    )
    exploded_df = spark.createDataFrame(token_weights).select(
        "token_id", explode(weights).alias("code", "weight")
    )
    return exploded_df.select("code", "token_id", "weight")


def load_dense_head(
    spark: SparkSession, path: str, width: int = EMBEDDING_WIDTH
) -> DenseHead:
    """Load a dense head stored as ``code``, ``bias`` and ``weights``, dropping rows with invalid weight vectors."""
    valid_df = (
        spark.read.schema(SCHEMAS["dense_head"])
        .parquet(path)
        .filter(is_finite_vector("weights", width))
    )
    rows = collect_with_limit(
        valid_df, MAX_PARAMETERS // (width + 1), "the dense head"
    ).sort_by("code")
    coefficients = np.vstack(
        [matrix_from_arrow(rows["weights"], width).T, rows["bias"].to_numpy()],
        dtype=np.float64,
    )
    return DenseHead(tuple(rows["code"].to_pylist()), coefficients)


def dense_head_frame(spark: SparkSession, head: DenseHead) -> DataFrame:
    """Convert a dense head to a DataFrame with the schema that ``load_dense_head`` expects."""
    rows = [
        (code, column[-1], column[:-1])
        for code, column in zip(head.codes, head.coefficients.T.tolist())
    ]
    return create_summary_frame(spark, rows, SCHEMAS["dense_head"])
