"""Training a token-sum classifier whose weights are too many for any one process.

The weights and both AdamW moments are a table with one row per *block* of tokens, which only executors read and
write. The examples of a batch are cut into *chunks*, and a chunk's tokens of one block form a *tile*. A step is then
two joins: the tiles meet their block's weights and are summed per chunk into logits, and the tiles meet their chunk's
errors and are summed per block into gradients. Tokens are dealt to the blocks in turn, so the frequent ones spread
evenly, and no task ever holds more than a few blocks. The arithmetic is that of ``trainer``.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from tagloom.functions.labels import code_array
from tagloom.models.base import probabilities
from tagloom.models.linear import TokenSumModel
from tagloom.models.ragged import Ragged, matrix_from_arrow
from tagloom.models.tokenizers import START
from tagloom.runtime import Scratch, session_settings, share, task_count
from tagloom.sources import files
from tagloom.sources.checkpoints import write_weight_table
from tagloom.sources.versions import Version
from tagloom.training import sums, validation
from tagloom.training.batches import TASK_ROWS, deal_batches
from tagloom.training.dataset import EncodedExamples
from tagloom.training.trainer import EpochRecord, TrainingSettings, run_epochs

logger = logging.getLogger(__name__)

# The numbers in a block of weights, and about those in the logits of a chunk.
BLOCK_VALUES = 1 << 20

# Rows have megabytes here, so they are read, written and handed to Python a few at a time.
_LARGE_ROW_CONF = {
    "parquet.page.size.row.check.min": "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    "spark.sql.parquet.columnarReaderBatchSize": "2",
}
_SHARD_SCHEMA = "block bigint, state binary"
_TILE_SCHEMA = "chunk bigint, block bigint, inputs array<array<int>>, labels array<array<tinyint>>, weights array<double>"


@dataclass(frozen=True)
class Sharding:
    """Token ``t`` is row ``t // n_blocks`` of block ``t % n_blocks``. Matrices travel as their bytes."""

    n_tokens: int
    n_labels: int
    n_blocks: int

    @property
    def block_rows(self) -> int:
        return math.ceil(self.n_tokens / self.n_blocks)

    def rows_of(self, per_token: np.ndarray, block: int) -> np.ndarray:
        """A block's part of a vector with one entry per token; the rows past the last token get zeros."""
        own = per_token[block :: self.n_blocks]
        return np.pad(own, (0, self.block_rows - len(own)))

    def matrix(self, packed: pa.Scalar, dtype: type = np.float64) -> np.ndarray:
        return np.frombuffer(packed.as_buffer(), dtype).reshape(-1, self.n_labels)

    def cut_into_tiles(self, key: tuple[pa.Scalar], examples: pa.Table) -> pa.Table:
        """A chunk's tile for each block. The first also carries the labels and loss weights."""
        examples = examples.sort_by("example_id").combine_chunks()
        inputs = Ragged.from_arrow(examples["inputs"])
        n_examples = len(examples)
        rows, blocks = np.divmod(inputs.values, self.n_blocks)
        cells = blocks.astype(np.int64) * n_examples + inputs.row_of_values()
        sizes = np.bincount(cells, minlength=self.n_blocks * n_examples)
        by_block = Ragged.from_lengths(
            sizes, rows[np.argsort(cells, kind="stable")]
        ).to_arrow()
        bounds = np.arange(self.n_blocks + 1, dtype=np.int32) * n_examples
        in_first = np.minimum(bounds, n_examples)
        return pa.table(
            {
                "chunk": pa.repeat(key[0], self.n_blocks),
                "block": np.arange(self.n_blocks),
                "inputs": pa.ListArray.from_arrays(bounds, by_block),
                "labels": pa.ListArray.from_arrays(
                    in_first, examples["labels"].chunk(0)
                ),
                "weights": pa.ListArray.from_arrays(
                    in_first, examples["weight"].chunk(0)
                ),
            }
        )

    def partial_logits(self, inputs: pa.Scalar, weights: pa.Scalar) -> np.ndarray:
        return Ragged.from_arrow(inputs.values).sum_lookups(
            self.matrix(weights, np.float32)
        )

    def errors(self, logits: pa.Scalar, labels: pa.Scalar) -> np.ndarray:
        return probabilities(self.matrix(logits)) - matrix_from_arrow(
            labels.values, self.n_labels
        )

    def partial_gradient(self, inputs: pa.Scalar, errors: pa.Scalar) -> np.ndarray:
        tokens = Ragged.from_arrow(inputs.values)
        examples = tokens.row_of_values()[np.argsort(tokens.values, kind="stable")]
        by_token = Ragged.from_lengths(
            np.bincount(tokens.values, minlength=self.block_rows), examples
        )
        return by_token.sum_lookups(self.matrix(errors))

    def score_sums(self, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros((validation.N_SUMS, self.n_labels))
        for batch in batches:
            for logits, labels, weights in zip(
                batch["values"], batch["labels"], batch["weights"]
            ):
                true = matrix_from_arrow(labels.values, self.n_labels)
                totals += validation.score_sums(
                    self.matrix(logits), true, weights.values.to_numpy()
                )
        return totals.ravel()


class _ShardedLearner:
    """The ``Learner`` whose ``shards`` hold each block's weights, mean and square as one ``state``."""

    def __init__(
        self,
        features: TokenSumModel,
        codes: Sequence[str],
        train: EncodedExamples,
        settings: TrainingSettings,
        block_values: int,
    ):
        self.codes = tuple(codes)
        self.max_length = features.max_length
        self._tokenizer = features.tokenizer
        self._spark = train.frame.sparkSession
        self._train = train
        self._settings = settings
        self._rows_per_part = max(1, block_values // len(codes))
        n_tokens = len(self._tokenizer)
        self._sharding = sharding = Sharding(
            n_tokens, len(codes), math.ceil(n_tokens / self._rows_per_part)
        )
        self._rate_factors = share(
            self._spark,
            np.ones(n_tokens, np.float32) * np.ravel(settings.rate_factors(train)),
        )
        self._n_steps, self._kept = 0, Scratch(self._spark, "shards")
        bias, (bias_row, bias_block) = train.log_odds(), divmod(
            self._tokenizer.index[START], sharding.n_blocks
        )

        def first_state(block: pa.Scalar) -> np.ndarray:
            state = np.zeros((3, sharding.block_rows, sharding.n_labels), np.float32)
            state[0, bias_row] = bias if block.as_py() == bias_block else 0
            return state

        blocks = self._spark.range(
            sharding.n_blocks, numPartitions=task_count(self._spark, sharding.n_blocks)
        )
        self._shards = blocks.select(
            col("id").alias("block"),
            _compute_matrix_bytes(first_state, "id").alias("state"),
        )

    def release(self) -> None:
        self._kept.remove()

    def restore(self, version: Version) -> None:
        if "n_blocks" not in version.note:
            raise ValueError(
                f"cannot resume in shards from {version.path}, which was trained without them"
            )
        self._shards = self._spark.read.schema(_SHARD_SCHEMA).parquet(
            files.join(version.path, "shards")
        )
        self._sharding = replace(self._sharding, n_blocks=version.note["n_blocks"])
        self._n_steps = version.note["optimizer_step"]

    def run_epoch(self, epoch: int) -> list[float | None]:
        n_steps = self._settings.n_steps(self._train)
        batches = deal_batches(self._train, self._settings.drawn(epoch), n_steps)
        return [
            self._take_step(batch.frame, self._train.n_examples / n_steps)
            for batch in batches
        ]

    def validate(self, val: EncodedExamples) -> validation.Scores:
        weighted = val.frame.withColumn(
            "weight", validation.loss_weight(val, self._settings.batch_size)
        )
        with Scratch(self._spark, "validation") as scratch:
            return self._forward(weighted, self._n_chunks(val.n_examples), scratch)[-1]

    def save(self, location: str, epoch: int, **note: Any) -> None:
        sharding = self._sharding
        token_ids = share(self._spark, self._tokenizer.token_ids)

        def nonzero_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, weights in zip(batch["block"].to_pylist(), batch["weights"]):
                    rows, labels = np.nonzero(
                        matrix := sharding.matrix(weights, np.float32)
                    )
                    ids = sharding.rows_of(token_ids.value, block)[rows]
                    yield pa.record_batch(
                        {
                            "label": labels,
                            "token_id": ids,
                            "weight": matrix[rows, labels],
                        }
                    )

        listed = self._weights().mapInArrow(
            nonzero_weights, "label bigint, token_id bigint, weight float"
        )
        code = get(code_array(self.codes), col("label").cast("int")).alias("code")
        table = listed.select(lit(epoch).alias("epoch"), code, "token_id", "weight")
        note |= {"n_blocks": sharding.n_blocks, "optimizer_step": self._n_steps}
        tables = {"weights": table, "shards": self._shards}
        write_weight_table(
            tables,
            self._tokenizer,
            self.codes,
            self.max_length,
            epoch,
            location,
            **note,
        )

    def _n_chunks(self, n_examples: float) -> int:
        return max(1, math.ceil(n_examples / min(self._rows_per_part, TASK_ROWS)))

    def _weights(self) -> DataFrame:
        n_bytes = 4 * self._sharding.block_rows * self._sharding.n_labels
        return self._shards.select(
            "block", substring("state", 1, n_bytes).alias("weights")
        )

    def _meet(self, tiles: DataFrame, values: DataFrame, n_chunks: int) -> DataFrame:
        """Join each tile to the row of ``values`` for its block, or for its chunk. Every tile is a key of its own."""
        other, n = (
            ("chunk", n_chunks)
            if "block" in values.columns
            else ("block", self._sharding.n_blocks)
        )
        copies = values.withColumn(
            other, explode(sequence(lit(0), lit(n - 1).cast("bigint")))
        )
        keys = ["chunk", "block"]
        n_tasks = task_count(self._spark, n_chunks * self._sharding.n_blocks)
        return (
            tiles.select(*keys, "inputs")
            .repartition(n_tasks, *keys)
            .join(copies.repartition(n_tasks, *keys), keys)
        )

    def _forward(
        self, examples: DataFrame, n_chunks: int, scratch: Scratch
    ) -> tuple[DataFrame, DataFrame, validation.Scores]:
        """The tiles of some examples, the logits and labels of each chunk, and how good those logits are."""
        sharding = self._sharding
        chunks = examples.withColumn(
            "chunk", pmod(xxhash64("example_id"), n_chunks)
        ).groupBy("chunk")
        tiles = scratch.stage(
            chunks.applyInArrow(
                lambda key, rows: sharding.cut_into_tiles(key, rows), _TILE_SCHEMA
            )
        )
        parts = self._meet(tiles, self._weights(), n_chunks)
        parts = parts.select(
            "chunk",
            "block",
            _compute_matrix_bytes(sharding.partial_logits, "inputs", "weights"),
        )
        truth = tiles.filter(col("block") == 0).select("chunk", "labels", "weights")
        scored = scratch.stage(
            _tree_sum_by_key(parts, n_chunks, sharding.n_blocks).join(truth, "chunk")
        )
        size = validation.N_SUMS * sharding.n_labels
        totals = sums.sum_over_partitions(
            scored, scored.rdd.getNumPartitions(), sharding, Sharding.score_sums, size
        )
        return (
            tiles,
            scored,
            validation.scores_of(totals.reshape(validation.N_SUMS, -1)),
        )

    def _take_step(self, batch: DataFrame, n_expected: float) -> float | None:
        sharding = self._sharding
        n_chunks = self._n_chunks(n_expected)
        rate_factors = self._rate_factors
        with Scratch(self._spark, "step") as scratch:
            tiles, scored, scores = self._forward(
                batch.withColumn("weight", lit(1.0)), n_chunks, scratch
            )
            if not (n_logits := scores.n_examples * sharding.n_labels):
                return None
            resumed = partial(replace, self._settings.optimizer(), step=self._n_steps)
            damping = self._settings.damping

            def next_state(
                block: pa.Scalar, state: pa.Scalar, gradient: pa.Scalar
            ) -> np.ndarray:
                weights, mean, square = np.split(
                    sharding.matrix(state, np.float32).copy(), 3
                )
                optimizer = resumed(
                    moments={"block.mean": mean, "block.square": square}
                )
                slope = sharding.matrix(gradient) / n_logits
                factors = sharding.rows_of(rate_factors.value, block.as_py())[:, None]
                optimizer.update(
                    {"block": weights}, {"block": slope}, damping / n_logits, factors
                )
                return np.stack([weights, *optimizer.moments.values()])

            errors = scored.select(
                "chunk",
                _compute_matrix_bytes(sharding.errors, "values", "labels").alias(
                    "errors"
                ),
            )
            parts = self._meet(tiles, errors, n_chunks)
            parts = parts.select(
                "block",
                "chunk",
                _compute_matrix_bytes(sharding.partial_gradient, "inputs", "errors"),
            )
            updated = self._shards.join(
                _tree_sum_by_key(parts, sharding.n_blocks, n_chunks), "block"
            )
            updated = updated.select(
                "block",
                _compute_matrix_bytes(next_state, "block", "state", "values").alias(
                    "state"
                ),
            )
            earlier, self._kept = self._kept, Scratch(self._spark, "shards")
            with earlier:
                self._shards, self._n_steps = (
                    self._kept.stage(updated),
                    self._n_steps + 1,
                )
        return scores.loss


def fit_sharded(
    features: TokenSumModel,
    codes: Sequence[str],
    train: EncodedExamples,
    val: EncodedExamples | None,
    settings: TrainingSettings,
    save_folder: str,
    resume: bool = False,
    block_values: int = BLOCK_VALUES,
) -> list[EpochRecord]:
    """``fit`` for new outputs on the tokens of ``features``, each starting from its label's share of ``train``.

    The checkpoints are weight tables, which every job that applies a model takes, with the ``shards`` to resume from.
    """
    spark = train.frame.sparkSession
    # Counting fills the caches, before the settings for large rows could slow down the reading of the texts.
    logger.info(
        "Training in shards on %d examples, validating on %d",
        train.n_examples,
        val.n_examples if val else 0,
    )
    learner = _ShardedLearner(features, codes, train, settings, block_values)
    try:
        with session_settings(spark, _LARGE_ROW_CONF):
            return run_epochs(spark, learner, val, settings, save_folder, resume)
    finally:
        learner.release()


def _compute_matrix_bytes(compute: Callable[..., np.ndarray], *columns: str) -> Column:
    """The bytes of the matrix that ``compute`` makes of each row."""

    def per_row(*arrays: pa.Array) -> pa.Array:
        return pa.array([compute(*row).tobytes() for row in zip(*arrays)], pa.binary())

    per_row.__name__ = compute.__name__
    return arrow_udf(per_row, "binary")(*columns)


def _tree_sum_by_key(parts: DataFrame, n_keys: int, n_sources: int) -> DataFrame:
    """From a key, a source and a matrix to each key's sum as ``values``, added in a fixed order in a tree of tasks."""
    key = parts.columns[0]
    parts = parts.toDF("key", "source", "values")
    while n_sources > 1:
        n_sources = math.ceil(n_sources / sums.FAN_IN)
        grouped = parts.withColumn("parent", expr(f"source div {sums.FAN_IN}"))
        dealt = grouped.repartition(
            task_count(parts.sparkSession, n_keys * n_sources), "key", "parent"
        )
        parts = dealt.sortWithinPartitions("key", "source").mapInArrow(
            _add_siblings, parts.schema
        )
    return parts.select(col("key").alias(key), "values")


def _add_siblings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["key"], batch["parent"], batch["values"])
    )
    for (key, parent), siblings in groupby(
        rows, lambda row: (row[0].as_py(), row[1].as_py())
    ):
        total = sum(np.frombuffer(values.as_buffer()) for _, _, values in siblings)
        yield pa.record_batch(
            {"key": [key], "source": [parent], "values": [total.tobytes()]}
        )
