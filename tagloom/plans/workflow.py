"""End-to-end workflow that trains and publishes a model from a raw corpus, then scores every article."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tagloom.functions.labels import decode_labels, vector_bits
from tagloom.models.tokenizers import DEFAULT_MAX_LENGTH
from tagloom.operators.examples import SPLIT_NAMES, TEST
from tagloom.operators.ranking import DEFAULT_SEED
from tagloom.operators.scoring import predicted_codes
from tagloom.plans import train
from tagloom.plans.evaluate import evaluate_checkpoint
from tagloom.plans.outputs import write_table
from tagloom.plans.prepare import PreparedDataset, prepare_dataset
from tagloom.sources import files
from tagloom.sources.checkpoints import Epoch, load_model, save_model
from tagloom.sources.splits import read_examples
from tagloom.sources.versions import get_latest_version, new_version
from tagloom.training.trainer import TrainingRun, TrainingSettings
from tagloom.training.validation import place_of_best

logger = logging.getLogger(__name__)

CHECKPOINTS_FOLDER = "checkpoints"
MODEL_FOLDER = "model"


@dataclass(frozen=True)
class Workflow:
    """Configuration for ``corpus_to_predictions``."""

    corpus_path: str
    vocabulary_path: str
    val_share: float = 0.1
    tst_share: float = 0.05
    split_seed: int = DEFAULT_SEED
    max_length: int = DEFAULT_MAX_LENGTH
    training: TrainingSettings = train.LINEAR_SETTINGS


def corpus_to_predictions(
    spark: SparkSession, workflow: Workflow, output_folder: str
) -> DataFrame:
    """Prepare the corpus, train, publish and evaluate the best checkpoint, and score every prepared article.

    Writes ``splits``, ``checkpoints``, the published ``model``, ``test_metrics`` and ``predictions`` to
    ``output_folder``. A rerun after an interruption reuses completed stages and epochs.
    """
    prepared, best_epoch = corpus_to_model(spark, workflow, output_folder)
    model_path = files.join(output_folder, MODEL_FOLDER)

    def test() -> None:
        write_table(
            evaluate_checkpoint(spark, prepared.splits_path, model_path, [TEST]),
            output_folder,
            "test_metrics",
        )

    def predict() -> None:
        model = load_model(spark, model_path)
        predictions = read_examples(spark, prepared.splits_path, SPLIT_NAMES).select(
            col("example_id").alias("row_id"),
            "split_name",
            decode_labels(vector_bits("label_vector"), model.codes).alias("true_codes"),
            lit(best_epoch).alias("best_epoch"),
            predicted_codes("abstract_text", model).alias("prediction"),
        )
        write_table(predictions, output_folder, "predictions")

    for step in (test, predict):
        _run_stage_once(spark, workflow, output_folder, step)
    return spark.read.parquet(files.join(output_folder, "predictions"))


def corpus_to_model(
    spark: SparkSession, workflow: Workflow, output_folder: str
) -> tuple[PreparedDataset, int]:
    """Run the stages through publishing the ``model``, and return the prepared dataset and the best epoch."""

    def prepare() -> dict[str, Any]:
        files.make_folder(spark, output_folder)
        shares = workflow.val_share, workflow.tst_share
        options = {
            "seed": workflow.split_seed,
            "output_format": "parquet",
            "require_text": True,
        }
        return asdict(
            prepare_dataset(
                spark, workflow.corpus_path, output_folder, *shares, **options
            )
        )

    prepared = PreparedDataset(
        **_run_stage_once(spark, workflow, output_folder, prepare)
    )

    def publish() -> int:
        history = _train(spark, workflow, prepared, output_folder).history
        best = history[place_of_best([record.val_f1 for record in history])]
        model = load_model(
            spark, Epoch(files.join(output_folder, CHECKPOINTS_FOLDER), best.epoch)
        )
        metadata = {
            "epoch": best.epoch,
            "val_f1": best.val_f1,
            "label_names": prepared.labels,
        }
        save_model(spark, model, files.join(output_folder, MODEL_FOLDER), **metadata)
        return best.epoch

    return prepared, _run_stage_once(spark, workflow, output_folder, publish)


def _run_stage_once(
    spark: SparkSession, workflow: Workflow, output_folder: str, step: Callable[[], Any]
) -> Any:
    """Run a stage unless it has already completed, and return its recorded result."""
    location = files.join(output_folder, "stages", step.__name__)
    if completed := get_latest_version(spark, location):
        if completed.note["workflow"] != asdict(workflow):
            raise ValueError(
                f"{output_folder} belongs to a run with other settings: {completed.note['workflow']}"
            )
        logger.info("Reusing the finished stage %s", step.__name__)
        return completed.note["result"]
    with new_version(spark, location, workflow=asdict(workflow)) as version:
        version.note["result"] = step()
    return version.note["result"]


def _train(
    spark: SparkSession,
    workflow: Workflow,
    prepared: PreparedDataset,
    output_folder: str,
) -> TrainingRun:
    """Train on the saved splits, resuming from any checkpoints left by an interrupted run."""
    data = train.TrainingData(
        prepared.splits_path, prepared.splits_path, codes=list(prepared.labels)
    )
    vocabulary_path = workflow.vocabulary_path
    checkpoints_path = files.join(output_folder, CHECKPOINTS_FOLDER)
    settings = workflow.max_length, workflow.training
    return train.train_classifier(
        spark, data, vocabulary_path, checkpoints_path, *settings, resume=True
    )
