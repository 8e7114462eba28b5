"""Jobs that train models on prepared splits and save them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tagloom.functions.labels import SUBJECT_CODES
from tagloom.models.base import MAX_PARAMETERS, TrainableModel
from tagloom.models.dense import EMBEDDING_WIDTH, DenseHead
from tagloom.models.encoder import EncoderModel
from tagloom.models.linear import TfidfModel, TokenSumModel
from tagloom.models.tokenizers import DEFAULT_MAX_LENGTH, SPECIAL_TOKENS, TermTokenizer
from tagloom.operators.examples import (
    TRAIN,
    VAL,
    validate_examples,
    filter_by_split,
    filter_valid_examples,
)
from tagloom.operators.metrics import macro_metrics
from tagloom.operators.rows import align_features_labels
from tagloom.operators.scoring import with_dense_logits
from tagloom.operators.vocabulary import LISTED_TERMS, term_features
from tagloom.plans.outputs import write_table
from tagloom.runtime import materialize, create_summary_frame, repartition_if_needed
from tagloom.sources import files
from tagloom.sources.checkpoints import (
    Epoch,
    ModelLocation,
    dense_head_frame,
    load_model,
    load_tokenizer,
    save_model,
    list_saved_epochs,
)
from tagloom.sources.splits import read_examples
from tagloom.training.dataset import EncodedExamples
from tagloom.training.newton import fit_dense_head
from tagloom.training.sharded import BLOCK_VALUES, fit_sharded
from tagloom.training.trainer import (
    HISTORY_SCHEMA,
    TrainingRun,
    TrainingSettings,
    fit,
    take_step,
)
from tagloom.training.validation import place_of_best, validate

LINEAR_SETTINGS = TrainingSettings(
    learning_rate=0.22, damping=8.0, scale_by_rarity=True
)
TFIDF_SETTINGS = TrainingSettings(learning_rate=3.0, damping=1.5, scale_by_rarity=True)
ENCODER_SETTINGS = TrainingSettings(learning_rate=0.1)
FINETUNE_SETTINGS = TrainingSettings(steps_per_epoch=1, learning_rate=0.01)


@dataclass(frozen=True)
class TrainingData:
    """Paths and read options for the splits. Both paths may point to one table with a ``split_name`` column."""

    train_path: str
    val_path: str
    text_col: str = "abstract_text"
    label_col: str = "labels"
    codes: Sequence[str] = SUBJECT_CODES

    def read(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Read the training and validation examples with their ``labels`` (null if invalid) and a ``usable`` flag."""
        train, val = (
            read_examples(spark, path, [split_name], self.text_col, self.label_col)
            for path, split_name in ((self.train_path, TRAIN), (self.val_path, VAL))
        )
        return validate_examples(
            repartition_if_needed(train, "example_id"), len(self.codes)
        ), validate_examples(val, len(self.codes))


def _load_initial_model(
    spark: SparkSession, start: ModelLocation, destination: str
) -> TrainableModel:
    """Load the initial model after checking that saving to ``destination`` will not supersede it."""
    source = start.run if isinstance(start, Epoch) else start
    if isinstance(source, str) and files.is_within(spark, source, destination):
        raise ValueError(
            f"saving to {destination} would supersede the starting model; choose another folder"
        )
    return load_model(spark, start)


def _fit_new_model(
    model: TrainableModel,
    train: DataFrame,
    val: DataFrame,
    settings: TrainingSettings,
    save_folder: str,
    resume: bool = False,
) -> TrainingRun:
    """Fit a model with an untrained head, initializing each output from its label's prior in ``train``."""
    with EncodedExamples(train, model) as train_set, EncodedExamples(
        val, model
    ) as val_set:
        return fit(
            train_set.starting_point(model),
            train_set,
            val_set,
            settings,
            save_folder,
            resume,
        )


def train_classifier(
    spark: SparkSession,
    data: TrainingData,
    vocabulary_path: str,
    save_folder: str,
    max_length: int = DEFAULT_MAX_LENGTH,
    settings: TrainingSettings = LINEAR_SETTINGS,
    resume: bool = False,
    broadcast_limit: int = MAX_PARAMETERS,
    block_values: int = BLOCK_VALUES,
) -> TrainingRun:
    """Train a linear classifier on subword tokens, validating it and saving a checkpoint after each epoch.

    With more than ``broadcast_limit`` weights, the same model is trained on the executors, in shards of
    ``block_values`` weights.
    """
    featurizer = TokenSumModel.untrained(
        load_tokenizer(spark, vocabulary_path), (), max_length
    )
    if len(featurizer.tokenizer) * len(data.codes) <= broadcast_limit:
        return _fit_new_model(
            featurizer.with_head(data.codes),
            *data.read(spark),
            settings,
            save_folder,
            resume,
        )
    train, val = (
        EncodedExamples(examples, featurizer, len(data.codes))
        for examples in data.read(spark)
    )
    with train, val:
        history = fit_sharded(
            featurizer,
            data.codes,
            train,
            val,
            settings,
            save_folder,
            resume,
            block_values,
        )
    return TrainingRun(None, history)


def finetune_checkpoint(
    spark: SparkSession,
    data: TrainingData,
    start: ModelLocation,
    save_folder: str,
    settings: TrainingSettings = FINETUNE_SETTINGS,
    resume: bool = False,
) -> TrainingRun:
    """Fine-tune the model saved at ``start``, writing checkpoints to ``save_folder``. The original is not modified.

    A run that resumes from one of these checkpoints no longer needs ``start``.
    """
    is_resuming = resume and list_saved_epochs(spark, save_folder)
    model = (
        load_model(spark, Epoch(save_folder, 1))
        if is_resuming
        else _load_initial_model(spark, start, save_folder)
    )
    train, val = replace(data, codes=model.codes).read(spark)
    with EncodedExamples(train, model) as train_set, EncodedExamples(
        val, model
    ) as val_set:
        return fit(model, train_set, val_set, settings, save_folder, resume)


def search_learning_rate(
    spark: SparkSession,
    data: TrainingData,
    start: ModelLocation,
    rates: Sequence[float],
    model_location: str,
    passes: int = FINETUNE_SETTINGS.epochs,
) -> DataFrame:
    """Fine-tune ``start`` on full batches at each learning rate and save the model with the best validation macro F1.

    All trials share each pass over the examples. Ties go to the lowest rate. Returns one row per
    rate, or an empty DataFrame if either split has no usable examples.
    """
    base_model = _load_initial_model(spark, start, model_location)
    trials = [
        replace(FINETUNE_SETTINGS, epochs=passes, learning_rate=rate)
        for rate in sorted(rates)
    ]
    models = [base_model.copy() for _ in trials]
    optimizers = [trial.optimizer() for trial in trials]
    train, val = replace(data, codes=base_model.codes).read(spark)
    with EncodedExamples(train, base_model) as train_set:
        for _ in range(passes):
            train_losses = take_step(
                models, optimizers, train_set.frame, train_set.n_partitions
            )
    scores = validate(models, EncodedExamples(val, base_model))

    rows = []
    if train_losses[0] is not None and scores[0].n_examples:
        best_idx = place_of_best([score.f1 for score in scores])
        save_model(
            spark,
            models[best_idx],
            model_location,
            settings=asdict(trials[best_idx]),
            val=scores[best_idx]._asdict(),
        )
        for trial, score in zip(trials, scores):
            rows.append(
                (trial.learning_rate, score.loss, score.f1, trial is trials[best_idx])
            )
    return create_summary_frame(
        spark,
        rows,
        "learning_rate double, val_loss double, val_f1 double, is_best boolean",
    )


def compare_max_lengths(
    spark: SparkSession,
    data: TrainingData,
    vocabulary_path: str,
    output_folder: str,
    max_lengths: Sequence[int],
    settings: TrainingSettings = LINEAR_SETTINGS,
) -> dict[int, TrainingRun]:
    """Train at each maximum sequence length with the same settings and write final-epoch metrics to ``comparison``."""
    runs = {
        length: train_classifier(
            spark,
            data,
            vocabulary_path,
            files.join(output_folder, f"max-length-{length}"),
            length,
            settings,
        )
        for length in max_lengths
    }
    rows = [(length, *run.history[-1]) for length, run in runs.items()]
    write_table(
        create_summary_frame(spark, rows, f"max_length int, {HISTORY_SCHEMA}"),
        output_folder,
        "comparison",
    )
    return runs


def fit_tfidf_features(
    train: DataFrame, listed_terms: int = LISTED_TERMS
) -> TfidfModel:
    """Fit a TF-IDF model with no head, covering every term in the untruncated training texts; see ``term_features``."""
    terms = term_features(train, listed_terms)
    tokens = [*SPECIAL_TOKENS, *terms["token"].to_pylist()]
    n_texts = train.count()
    frequencies = np.minimum(
        np.append([float(n_texts)] * len(SPECIAL_TOKENS), terms["n_articles"]), n_texts
    )
    tokenizer = TermTokenizer(
        pa.table({"token_id": np.arange(len(tokens)), "token": tokens})
    )
    return TfidfModel.untrained(
        tokenizer, codes=(), max_length=None, document_frequency=frequencies[:, None]
    )


def train_tfidf_classifier(
    spark: SparkSession,
    data: TrainingData,
    save_folder: str,
    listed_terms: int = LISTED_TERMS,
    settings: TrainingSettings = TFIDF_SETTINGS,
    resume: bool = False,
) -> TrainingRun:
    """Train a linear classifier on TF-IDF features of untruncated texts. No predefined vocabulary is required."""
    train, val = data.read(spark)
    model = fit_tfidf_features(train.filter("usable"), listed_terms).with_head(
        data.codes
    )
    return _fit_new_model(model, train, val, settings, save_folder, resume)


def tune_encoder_head(
    spark: SparkSession,
    data: TrainingData,
    pretrained: ModelLocation,
    save_folder: str,
    settings: TrainingSettings = ENCODER_SETTINGS,
    resume: bool = False,
) -> TrainingRun:
    """Train the pooler and a new head (one output per code) of a pretrained encoder, keeping its blocks frozen.

    Each epoch is validated and saved as a checkpoint of the whole encoder, which any other job can apply.
    """
    if resume and list_saved_epochs(spark, save_folder):
        return finetune_checkpoint(
            spark, data, pretrained, save_folder, settings, resume
        )
    encoder = _load_initial_model(spark, pretrained, save_folder)
    if not isinstance(encoder, EncoderModel):
        raise ValueError(f"{pretrained} holds a {encoder.kind} model, not an encoder")
    return _fit_new_model(
        encoder.with_head(data.codes), *data.read(spark), settings, save_folder
    )


def train_dense_head(
    examples: DataFrame,
    vectors: DataFrame,
    output_folder: str,
    codes: Sequence[str] = SUBJECT_CODES,
    width: int = EMBEDDING_WIDTH,
) -> DenseHead | None:
    """Fit a linear layer on the training embeddings and write it as ``dense_head``, along with its ``val_metrics``.

    Returns None and writes nothing if no usable training example has a valid embedding.
    """
    valid_examples = filter_valid_examples(
        filter_by_split(examples, TRAIN, VAL), len(codes)
    )
    aligned = materialize(
        align_features_labels(vectors, valid_examples, width).select(
            "split_name", "embedding", "labels"
        )
    )
    head = fit_dense_head(filter_by_split(aligned, TRAIN), codes, width)
    if head is not None:
        write_table(
            dense_head_frame(examples.sparkSession, head).coalesce(1),
            output_folder,
            "dense_head",
        )
        scored = with_dense_logits(filter_by_split(aligned, VAL), head)
        write_table(
            macro_metrics(scored, ["split_name"], count_as="n_examples"),
            output_folder,
            "val_metrics",
        )
    return head
