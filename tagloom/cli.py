"""Command-line interface: ``python -m tagloom COMMAND --option value``.

Each command is a function below whose keyword parameters become its options. ``--config`` loads
option values from a YAML file; command-line options take precedence.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path
from typing import Literal

import yaml
from pyspark.sql import DataFrame, SparkSession

from tagloom.functions.labels import SUBJECT_CODES
from tagloom.functions.scores import DEFAULT_THRESHOLD
from tagloom.models.tokenizers import DEFAULT_MAX_LENGTH
from tagloom.operators.examples import VAL
from tagloom.operators.ranking import DEFAULT_SEED
from tagloom.plans import train as training
from tagloom.plans.compare import compare_checkpoints
from tagloom.plans.evaluate import evaluate_checkpoint, publish_best_checkpoint
from tagloom.plans.ingest import StoredCorpus, ingest_deliveries, load_corpus
from tagloom.plans.outputs import write_table
from tagloom.plans.predict import embed_texts, predict_texts
from tagloom.plans.prepare import prepare_dataset, read_labels
from tagloom.plans.profile import profile_corpus
from tagloom.plans.workflow import Workflow, corpus_to_predictions
from tagloom.queries.catalog import all_queries
from tagloom.runtime import build_session
from tagloom.sources.checkpoints import EncoderTables, load_model, save_model
from tagloom.sources.versions import list_superseded_folders
from tagloom.streaming.corpus import track_first_copies, track_label_distribution
from tagloom.streaming.metrics import track_macro_metrics
from tagloom.streaming.requests import (
    answer_request_lines,
    predict_stream,
    track_predicted_labels,
    track_request_status,
)
from tagloom.streaming.runner import StreamOptions
from tagloom.training.trainer import TrainingSettings, read_history


def _settings(defaults: TrainingSettings, **overrides) -> TrainingSettings:
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def load(
    spark: SparkSession, *, corpus: str, output: str, null_markers: Sequence[str] = ()
) -> DataFrame:
    """Load a CSV corpus into a typed table and a quarantine table, and count missing values per column."""
    return load_corpus(spark, corpus, output, null_markers)["missing_values"].orderBy(
        "position"
    )


def profile(
    spark: SparkSession,
    *,
    corpus: str,
    vocabulary: str,
    output: str,
    null_markers: Sequence[str] = (),
) -> DataFrame:
    """Profile a raw corpus: size, missing values, duplicates, labels and lengths."""
    return profile_corpus(spark, corpus, vocabulary, output, null_markers).summary


def ingest(
    spark: SparkSession, *, deliveries: str, output: str, first_file_id: int = 0
) -> DataFrame:
    """Ingest delivered CSV files into a typed table and a quarantine table."""
    _, quarantine_df = ingest_deliveries(spark, deliveries, output, first_file_id)
    return quarantine_df.groupBy("reason").count()


def merge(
    spark: SparkSession, *, deliveries: str, store: str, start_from: str | None = None
) -> None:
    """Merge delivered CSV files into a stored deduplicated corpus; --start-from creates it from loaded articles."""
    corpus = StoredCorpus(spark, store)
    if start_from and not corpus.exists():
        corpus.create(spark.read.parquet(start_from))
    corpus.merge(deliveries)


def prepare(
    spark: SparkSession,
    *,
    corpus: str,
    output: str,
    val_share: float = 0.1,
    tst_share: float = 0.05,
    seed: int = DEFAULT_SEED,
    output_format: Literal["csv", "parquet"] = "csv",
    null_markers: Sequence[str] = (),
) -> None:
    """Deduplicate, relabel, shuffle and split a raw corpus."""
    prepare_dataset(
        spark,
        corpus,
        output,
        val_share,
        tst_share,
        seed,
        output_format,
        null_markers=null_markers,
    )


def adopt(
    spark: SparkSession,
    *,
    tokens: str,
    layers: str,
    vocabulary: str,
    heads: int,
    model: str,
    max_length: int = DEFAULT_MAX_LENGTH,
) -> None:
    """Convert an encoder's token embedding and tensor tables into a --model checkpoint for the other commands."""
    save_model(
        spark,
        load_model(
            spark,
            EncoderTables(tokens, layers, vocabulary, heads, max_length=max_length),
        ),
        model,
    )


def embed(
    spark: SparkSession,
    *,
    texts: str,
    model: str,
    output: str,
    text_col: str = "abstract_text",
    id_col: str = "example_id",
) -> None:
    """Compute and save an encoder embedding for every text in a table."""
    embed_texts(spark, texts, output, model, text_col, id_col)


def train(
    spark: SparkSession,
    *,
    train_path: str,
    val_path: str,
    save_folder: str,
    vocabulary: str | None = None,
    encoder: str | None = None,
    start_from: str | None = None,
    label_dictionary: str | None = None,
    text_col: str = "abstract_text",
    label_col: str = "labels",
    max_length: int = DEFAULT_MAX_LENGTH,
    epochs: int | None = None,
    steps_per_epoch: int | None = None,
    batch_size: int | None = None,
    learning_rate: float | None = None,
    seed: int | None = None,
    resume: bool = False,
) -> DataFrame:
    """Train with a --vocabulary, tune an --encoder's head or fine-tune a checkpoint; defaults to TF-IDF."""
    if sum(map(bool, (vocabulary, encoder, start_from))) > 1:
        raise ValueError("give at most one of --vocabulary, --encoder and --start-from")
    codes = (
        list(read_labels(spark, label_dictionary))
        if label_dictionary
        else SUBJECT_CODES
    )
    data = training.TrainingData(train_path, val_path, text_col, label_col, codes)

    def kwargs(defaults: TrainingSettings) -> dict:
        schedule = {
            "epochs": epochs,
            "steps_per_epoch": steps_per_epoch,
            "batch_size": batch_size,
        }
        settings = _settings(
            defaults, learning_rate=learning_rate, seed=seed, **schedule
        )
        return {"save_folder": save_folder, "settings": settings, "resume": resume}

    if vocabulary:
        training.train_classifier(
            spark,
            data,
            vocabulary,
            max_length=max_length,
            **kwargs(training.LINEAR_SETTINGS),
        )
    elif encoder:
        training.tune_encoder_head(
            spark, data, encoder, **kwargs(training.ENCODER_SETTINGS)
        )
    elif start_from:
        training.finetune_checkpoint(
            spark, data, start_from, **kwargs(training.FINETUNE_SETTINGS)
        )
    else:
        training.train_tfidf_classifier(spark, data, **kwargs(training.TFIDF_SETTINGS))
    return read_history(spark, save_folder)


def evaluate(
    spark: SparkSession,
    *,
    splits: str,
    model: str,
    split: str = VAL,
    text_col: str = "abstract_text",
    label_col: str = "labels",
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Report a saved model's macro precision, recall and F1 on a split."""
    return evaluate_checkpoint(
        spark, splits, model, [split], text_col, label_col, threshold
    )


def compare(
    spark: SparkSession,
    *,
    splits: str,
    model: str,
    rival: str,
    output: str,
    text_col: str = "abstract_text",
    label_col: str = "labels",
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compare a saved model with a challenger (--rival) per label code on the validation and test splits."""
    options = {"text_col": text_col, "label_col": label_col, "threshold": threshold}
    return compare_checkpoints(
        spark, splits, {"model": model, "rival": rival}, output, **options
    ).macro_metrics


def publish(
    spark: SparkSession,
    *,
    splits: str,
    save_folder: str,
    model: str,
    text_col: str = "abstract_text",
    label_col: str = "labels",
) -> DataFrame:
    """Publish the checkpoint from a training run that scores best on the validation split."""
    return publish_best_checkpoint(
        spark, splits, save_folder, model, text_col, label_col
    )


def predict(
    spark: SparkSession,
    *,
    texts: str,
    model: str,
    output: str,
    threshold: float = DEFAULT_THRESHOLD,
    text_col: str = "abstract_text",
    id_col: str = "row_id",
) -> DataFrame:
    """Predict labels for every text in a table."""
    return (
        predict_texts(spark, texts, output, model, threshold, text_col, id_col)
        .groupBy("status")
        .count()
    )


def answer(
    spark: SparkSession,
    *,
    requests: str,
    model: str,
    output: str,
    threshold: float = DEFAULT_THRESHOLD,
    input_format: Literal["parquet", "json", "lines"] = "parquet",
    interval: str | None = None,
) -> DataFrame:
    """Process the prediction requests in a directory; with an --interval such as '10 seconds', keep polling it."""
    options = StreamOptions(input_format, interval=interval)
    start_stream = answer_request_lines if input_format == "lines" else predict_stream
    job = start_stream(spark, requests, output, model, threshold, options)
    return job.result().groupBy("status").count()


def workflow(
    spark: SparkSession,
    *,
    corpus: str,
    vocabulary: str,
    output: str,
    max_length: int = DEFAULT_MAX_LENGTH,
) -> DataFrame:
    """Prepare, train, publish, test and predict end to end, resuming any interrupted run."""
    config = Workflow(corpus, vocabulary, max_length=max_length)
    return (
        corpus_to_predictions(spark, config, output)
        .groupBy("split_name", "best_epoch")
        .count()
    )


def monitor(
    spark: SparkSession,
    *,
    what: Literal[
        "first-copies", "label-counts", "request-status", "predicted-labels", "metrics"
    ],
    watch: str,
    output: str,
    model: str | None = None,
    examples: str | None = None,
    input_format: Literal["parquet", "json", "csv"] = "parquet",
    interval: str | None = None,
) -> DataFrame:
    """Update a table as new files arrive. predicted-labels requires --model; metrics requires --examples."""
    options = StreamOptions(input_format, interval=interval)
    if what == "first-copies":
        job = track_first_copies(spark, watch, output, options=options)
    elif what == "label-counts":
        job = track_label_distribution(spark, watch, output, options)
    elif what == "request-status":
        job = track_request_status(spark, watch, output, options)
    elif what == "predicted-labels" and model:
        job = track_predicted_labels(spark, watch, output, model, options=options)
    elif what == "metrics" and examples:
        job = track_macro_metrics(
            spark.read.parquet(examples), watch, output, options=options
        )
    else:
        raise ValueError("predicted-labels needs --model, and metrics needs --examples")
    return job.result()


def superseded(spark: SparkSession, *, location: str) -> None:
    """Print the directories of a table's superseded versions, one per line. Nothing is deleted."""
    for folder in list_superseded_folders(spark, location):
        print(folder)


def report(
    spark: SparkSession, *, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a built-in query, such as label_distribution, on a directory containing the standard tables."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query {name}; choose from {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, data_dir)
    return write_table(result_df, output, name) if output else result_df


COMMANDS = (
    load,
    profile,
    ingest,
    merge,
    prepare,
    adopt,
    embed,
    train,
    evaluate,
    compare,
    publish,
    predict,
    answer,
    workflow,
    monitor,
    superseded,
    report,
)


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        annotation = parameter.annotation
        type_args = typing.get_args(parameter.annotation)
        if annotation is bool:
            kwargs = {"action": argparse.BooleanOptionalAction}
        elif typing.get_origin(annotation) is Sequence:
            kwargs = {"action": "extend", "nargs": "+"}
        elif typing.get_origin(annotation) is Literal:
            kwargs = {"choices": type_args}
        else:
            kwargs = {"type": type_args[0] if type_args else annotation}
        if parameter.default is parameter.empty:
            kwargs["required"] = True
        elif parameter.default not in (None, ()):
            kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
        parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)


def _config_options(path: str) -> list[str]:
    """Convert the entries of a YAML config file to command-line options."""
    options = []
    for name, value in (yaml.safe_load(Path(path).read_text()) or {}).items():
        name = name.replace("_", "-")
        options.append(
            f"--{'' if value else 'no-'}{name}"
            if isinstance(value, bool)
            else f"--{name}={value}"
        )
    return options


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show its result, if any."""
    common = argparse.ArgumentParser(add_help=False, allow_abbrev=False)
    common.add_argument(
        "--config", help="a YAML file with values for the other options"
    )
    parser = argparse.ArgumentParser(
        prog="tagloom", description="Multi-label text classification on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for cmd in COMMANDS:
        subparser = commands.add_parser(
            cmd.__name__, help=cmd.__doc__, description=cmd.__doc__, parents=[common]
        )
        subparser.set_defaults(command=cmd)
        _add_options(subparser, cmd)

    known_args, remaining_args = common.parse_known_args(argv)
    if known_args.config:
        remaining_args[1:1] = _config_options(known_args.config)
    options = {
        name: value
        for name, value in vars(parser.parse_args(remaining_args)).items()
        if value is not None
    }

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tagloom").setLevel(logging.INFO)
    result_df = options.pop("command")(build_session(), **options)
    if result_df is not None:
        result_df.show(50, truncate=60)
