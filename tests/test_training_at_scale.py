"""Test that training produces the same model regardless of batch partitioning or weight sharding."""

from dataclasses import replace

import numpy as np
import pytest
from tagloom.plans.evaluate import evaluate_checkpoint, publish_best_checkpoint
from tagloom.queries import training
from tests.helpers import assert_same_table
from tests.test_training import compute_val_metrics


def test_sharded_classifier_matches_unsharded_first_epoch(spark, small_dir):
    first_epoch = (
        training.train_classifier(spark, small_dir).where("epoch = 1").drop("epoch")
    )
    assert_same_table(training.train_sharded_classifier(spark, small_dir), first_epoch)


def test_minibatch_training_exceeds_auc_and_f1_thresholds_in_two_epochs(
    spark, large_dir
):
    auc, f1 = compute_val_metrics(
        training.train_in_batches(spark, large_dir).toPandas().query("epoch == 2"),
        large_dir,
    )
    assert auc > 0.9 and f1 > 0.7
