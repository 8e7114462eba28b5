"""Apply a saved model to a table, using a broadcast or a join depending on the model's size."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tagloom.models.encoder import EncoderModel
from tagloom.operators.scoring import with_joined_logits, with_logits
from tagloom.runtime import Scratch, TooLargeError
from tagloom.sources.checkpoints import (
    ModelLocation,
    load_model,
    load_tokenizer,
    resolve_weight_table,
)

logger = logging.getLogger(__name__)


class Scorer:
    """Score with a saved model by broadcasting it, or by joining its weight table to the tokens if it is too large.

    The size is checked on the executors first, so a large model's weights are never collected to the driver.
    """

    def __init__(self, spark: SparkSession, location: ModelLocation):
        try:
            self.model = load_model(spark, location)
            self.codes = self.model.codes
        except TooLargeError:
            if not (epoch := resolve_weight_table(spark, location)):
                raise
            logger.info(
                "%s is too large to broadcast and is applied by a join", location
            )
            table = epoch.run
            self.model = None
            self.codes = table.codes
            tokenizer = load_tokenizer(spark, table.vocabulary_path)
            self._joined = (
                table.read(spark, epoch.number),
                tokenizer,
                table.codes,
                table.max_length,
            )
        if isinstance(self.model, EncoderModel) and not self.codes:
            raise ValueError(f"{location} holds an encoder without a classifier")

    def apply(
        self,
        df: DataFrame,
        id_col: str,
        text_col: str,
        count_tokens: bool = False,
        scratch: Scratch | None = None,
    ) -> DataFrame:
        """Add ``logits`` and optionally the untruncated ``n_tokens``. Rows with the same id must have the same text."""
        if self.model:
            return with_logits(df, self.model, text_col, count_tokens)
        return with_joined_logits(
            df, *self._joined, id_col, text_col, count_tokens, scratch
        )


def apply_model(
    df: DataFrame,
    location: ModelLocation,
    id_col: str,
    text_col: str = "abstract_text",
    count_tokens: bool = False,
) -> tuple[DataFrame, Sequence[str]]:
    """Score a single table with ``Scorer.apply`` and return it with the model's codes in logit order."""
    scorer = Scorer(df.sparkSession, location)
    return scorer.apply(df, id_col, text_col, count_tokens), scorer.codes
