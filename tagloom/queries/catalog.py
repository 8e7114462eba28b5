"""Catalog of the available queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagloom.queries import (
    corpus,
    deliveries,
    labels,
    runs,
    scoring,
    splits,
    streams,
    texts,
    training,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (
            corpus,
            deliveries,
            labels,
            runs,
            scoring,
            splits,
            streams,
            texts,
            training,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
