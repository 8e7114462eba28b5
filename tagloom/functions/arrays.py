"""Generator expressions that prevent expensive columns from being evaluated twice.

Predicate pushdown inlines the expression of every column a filter references. This includes the
array size filter that Spark infers before exploding a plain column reference.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, posexplode


def explode_unfiltered(array: Column | str) -> Column:
    """Like ``explode``, but wrap the array in an expression so that Spark does not infer a filter."""
    return explode(coalesce(array, F.array()))


def posexplode_unfiltered(array: Column | str) -> Column:
    """Like ``posexplode``, but wrap the array in an expression so that Spark does not infer a filter."""
    return posexplode(coalesce(array, F.array()))


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator to block predicate pushdown on the result."""
    return explode(F.array(value))
