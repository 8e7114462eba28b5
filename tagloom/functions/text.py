"""Column expressions for text hashing and length statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, length, lit, regexp_count, sha2, unhex

_WORD = r"(?U)[^\s\x1c-\x1f]+"


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of a text, for use as a grouping or join key.

    The result is never null: null texts map to an empty digest, so they match each other in equi-joins.
    """
    return coalesce(unhex(sha2(text, 256)), lit(b""))


def char_count(text: Column | str) -> Column:
    """Count Unicode code points, without trimming or normalizing."""
    return length(text)


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words, matching ``len(text.split())``."""
    return regexp_count(text, lit(_WORD))
