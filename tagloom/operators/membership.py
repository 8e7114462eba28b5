"""Prefiltering of a large table to the rows that may match a smaller one, before either is shuffled.

This is a register-blocked Bloom filter (Putze, Sanders and Singler, 2007): each key sets a few bits in one of a fixed
number of 64-bit words. It is built with a regular aggregation and probed with a broadcast join, so both steps use
whole-stage codegen. All-zero words are omitted, so a filter over a few keys is both tiny and nearly exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

# Upper bound on the number of broadcast rows. With 8 million keys, the false positive rate is 1 in 250.
BLOOM_FILTER_WORDS = 1 << 21

_BITS_PER_KEY = 6


def apply_bloom_filter(
    probe_df: DataFrame,
    build_df: DataFrame,
    join_keys: Sequence[str],
    n_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Filter ``probe_df``, without shuffling it, to rows whose keys occur in ``build_df``, plus a few false positives.

    The join keys must have the same types on both sides. There are no false negatives regardless of the number of
    keys; only the false positive rate grows as the filter saturates.
    """
    word_idx = pmod(xxhash64(*join_keys), lit(n_words))
    bit_hash = xxhash64(lit("bits"), *join_keys)
    bit_positions = (
        shiftrightunsigned(bit_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    key_mask = reduce(
        Column.bitwiseOR,
        (
            call_function("shiftleft", lit(1).cast("bigint"), pos)
            for pos in bit_positions
        ),
    )
    filter_df = build_df.groupBy(word_idx.alias("filter_word")).agg(
        bit_or(key_mask).alias("filter_bits")
    )
    might_contain = (word_idx == col("filter_word")) & (
        key_mask.bitwiseAND(bitwise_not("filter_bits")) == 0
    )
    return probe_df.join(broadcast(filter_df), might_contain, "left_semi")


def bloom_anti_join(
    incoming_df: DataFrame, existing_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Anti-join a small ``incoming_df`` (read twice) with a large ``existing_df``, prefiltered to avoid a full shuffle."""
    return incoming_df.join(
        apply_bloom_filter(existing_df, incoming_df, join_keys),
        list(join_keys),
        "left_anti",
    )
