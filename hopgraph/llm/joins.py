"""Join results back to documents while shuffling as little text as possible."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopgraph.plans.materialize import Materialized
from hopgraph.plans.sizes import broadcast_limit

_BYTES_PER_WORD = 24
_BITS_PER_KEY = 3
# Above this many keys per 64-bit word, most rows pass the Bloom filter as false positives.
_MAX_KEYS_PER_WORD = 12


def join_as_struct(
    df: DataFrame,
    lookup: Materialized,
    keys: Mapping[str, Column],
    how: str = "inner",
    name: str = "found",
    *,
    rare: bool = True,
) -> DataFrame:
    """Join the large rows of ``df`` to a lookup table, adding its columns as the struct ``name``.

    The table is broadcast if its measured size is small. Otherwise, a Bloom filter sized to the
    broadcast limit selects the rows to shuffle. If the filter would saturate, all are shuffled.

    Args:
        keys: maps each join key of the table to its expression in ``df``. The first is an ID.
        how: ``inner``, ``left`` or ``anti``.
        rare: false if most rows have a match, in which case a filter would only add a second scan.
    """
    condition = reduce(
        operator.and_, (F.col(name)[key] == value for key, value in keys.items())
    )
    lookup_df = hint_build_side(
        lookup.subset(lookup.df.select(F.struct("*").alias(name)))
    )
    n_words = broadcast_limit(df.sparkSession) // _BYTES_PER_WORD
    if lookup.small or not rare or lookup.rows >= _MAX_KEYS_PER_WORD * n_words:
        return df.join(lookup_df, condition, how)

    key, value = next(iter(keys.items()))
    (word, mask), (probe_word, probe_mask) = _bloom_word_and_mask(
        F.col(key), n_words
    ), _bloom_word_and_mask(value, n_words)
    words_df = lookup.df.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("bits"))
    bloom_df = F.broadcast(words_df.select(F.struct("*").alias(name)))
    might_contain = (F.col(name).word == probe_word) & (
        F.col(name).bits.bitwiseAND(probe_mask) == probe_mask
    )
    joined_df = df.join(bloom_df, might_contain, "semi").join(lookup_df, condition, how)
    if how == "inner":
        return joined_df
    unmatched_df = df.join(bloom_df, might_contain, "anti")
    return joined_df.union(
        unmatched_df if how == "anti" else unmatched_df.withColumn(name, F.lit(None))
    )


def hint_build_side(table: Materialized) -> DataFrame:
    """Hint a table as the build side of a hash join, to avoid sorting the large probe-side rows."""
    return table.hinted() if table.small else table.df.hint("shuffle_hash")


def _bloom_word_and_mask(key: Column, n_words: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for an ID."""
    word_hash, *bit_hashes = (
        F.xxhash64(key.cast("bigint"), F.lit(n)) for n in range(_BITS_PER_KEY + 1)
    )
    one = F.lit(1).cast("bigint")
    bits = (
        F.call_function("shiftleft", one, F.pmod(h, 64).cast("int")) for h in bit_hashes
    )
    return F.pmod(word_hash, n_words), reduce(
        lambda left, right: left.bitwiseOR(right), bits
    )
