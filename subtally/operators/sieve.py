"""Bloom filter pruning of a large table by the keys of a batch, without shuffling the table.

A batch of a million records matches a small fraction of a stored table but has too many keys to
broadcast, so a join would shuffle the whole table. Instead, the keys are added to a blocked Bloom
filter (Putze, Sanders and Singler, 2007): each key sets three bits in one of a fixed number of
64-bit words. The filter is small enough to broadcast for any batch size, and is applied during the
table scan.
"""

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
    shiftright,
    xxhash64,
)

from subtally.operators.joins import fits_broadcast
from subtally.operators.skew import align_key_types

# Maximum number of words (one row each) in a filter. The default takes up to 40 MB and has a false
# positive rate of about 1 in 70 for five million keys. Affects performance only, never results.
BLOOM_FILTER_WORDS_SETTING = "spark.subtally.sieveWords"
DEFAULT_BLOOM_FILTER_WORDS = 2**20

# Offsets in the key hash that the bit positions are read from; the low bits select the word.
_BIT_OFFSETS = (40, 48, 56)


def apply_bloom_filter(
    table_df: DataFrame, batch_df: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the rows of ``table_df`` whose key may occur in ``batch_df``.

    The result includes false positives, so follow it with an exact join. Rows with the same key
    are kept or dropped together, and null is treated as a regular key. The false positive rate
    grows with the batch, until the join costs as much as it would without the filter. A table that
    is small enough to broadcast is returned unfiltered.
    """
    candidates_df, _ = split_by_bloom_filter(table_df, batch_df, on)
    return candidates_df


def split_by_bloom_filter(
    table_df: DataFrame, batch_df: DataFrame, on: str | Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a table into candidate matches (see ``apply_bloom_filter``) and definite non-matches.

    To rewrite a table, update the candidates and union the rest unchanged. The split costs two
    scans but no shuffle of the table.
    """
    if fits_broadcast(table_df):
        return table_df, table_df.where(lit(False))
    keys = [on] if isinstance(on, str) else on
    num_words = int(
        table_df.sparkSession.conf.get(
            BLOOM_FILTER_WORDS_SETTING, str(DEFAULT_BLOOM_FILTER_WORDS)
        )
    )
    aligned_batch_df = align_key_types(batch_df, table_df, keys)
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, num_words)
    bit_mask = _bloom_bit_mask(key_hash)
    bloom_df = broadcast(
        aligned_batch_df.groupBy(word_index.alias("_word")).agg(
            bitwise_not(bit_or(bit_mask)).alias("_unset")
        )
    )
    might_contain = (word_index == col("_word")) & (
        bit_mask.bitwiseAND(col("_unset")) == 0
    )
    return table_df.join(bloom_df, might_contain, "left_semi"), table_df.join(
        bloom_df, might_contain, "left_anti"
    )


def _bloom_bit_mask(key_hash: Column) -> Column:
    one = lit(1).cast("long")
    positions = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _BIT_OFFSETS
    )
    single_bit_masks = (
        call_function("shiftleft", one, position) for position in positions
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), single_bit_masks)
