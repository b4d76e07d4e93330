"""Pre-filter rows with a Bloom filter so that only candidate matches need a shuffle."""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# Maximum filter size in 64-bit words, regardless of the number of keys.
FILTER_WORDS = 1 << 20

# With this many keys, the false positive rate is about 3%.
KEYS_PER_FILTER = 8 * FILTER_WORDS

_BITS_PER_KEY = 4


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches.

    The keys go into a blocked Bloom filter, which is broadcast, so ``rows`` are not shuffled.
    """
    bloom_filter, condition = _build_bloom_filter(keys)
    return rows.join(bloom_filter, condition, "left_semi"), rows.join(
        bloom_filter, condition, "left_anti"
    )


def flag_key_matches(rows: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Flag possible matches in ``flag_col``; a single-scan alternative to :func:`split_by_keys`."""
    bloom_filter, condition = _build_bloom_filter(keys)
    flagged = rows.join(bloom_filter, condition, "left").withColumn(
        flag_col, col("_word").isNotNull()
    )
    return flagged.drop(*bloom_filter.columns)


def _build_bloom_filter(keys: DataFrame) -> tuple[DataFrame, Column]:
    """Return the filter's words and a join condition that matches at most one word per row."""
    key_hash = xxhash64(*keys.columns)
    word_idx = shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % FILTER_WORDS
    mask = lit(0).cast("bigint")
    for i in range(_BITS_PER_KEY):
        bit_idx = shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_idx)
        )
    bloom_filter = broadcast(
        keys.groupBy(word_idx.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    condition = (word_idx == col("_word")) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return bloom_filter, condition


def group_partitions_for_filter(keys_per_partition: Mapping) -> Iterator[list]:
    """Yield sorted partitions in batches whose combined key count is sized for one filter."""
    batch, num_keys = [], 0
    for partition, count in sorted(keys_per_partition.items()):
        if batch and num_keys + count > KEYS_PER_FILTER:
            yield batch
            batch, num_keys = [], 0
        batch.append(partition)
        num_keys += count
    if batch:
        yield batch
