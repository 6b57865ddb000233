"""Bloom filter for pruning rows that cannot match a lookup table, without a join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    collect_list,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

MAX_WORDS = 2**20

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def might_match(
    keys_df: DataFrame, *values: Column | str, n_keys: int | None = None
) -> Column:
    """Build a Bloom filter predicate that is true wherever ``values`` match a row of ``keys_df``.

    ``values`` default to the column names of ``keys_df`` and must have the same types as those
    columns. The filter is capped at ``MAX_WORDS`` longs (8 MB). The false positive rate is about
    0.5% and rises beyond four million keys, which affects performance but not correctness.
    ``keys_df`` is scanned twice, or once if its row count is passed as ``n_keys``.
    """
    n_words = min(
        (keys_df.count() if n_keys is None else n_keys) // _KEYS_PER_WORD + 1, MAX_WORDS
    )
    zero_words_df = (
        keys_df.sparkSession.range(n_words, numPartitions=1)
        .toDF("word")
        .withColumn("bits", lit(0).cast("long"))
    )
    words_df = (
        zero_words_df.union(
            keys_df.select(*_word_index_and_mask(keys_df.columns, n_words))
        )
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
    )
    bitset = words_df.agg(
        sort_array(collect_list(struct("word", "bits")))["bits"]
    ).scalar()
    word_index, mask = _word_index_and_mask(values or keys_df.columns, n_words)
    return get(bitset, word_index.cast("int")).bitwiseAND(mask) == mask


def is_within_capacity(n_keys: int) -> bool:
    """Return whether a filter can hold ``n_keys`` keys at a false positive rate of about 0.5%."""
    return n_keys <= MAX_WORDS * _KEYS_PER_WORD


def _word_index_and_mask(
    key: list[Column | str], n_words: int
) -> tuple[Column, Column]:
    """Hash a key to a word index in the filter and the bit mask to set in that word."""
    key_hash = xxhash64(*key)
    mask = lit(0).cast("long")
    for i in range(_BITS_PER_KEY):
        shift = shiftrightunsigned(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), shift))
    return pmod(key_hash, lit(n_words)), mask
