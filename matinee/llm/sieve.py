"""A Bloom filter built from DataFrame functions that drops most unmatched rows before a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 20


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose join key may be in `keys_df`; an exact join must remove false positives.

    The keys are aggregated into a blocked Bloom filter of at most `SLOTS` 64-bit words regardless
    of key count, so it is always safe to broadcast. The false positive rate is about 5% with ten
    million keys.
    """
    bloom = keys_df.groupBy(_slot(key).alias("_slot")).agg(
        F.bit_or(_bloom_mask(key)).alias("_word")
    )
    missing_bits = _bloom_mask(key).bitwiseAND(F.bitwise_not("_word"))
    might_contain = (_slot(key) == F.col("_slot")) & (missing_bits == 0)
    return df.join(F.broadcast(bloom), might_contain, "left_semi")


def _slot(key: str) -> Column:
    return F.xxhash64(key).bitwiseAND(SLOTS - 1)


def _bloom_mask(key: str) -> Column:
    def bit_mask(shift: int) -> Column:
        bit_index = F.shiftright(F.xxhash64(key), shift).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)

    return bit_mask(40).bitwiseOR(bit_mask(46)).bitwiseOR(bit_mask(52))
