"""A blocked Bloom filter held as a small table, built and probed with DataFrame operations.

A key sets one bit in each of the four 64-bit words of a single block, so a probe looks at one row. The table has at
most ``blocks`` rows of 40 bytes whatever the number of keys, which is why it may be broadcast; more keys than it was
sized for only raise the rate of false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2 ** 16 blocks of 256 bits: 2.6 MB to broadcast. At 16 bits a key that serves a million keys with few false positives.
MAX_BLOCKS = 1 << 16
_WORDS = 4


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit("block")), F.lit(blocks)).cast("int")


def _bit(key: Column, word: int) -> Column:
    """A 64-bit mask with one bit set, chosen by the key's hash; each word takes six other bits of it."""
    place = F.shiftrightunsigned(F.xxhash64(key, F.lit("bits")), 6 * word).bitwiseAND(F.lit(63)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def build_filter(keys: DataFrame, key: str, blocks: int = MAX_BLOCKS) -> DataFrame:
    """The filter of all values in column ``key``: rows ``(block, w0..w3)``, one for each block that a key touches."""
    return keys.groupBy(_block(F.col(key), blocks).alias("__block")).agg(
        *(F.bit_or(_bit(F.col(key), i)).alias(f"__w{i}") for i in range(_WORDS))
    )


def flag_possible(rows: DataFrame, key: str, bloom: DataFrame, flag: str, blocks: int = MAX_BLOCKS) -> DataFrame:
    """``rows`` with a boolean column ``flag``: false only where the value of ``key`` is certainly not in the filter."""
    names = rows.columns
    hit = F.col("__w0").isNotNull()
    for i in range(_WORDS):
        hit = hit & (F.col(f"__w{i}").bitwiseAND(_bit(F.col(key), i)) != 0)
    probed = rows.withColumn("__block", _block(F.col(key), blocks)).join(F.broadcast(bloom), "__block", "left")
    return probed.select(*names, F.coalesce(hit, F.lit(False)).alias(flag))
