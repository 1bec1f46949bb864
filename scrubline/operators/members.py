"""A small stand-in for a large set of ids, to keep rows that can't belong to them from being moved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits that stand for a set of ids when it is sent to all executors, as 32 MB at most.
ID_BITS = 1 << 28


def id_bitmap(ids: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """A bitmap of the hashed ids in column `key`, to broadcast, and the condition to join another table with it.

    Rows of the other table that meet the condition may be among the ids; all others are not.
    """
    place = F.xxhash64(key).bitwiseAND(F.lit(ID_BITS - 1))  # never null, so that no filter for nulls sets this use of the ids apart from others
    block, bit = F.shiftright(place, 15), place.bitwiseAND(32767)
    bitmap = ids.select(block.alias("_block"), bit.alias("_bit")).groupBy("_block").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.getbit(byte, (bit % 8).cast("int")) == 1
    return F.broadcast(bitmap), (block == F.col("_block")) & held
