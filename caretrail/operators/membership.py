"""Telling most rows whose key isn't in another table, without moving any row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits that keys are hashed to; 8 MB.
KEY_BITS = 1 << 26


def part_by_keys(rows: DataFrame, column: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` whose ``column`` may be in the only column of ``keys``, and those where it surely isn't.

    The keys are hashed to a bitmap of ``KEY_BITS`` bits that every task gets, whatever their number, so no row is
    shuffled. A NULL is a key like any other. The first part has a few rows too many: as many in a hundred as
    there are bits set in a hundred.
    """
    bit = lambda key: F.pmod(F.xxhash64(key), F.lit(KEY_BITS)) + 1
    key, place = bit(keys.columns[0]), F.bitmap_bit_position(bit(column))
    bitmap = keys.groupBy(F.bitmap_bucket_number(key).alias("key_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(key)).alias("key_bits"))
    byte = F.conv(F.hex(F.substring("key_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = (F.bitmap_bucket_number(bit(column)) == F.col("key_bucket")) & (F.getbit(byte, (place % 8).cast("int")) == 1)
    return tuple(rows.join(F.broadcast(bitmap), is_set, how) for how in ("left_semi", "left_anti"))
