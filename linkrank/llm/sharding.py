"""Deal rows into shards by jump consistent hashing.

A row's key alone decides its shard, without a table of shards. When a shard
is appended, the rows that change place all go into the new one, and they are
no more than its fair share. Everything is Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.order import ordered_positions

#: Multiplier of the published method's random numbers (64-bit, increment 1).
_MULTIPLIER = 2862933555777941757
#: Jumps of one key. Their mean is the logarithm of the shard count; more than this never happen.
_MOST_JUMPS = 128


def _low_product(x: Column, factor: int) -> Column:
    """``x * factor`` for numbers below 2**32, right in its lowest 32 bits and below 2**49."""
    return x * F.lit(factor & 0xFFFF) + F.shiftleft((x * F.lit(factor >> 16)).bitwiseAND(F.lit(0xFFFF)), 16)


def _next_random(x: Column) -> Column:
    """``x * _MULTIPLIER + 1`` modulo 2**64, in parts, as SQL arithmetic rejects overflow."""
    high, low = _MULTIPLIER >> 32, _MULTIPLIER & 0xFFFFFFFF
    x_high, x_low = F.shiftrightunsigned(x, 32), x.bitwiseAND(F.lit(0xFFFFFFFF))
    first = x_low * F.lit(low & 0xFFFF) + F.lit(1)
    second = F.shiftright(first, 16) + x_low * F.lit(low >> 16)
    upper = F.shiftright(second, 16) + _low_product(x_low, high) + _low_product(x_high, low)
    lower = F.shiftleft(second.bitwiseAND(F.lit(0xFFFF)), 16).bitwiseOR(first.bitwiseAND(F.lit(0xFFFF)))
    return F.shiftleft(upper, 32).bitwiseOR(lower)


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards - 1``, of a 64-bit ``key``."""
    if shards < 1:
        raise ValueError("there must be a shard")

    def jump(state: Column, _: Column) -> Column:
        random = _next_random(state["random"])
        return F.when(state["next"] < shards, F.struct(
            random.alias("random"), state["next"].alias("shard"),
            F.floor((state["next"] + 1).cast("double")
                    * (F.lit(float(1 << 31)) / (F.shiftrightunsigned(random, 33) + 1).cast("double"))).alias("next"),
        )).otherwise(state)

    start = F.struct(key.cast("long").alias("random"), F.lit(0).cast("long").alias("shard"),
                     F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, _MOST_JUMPS))), start, jump,
                       lambda end: end["shard"].cast("int"))


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """``rows`` with ``shard``, ``slot`` (gapless from 0 in each shard) and ``grown_shard``.

    ``grown_shard`` is the shard after one more is appended. Equal keys share a
    shard, null keys too. Slots come from a sort spread over many tasks, so one
    large shard is no single task's work. Columns with the new names are replaced.
    """
    hashed = F.xxhash64(F.col(key).cast("string"))
    dealt = rows.drop("shard", "slot", "grown_shard").withColumns({
        "shard": jump_shard(hashed, shards), "grown_shard": jump_shard(hashed, shards + 1),
        "_row": F.monotonically_increasing_id()})
    placed = ordered_positions(dealt, [F.col("shard"), F.col("_row")], "_position")
    starts = placed.groupBy("shard").agg(F.min("_position").alias("_start"))  # one row for each shard
    return (placed.join(F.broadcast(starts), "shard")
            .withColumn("slot", F.col("_position") - F.col("_start"))
            .select(*[c for c in rows.columns if c.lower() not in ("shard", "slot", "grown_shard")],
                    "shard", "slot", "grown_shard"))
