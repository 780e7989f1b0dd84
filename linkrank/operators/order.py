"""Global ordering with positions, without funnelling rows into one task.

``row_number()`` over a window without ``PARTITION BY`` moves every row into
a single task. Here the rows are range-partitioned and sorted in parallel;
each sorted partition numbers its rows locally, and a table with one row per
partition (bounded by the partition count) turns local numbers into global
1-based positions.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id: partition index << 33 | row index


def ordered_positions(df: DataFrame, order: list[Column], name: str = "position",
                      partitions: int | None = None) -> DataFrame:
    """``df`` with a 1-based ``name`` column following ``order``.

    ``order`` must be a total order over the rows (end it with a unique
    column) for positions to be reproducible. The result is not sorted;
    sort by ``name`` when writing.
    """
    ranged = df.repartitionByRange(partitions, *order) if partitions \
        else df.repartitionByRange(*order)
    tagged = (ranged.sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
              .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: a single-task window here is bounded by the partition count.
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")
                             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_rows")).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local") + F.lit(1)).cast("long"))
            .drop("_mid", "_part", "_local", "_offset"))


def shared_positions(df: DataFrame, group: str, value: str, tie: str, tolerance: float) -> DataFrame:
    """``df`` with ``position``: 1 plus the rows of the same ``group`` with a greater ``value``.

    A value less than ``tolerance`` below the one before it, relative to that
    one, shares its position. ``tie`` is unique within a group and lets equal
    values spread over tasks. No value is null, and there are few groups.
    """
    order = [F.col(group), F.col(value).desc(), F.col(tie)]
    rows = (df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
            .persist(StorageLevel.MEMORY_AND_DISK))
    within, parts = Window.partitionBy("_part").orderBy(*order), Window.orderBy("_part")
    last = F.max_by(F.struct(group, value), F.struct(group, -F.col(value), tie))
    # Tables with one row per partition tell where each begins and what stood before it.
    before = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), last.alias("_last")).select(
        "_part", (F.sum("_rows").over(parts) - F.col("_rows")).alias("_offset"), F.lag("_last").over(parts).alias("_before"))
    numbered = rows.withColumn("_nth", F.row_number().over(within)) \
        .withColumn("_previous", F.lag(F.struct(group, value)).over(within)).join(F.broadcast(before), "_part")
    previous = F.coalesce("_previous", "_before")
    shares = (previous[group] == F.col(group)) & (previous[value] - F.col(value) < tolerance * previous[value])
    place = F.col("_offset") + F.col("_nth")
    begun = numbered.withColumn("_begins", F.when(~F.coalesce(shares, F.lit(False)), place))
    carried = begun.groupBy("_part").agg(F.max("_begins").alias("_most")).select(
        "_part", F.max("_most").over(parts.rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"))
    first = df.groupBy(group).agg(F.count(F.lit(1)).alias("_size")).select(
        F.col(group), (F.sum("_size").over(Window.orderBy(group)) - F.col("_size")).alias("_skipped"))
    return (begun.withColumn("_begun", F.max("_begins").over(within)).join(F.broadcast(carried), "_part")
            .join(F.broadcast(first), group)
            .select(*df.columns, (F.coalesce("_begun", "_carried") - F.col("_skipped")).cast("long").alias("position")))
