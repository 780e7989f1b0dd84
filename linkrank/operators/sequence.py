"""The previous row within a key, without sending a whole key to one task.

``lag()`` over ``Window.partitionBy(key)`` sorts and buffers every row of a
key in a single task; a page edited millions of times would stall a job.
Here rows are range-partitioned on (key, order...), so a hot key spreads
over many consecutive partitions. Each partition computes ``lag`` within
its own slice of each key, and a table of the last row of every partition
(one row per partition) supplies the predecessor of the first row of a
slice whose key continues from an earlier partition.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, key: str, order: list[str], carry: list[str],
                  prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for every ``c`` in ``carry``: the value of the row
    just before in the same ``key`` by ``order`` (null for the first row).

    ``order`` must be unique within a key for the result to be defined.
    """
    sort_cols = [F.col(key)] + [F.col(c) for c in order]
    tagged = (df.repartitionByRange(*sort_cols)
              .withColumn("_slice", F.spark_partition_id())
              .persist(StorageLevel.MEMORY_AND_DISK))
    within = Window.partitionBy("_slice", key).orderBy(*[F.col(c) for c in order])
    local = tagged.select(
        "*",
        F.row_number().over(within).alias("_nth"),
        *[F.lag(c).over(within).alias(prefix + c) for c in carry])
    # Last row of every slice: one row per partition.
    last = (tagged.groupBy("_slice")
            .agg(F.max_by(F.struct(key, *carry), F.struct(key, *order)).alias("_last")))
    # The last row of the nearest earlier non-empty slice; bounded by the
    # number of partitions, so a single-task window is fine here.
    before = last.select("_slice", F.lag("_last").over(Window.orderBy("_slice")).alias("_before"))
    joined = local.join(F.broadcast(before), "_slice", "left")
    continues = (F.col("_nth") == 1) & (F.col("_before." + key) == F.col(key))
    fixed = [F.when(continues, F.col("_before." + c)).otherwise(F.col(prefix + c)).alias(prefix + c)
             for c in carry]
    keep = [c for c in df.columns]
    return joined.select(*keep, *fixed)
