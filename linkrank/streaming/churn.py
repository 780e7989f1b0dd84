"""Links added and removed per day, kept right while revisions arrive late.

A late revision counts on the day it was made, and changes what the page's next
revision added and removed. So each batch works out the days of the pages it
touches with and without its revisions, and stores the differences. No other
page is read again, and nothing that is stored is written again: a day's counts
are the sum of its differences.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.operators import revisions as rev
from linkrank.session import join_path
from linkrank.sources.folders import VersionedTable
from linkrank.streaming.revisions import EDIT_SCHEMA


class LinkChurn:
    """The revisions seen so far, without their texts, and the differences they made to each day."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.revisions = VersionedTable(spark, join_path(root, "revisions"))
        self.changes = VersionedTable(spark, join_path(root, "changes"))

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Add a batch; one that Spark repeats after a failure changes nothing."""
        new = self.revisions.write(batch_id, rev.revision_targets(batch))
        seen = self.revisions.every(before=batch_id)
        if seen is None:
            self.changes.write(batch_id, rev.daily_changes(new))
            return
        earlier = (seen.join(new.select("title").distinct(), "title", "left_semi").distinct()
                   .persist(StorageLevel.MEMORY_AND_DISK))
        before = rev.daily_changes(earlier).select("day", (-F.col("added")).alias("added"), (-F.col("removed")).alias("removed"))
        after = rev.daily_changes(earlier.unionByName(new).distinct())
        self.changes.write(batch_id, after.unionByName(before).groupBy("day").agg(
            F.sum("added").alias("added"), F.sum("removed").alias("removed")))
        earlier.unpersist()

    def per_day(self) -> DataFrame:
        """(day, added, removed) over all revisions so far."""
        changes = self.changes.every()
        if changes is None:
            return self.spark.createDataFrame([], "day date, added bigint, removed bigint")
        return changes.groupBy("day").agg(F.sum("added").alias("added"), F.sum("removed").alias("removed"))


def start_churn_stream(spark: SparkSession, source_dir: str, churn: LinkChurn, checkpoint_dir: str,
                       files_per_batch: int = 1, available_now: bool = False) -> StreamingQuery:
    """Count the revisions in files that land in ``source_dir``; a restart goes on with the first new file."""
    edits = (spark.readStream.schema(EDIT_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
             .option("recursiveFileLookup", "true").parquet(source_dir))
    writer = edits.writeStream.foreachBatch(churn.merge_batch).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
