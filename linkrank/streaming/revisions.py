"""Keep the current wiki up to date from a stream of page revisions.

Revision files (Parquet, columns of ``EDIT_SCHEMA``) land in a folder. A
Structured Streaming query picks them up, and ``foreachBatch`` merges each
batch into the current-pages table:

* a page's row is replaced only by a newer revision (rev_time, then
  edit_id), so late events are applied in rev_time order whatever their
  arrival, and repeated deliveries change nothing; no event is dropped for
  being late;
* a deletion is stored as a tombstone (null wikitext), hiding the page
  until a newer revision arrives;
* every merged batch is committed as a new version of the table (see
  ``VersionedTable``); a batch that Spark replays after a failure finds its
  version already committed and is not applied twice.

Stream progress lives in the query's checkpoint location, so a restarted
query resumes with the first unprocessed file. Optional publishers derive
further tables from each new version: the link graph of the current
pages, their in-link counts and the latest rank report.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.jobs.revisions import current_graph
from linkrank.operators import graph as g
from linkrank.operators import revisions as rev
from linkrank.plans.ranking import final_report
from linkrank.session import join_path
from linkrank.sources.folders import VersionedTable

EDIT_SCHEMA = ("edit_id bigint, title string, rev_time timestamp, arrived_at timestamp, "
               "wikitext string")

Publisher = Callable[[SparkSession, int, DataFrame], None]


class CurrentWiki:
    """The tables a revision stream maintains under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.pages = VersionedTable(spark, join_path(self.root, "pages"))
        self.edges = VersionedTable(spark, join_path(self.root, "edges"))
        self.inlinks = VersionedTable(spark, join_path(self.root, "inlink_counts"))
        self.report = VersionedTable(spark, join_path(self.root, "report"))

    def current_pages(self) -> DataFrame:
        """Live pages of the newest version (title, edit_id, rev_time, wikitext)."""
        _, table = self.pages.latest()
        if table is None:
            return self.spark.createDataFrame([], rev.TABLE_SCHEMA)
        return rev.live(table)

    def latest(self, table: VersionedTable, schema: str) -> DataFrame:
        _, df = table.latest()
        return df if df is not None else self.spark.createDataFrame([], schema)

    # Publishers: each derives one table from the live pages of a version.

    def publish_edges(self, spark: SparkSession, version: int, pages: DataFrame) -> None:
        _, edges, _ = current_graph(pages)
        self.edges.write(version, edges.select("src", "dst"))

    def publish_inlink_counts(self, spark: SparkSession, version: int,
                              pages: DataFrame) -> None:
        titles, edges, _ = current_graph(pages)
        self.inlinks.write(version, g.in_degrees(edges, titles)
                           .select("title", F.col("in_degree").alias("in_links")))

    def publish_report(self, spark: SparkSession, version: int, pages: DataFrame) -> None:
        titles, edges, n = current_graph(pages)
        self.report.write(version, final_report(titles, edges, n=n))

    def merge_batch(self, publishers: Sequence[Publisher] = ()) -> Callable[[DataFrame, int], None]:
        """The ``foreachBatch`` function: merge, commit, publish."""

        def run(batch: DataFrame, batch_id: int) -> None:
            _, current = self.pages.latest(before=batch_id)
            merged = rev.merge_latest(current, rev.latest_per_page(batch))
            table = self.pages.write(batch_id, merged)
            for publish in publishers:
                publish(self.spark, batch_id, rev.live(table))

        return run


def start_revision_stream(spark: SparkSession, source_dir: str, wiki: CurrentWiki,
                          checkpoint_dir: str, publishers: Sequence[Publisher] = (),
                          files_per_batch: int = 1, available_now: bool = False,
                          name: str | None = None) -> StreamingQuery:
    """Start the stream from ``source_dir`` into ``wiki``'s tables.

    ``available_now=True`` processes everything that has arrived and stops
    (a scheduled catch-up run); otherwise the query keeps running.
    """
    edits = (spark.readStream.schema(EDIT_SCHEMA)
             .option("maxFilesPerTrigger", files_per_batch)
             .option("recursiveFileLookup", "true")
             .parquet(source_dir))
    writer = (edits.writeStream.foreachBatch(wiki.merge_batch(publishers))
              .option("checkpointLocation", checkpoint_dir))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
