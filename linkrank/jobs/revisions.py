"""Jobs over page revisions (table ``page_edits``)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import graph as g
from linkrank.operators import merge, refresh
from linkrank.operators import revisions as rev
from linkrank.operators import skew
from linkrank.plans.ranking import final_ranks, final_report
from linkrank.session import read_table, work_dir
from linkrank.sources.folders import VersionedTable


def _edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_edits")


def merge_into_table(edits: DataFrame, table: VersionedTable) -> DataFrame:
    """Merge a delivery of revisions into ``table`` as its next version; returns the live pages.

    The merged table keeps deletions so that a later, older delivery can
    never bring a deleted page back; the returned rows are the live pages.
    """
    version, current = table.latest()
    merged = rev.merge_latest(current, rev.latest_per_page(edits))
    return rev.live(table.write(0 if version is None else version + 1, merged))


def merge_latest_revisions(spark: SparkSession, tables_dir: str,
                           table_dir: str | None = None) -> DataFrame:
    """Current pages after merging every revision into the table at ``table_dir``, by default a new one."""
    table = VersionedTable(spark, table_dir or work_dir(spark, "current-pages"))
    return merge_into_table(_edits(spark, tables_dir), table)


def current_graph(pages: DataFrame):
    """(pages, edges, n) of current pages: distinct targets per page,
    targets that are not current pages dropped."""
    linked = rev.page_links(pages).persist(StorageLevel.MEMORY_AND_DISK)
    titles = linked.select("title")
    n, size = skew.measured_bytes(titles, ["title"])
    links = linked.select(F.col("title").alias("src"),
                                         F.explode("targets").alias("dst"))
    return titles, g.drop_red_links(links, titles, pages_bytes=size), n


def rank_current_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report (rank >= 5/N after eight updates) of the wiki as it stands now."""
    pages = rev.current_pages(_edits(spark, tables_dir))
    titles, edges, n = current_graph(pages)
    return final_report(titles, edges, n=n)


def incremental_rank_refresh(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Every page's rank after the revisions that arrived last, of which only pages they can affect are ranked again.

    The batch is what arrived less than ``days`` days before the latest
    arrival. Fails if a full ranking of the new wiki gives other ranks.
    """
    edits = _edits(spark, tables_dir)
    last = edits.agg(F.unix_micros(F.max("arrived_at"))).first()[0] or 0
    earlier = edits.where(F.col("arrived_at") <= F.timestamp_micros(F.lit(last - days * 86_400_000_000)))
    old = refresh.rank_every_update(*current_graph(rev.current_pages(earlier)))
    graph = current_graph(rev.current_pages(edits))
    found = refresh.refresh_ranks(old, *graph).persist(StorageLevel.MEMORY_AND_DISK)
    refresh.check_ranks(found, final_ranks(*graph))
    return found


def revision_link_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets every revision added and removed against the previous one."""
    return rev.link_changes(_edits(spark, tables_dir))


def merge_edits_into_dump(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Out-link lists of the dump's wiki after all revisions are merged into it.

    The pages are kept at ``table_dir``, by default a new folder: those of the
    dump as the first version, each merge as one more.
    """
    table = VersionedTable(spark, table_dir or work_dir(spark, "merged-wiki"))
    version, stored = table.latest()
    if stored is None:
        version, stored = 0, table.write(0, merge.pages_of_dump(read_table(spark, tables_dir, "wiki_records")))
    return merge.outlinks(table.write(version + 1, merge.merge_edits(stored, _edits(spark, tables_dir))))
