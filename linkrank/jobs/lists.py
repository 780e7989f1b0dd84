"""Jobs over link-list text lines (tables ``outlink_lines``, ``inlink_lines``).

Out-link lines are ``title⇥target⇥...``; in-link lines are
``title⇥source⇥...`` (every source links to the title). Jobs that publish
results write them under a fresh folder of the shared work area.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions import text
from linkrank.operators import graph as g
from linkrank.operators import rank as r
from linkrank.plans.ranking import REPORT_ITERATIONS, union_reports
from linkrank.sources import lists as ll
from linkrank.sources import sinks
from linkrank.session import join_path, read_table, work_dir


def _lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name).select("line")


def read_link_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-link lines parsed into (title, outlinks), one row per non-empty line."""
    return ll.parse_link_lists(_lines(spark, tables_dir, "outlink_lines"))


def count_list_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct page titles of out-link lines; also writes ``N=⇥n``."""
    count = g.count_pages(ll.list_titles(_lines(spark, tables_dir, "outlink_lines")))
    sinks.write_page_count(count, work_dir(spark, "page-count"))
    return count


def validate_list_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every out-link line with valid and reason; bad lines are quarantined.

    Reasons, first match wins: empty, no_tab, empty_title, duplicate (every
    copy of an identical good line beyond one). Valid lines are written
    for the next step, bad lines with their reason to a quarantine folder.
    """
    lines = (_lines(spark, tables_dir, "outlink_lines")
             .withColumn("_row", F.monotonically_increasing_id())
             .persist(StorageLevel.MEMORY_AND_DISK))
    line = F.col("line")
    shape = (F.when(line.isNull() | (line == ""), F.lit("empty"))
             .when(F.instr(line, text.TAB) == 0, F.lit("no_tab"))
             .when(F.substring_index(line, text.TAB, 1) == "", F.lit("empty_title")))
    tagged = lines.withColumn("_shape", shape)
    # The first copy of each good line: a partially aggregated min per line,
    # so a line repeated very often costs one row per map task.
    firsts = (tagged.where(F.col("_shape").isNull()).groupBy("line")
              .agg(F.min("_row").alias("_first")))
    joined = tagged.join(firsts, "line", "left")
    reason = F.coalesce(F.col("_shape"),
                        F.when(F.col("_row") != F.col("_first"), F.lit("duplicate")))
    out = joined.select("line", reason.isNull().alias("valid"), reason.alias("reason"))
    out = out.persist(StorageLevel.MEMORY_AND_DISK)
    base = work_dir(spark, "validated-lines")
    sinks.write_lines(out.where("valid"), join_path(base, "valid"))
    sinks.write_quarantine(out.where(~F.col("valid")).select("line", "reason"),
                           join_path(base, "quarantine"))
    return out


def _combined_outlinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per title: identical lines once, same-title lines combined."""
    lines = _lines(spark, tables_dir, "outlink_lines")
    parsed = ll.parse_link_lists(lines.dropDuplicates(["line"]))
    return ll.combine_link_lists(parsed, "outlinks")


def init_rank_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank 1/N and the sorted out-links of every title; writes the state."""
    state = _init_state(_combined_outlinks(spark, tables_dir))
    sinks.write_rank_state(state, work_dir(spark, "rank-state"))
    return state


def _init_state(combined: DataFrame) -> DataFrame:
    combined = combined.persist(StorageLevel.MEMORY_AND_DISK)
    n = combined.count()
    return combined.select("title", (F.lit(1.0 / n) if n else F.lit(None).cast("double"))
                           .alias("rank"), "outlinks")


def _graph_from_lists(combined: DataFrame, column: str = "outlinks"):
    """Pages (titles and listed targets) and edges of one-row-per-page lists."""
    edges = g.explode_lists(combined, column, "out")
    pages = (combined.select("title")
             .unionByName(edges.select(F.col("dst").alias("title"))).distinct())
    return pages, edges


def write_rank_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the initial rank state of the out-link lines; returns the lines."""
    state = _init_state(_combined_outlinks(spark, tables_dir))
    folder = work_dir(spark, "rank-state")
    sinks.write_rank_state(state, folder)
    return sinks.read_back(spark, folder)


def rank_outlink_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Iteration 1 and 8 reports of the out-link lines' graph.

    Writes the page count, the rank state after every iteration and the
    iteration 1 and 8 rankings under one fresh folder.
    """
    combined = _combined_outlinks(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    n = combined.count()
    pages, edges = _graph_from_lists(combined)
    base = work_dir(spark, "rank-outlink-lists")
    sinks.write_page_count(spark.createDataFrame([(n,)], "n bigint"), join_path(base, "count"))
    graph = r.prepare_graph(pages, edges, n=n)

    def keep(k: int, ranks: DataFrame) -> DataFrame:
        kept = r.checkpoint_state(k, ranks)
        state = graph.with_titles(kept).join(combined, "title", "left").select(
            "title", "rank", F.coalesce("outlinks", g.empty_strings()).alias("outlinks"))
        sinks.write_rank_state(state, join_path(base, f"state{k}"))
        return kept

    states = r.iterate(graph, snapshots=REPORT_ITERATIONS, keep=keep)
    return _publish_reports(states, graph.n, base)


def _publish_reports(states: dict[int, DataFrame], n: int, base: str) -> DataFrame:
    reports = {k: r.report(states[k].select("title", "rank"), n) for k in sorted(states)}
    for k, rep in reports.items():
        sinks.write_ranking(rep, join_path(base, f"iter{k}"))
    return union_reports(reports)


def _transposed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-link lists (title, outlinks) from in-link lines."""
    lines = _lines(spark, tables_dir, "inlink_lines")
    inl = ll.parse_link_lists(lines, "inlinks").where(F.col("title") != "")
    edges = g.explode_lists(inl, "inlinks", "in")  # source -> line title
    pages = (inl.select("title").unionByName(edges.select(F.col("src").alias("title")))
             .distinct())
    return g.link_lists(edges, pages, "out")


def inlinks_to_outlink_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-link lines transposed into out-link lists; also written as lines."""
    lists = _transposed(spark, tables_dir)
    sinks.write_link_lists(lists, work_dir(spark, "outlink-lists"))
    return lists


def rank_from_inlink_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transpose in-link lines, count, rank eight times, report 1 and 8.

    Writes the out-link lists, the page count and both rankings.
    """
    lists = _transposed(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    base = work_dir(spark, "rank-from-inlinks")
    sinks.write_link_lists(lists, join_path(base, "outlinks"))
    n = lists.count()
    sinks.write_page_count(spark.createDataFrame([(n,)], "n bigint"), join_path(base, "count"))
    edges = g.explode_lists(lists, "outlinks", "out")
    graph = r.prepare_graph(lists.select("title"), edges, n=n)
    states = r.iterate(graph, snapshots=REPORT_ITERATIONS)
    return _publish_reports(states, graph.n, base)
