"""Graph operators over any table of edges (src, dst) and pages (title).

Edges form a bag: repeated rows are parallel edges and count every time.
Pages are a set of titles; callers pass distinct titles or let the operators
de-duplicate. Nothing here knows about wiki markup.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators import skew

# Edges, with both titles, and pages that one task compares at most, about.
EDGES_PER_TASK = 2_000_000


def empty_strings():
    """An empty array<string> literal (never null)."""
    return F.array().cast("array<string>")


def distinct_titles(titles: DataFrame, col: str = "title") -> DataFrame:
    """The distinct titles of a title table (column ``title``)."""
    return titles.select(F.col(col).alias("title")).where(F.col("title").isNotNull()).distinct()


def drop_red_links(edges: DataFrame, pages: DataFrame,
                   pages_bytes: int | None = None) -> DataFrame:
    """Keep the edges whose ``dst`` is exactly the title of a page.

    A semi-join, so repeated edges stay repeated and a title listed twice
    does not duplicate edges. Null and empty targets go. When the page table
    has been measured (``pages_bytes``) and is small, it is broadcast and the
    edges are not shuffled at all; otherwise the join is a shuffled semi-join
    in which the links to a hub are spread over many tasks. A task looks its
    links up in a hash table of its pages and sorts neither. The number of tasks
    follows that of edges and pages, so a task's memory does not grow with them.
    """
    kept = edges.where(F.col("dst").isNotNull() & (F.col("dst") != ""))
    titles = pages.select(F.col("title").alias("_page"))
    if pages_bytes is not None and pages_bytes > skew.DEFAULT_BROADCAST_BYTES:
        hubs = skew.frequent_keys(kept, "dst").persist(StorageLevel.MEMORY_AND_DISK)
        spread = skew.with_buckets(kept, "dst", hubs, F.col("src"), "_bucket")
        tasks = math.ceil((kept.count() + pages.count()) / EDGES_PER_TASK)
        if tasks > int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")):
            spread = spread.repartition(tasks, "dst", "_bucket")
        copies = skew.replicate_over_buckets(pages.select(F.col("title").alias("dst")), "dst", hubs, "_bucket")
        return spread.join(copies.hint("shuffle_hash"), ["dst", "_bucket"], "left_semi").select(edges.columns)
    if pages_bytes is not None:
        titles = skew.maybe_broadcast(titles, pages_bytes)
    return kept.join(titles, kept["dst"] == titles["_page"], "left_semi")


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Every edge src→dst becomes dst→src; rows, nulls and repeats kept."""
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def degree_counts(edges: DataFrame, key: str, name: str) -> DataFrame:
    """Edge rows per ``key`` value, as (title, name); partially aggregated."""
    return edges.groupBy(F.col(key).alias("title")).agg(F.count(F.lit(1)).alias(name))


def with_degree(pages: DataFrame, edges: DataFrame, key: str, name: str) -> DataFrame:
    """Pages with the number of edge rows whose ``key`` is the page; 0 if none."""
    counts = degree_counts(edges, key, name)
    return (pages.join(counts, "title", "left")
            .select("title", F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)))


def out_degrees(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """(title, out_degree) for every page; repeated edges and self-links count."""
    return with_degree(pages, edges, "src", "out_degree")


def in_degrees(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """(title, in_degree) for every page; repeated edges and self-links count."""
    return with_degree(pages, edges, "dst", "in_degree")


def count_pages(pages: DataFrame) -> DataFrame:
    """One row ``n``: the number of distinct titles (0 for no pages)."""
    return pages.agg(F.count_distinct(F.col("title")).cast("long").alias("n"))


def link_lists(edges: DataFrame, pages: DataFrame, direction: str = "out",
               column: str | None = None, total_edges: int | None = None) -> DataFrame:
    """One row per page with its sorted targets (``out``) or sources (``in``).

    Lists keep repeats and are sorted ascending by code point; a page
    without neighbours gets an empty array, never null. When ``total_edges``
    is given, the keys holding a large share of the edges (hubs) are first
    collected in several hash buckets in parallel and only then merged, so
    building a hub's list is spread over many tasks.
    """
    if direction not in ("out", "in"):
        raise ValueError("direction must be 'out' or 'in'")
    key, other = ("src", "dst") if direction == "out" else ("dst", "src")
    name = column or ("outlinks" if direction == "out" else "inlinks")
    keyed = edges.where(F.col(key).isNotNull() & F.col(other).isNotNull())
    if total_edges:
        hot = skew.hot_keys(keyed, key, total_edges)
        spread = skew.with_buckets(keyed, key, hot, F.col(other))
        parts = spread.groupBy(key, "bucket").agg(F.collect_list(other).alias("_part"))
        lists = parts.groupBy(F.col(key).alias("title")).agg(
            F.sort_array(F.flatten(F.collect_list("_part"))).alias(name))
    else:
        lists = keyed.groupBy(F.col(key).alias("title")).agg(
            F.sort_array(F.collect_list(other)).alias(name))
    return (pages.join(lists, "title", "left")
            .select("title", F.coalesce(F.col(name), empty_strings()).alias(name)))


def explode_lists(lists: DataFrame, column: str, direction: str = "out") -> DataFrame:
    """Edges (src, dst) from one-row-per-page lists, repeats kept."""
    item = F.explode(F.col(column)).alias("_item")
    rows = lists.select(F.col("title"), item)
    if direction == "out":
        return rows.select(F.col("title").alias("src"), F.col("_item").alias("dst"))
    return rows.select(F.col("_item").alias("src"), F.col("title").alias("dst"))
