"""Bring ranks up to date after some pages changed, without ranking the whole graph again.

A page's rank depends on the pages that lead to it. So only pages that a change
can reach get new ranks, update by update; what flows to them from the others
is known from the earlier run. For a page that no change reaches, rank times
number of pages stays the same.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators import rank as r
from linkrank.operators.reach import prepare_steps, release, spread_marks, title_keys

#: Ranks that differ by more than this share are not the same.
TOLERANCE = 1e-9


class Ranked(NamedTuple):
    """A graph of pages (title) and edges (src, dst), and its keyed ranks after each update, from 0 on."""

    pages: DataFrame
    edges: DataFrame
    graph: r.RankGraph
    states: list[DataFrame]

    def ranks(self) -> DataFrame:
        """(title, rank) after the last update."""
        return self.graph.with_titles(self.states[-1]).select("title", "rank")


def rank_every_update(pages: DataFrame, edges: DataFrame, n: int, iterations: int = r.ITERATIONS,
                      damping: float = r.DAMPING) -> Ranked:
    """Rank a graph of ``n`` pages and keep the ranks after each update."""
    graph = r.prepare_graph(pages, edges, n=n)
    states = [r.initial_ranks(graph)]

    def keep(k: int, ranks: DataFrame) -> DataFrame:
        states.append(r.checkpoint_state(k, ranks))
        return states[-1]

    r.iterate(graph, iterations, damping, keep=keep)
    return Ranked(pages, edges, graph, states)


def changed_pages(old: Ranked, pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Titles that only one of two graphs has, or whose links differ."""
    def only_one(before: DataFrame, after: DataFrame) -> DataFrame:
        both = before.withColumn("_side", F.lit(-1)).unionByName(after.withColumn("_side", F.lit(1)))
        return both.groupBy(*before.columns).agg(F.sum("_side").alias("_sides")).where("_sides != 0")

    links = only_one(old.edges.select("src", "dst"), edges.select("src", "dst")).select(F.col("src").alias("title"))
    return only_one(old.pages.select("title"), pages.select("title")).select("title").unionByName(links).distinct()


def reached_pages(old: Ranked, pages: DataFrame, edges: DataFrame) -> DataFrame:
    """(title) of changed pages and of all that links of either graph lead to from them."""
    every = old.pages.select("title").unionByName(pages.select("title")).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    titles, key_of = title_keys(every)
    links = old.edges.select("src", "dst").unionByName(edges.select("src", "dst"))
    steps = prepare_steps(links.select(key_of(F.col("src")).alias("src"), key_of(F.col("dst")).alias("dst"))
                          .distinct().withColumn("marks", F.lit(1)))
    start = changed_pages(old, pages, edges).select(key_of(F.col("title")).alias("key"), F.lit(1).alias("_changed"))
    marked = spread_marks(titles.join(start, "key", "left").select("key", F.coalesce("_changed", F.lit(0)).alias("marks")),
                          steps)
    release(steps)
    return titles.join(marked.where("marks = 1"), "key").select("title")


def refresh_ranks(old: Ranked, pages: DataFrame, edges: DataFrame, n: int, damping: float = r.DAMPING) -> DataFrame:
    """(title, rank, previous_rank, refreshed) of all pages of the new graph.

    ``previous_rank`` is null for pages that the old graph lacks. Only pages
    that a change reaches are ranked; their number and that of their links
    set the cost of each update.
    """
    if not n:
        return pages.select("title", F.lit(None).cast("double").alias("rank"), F.lit(None).cast("double").alias("previous_rank"),
                            F.lit(True).alias("refreshed"))
    updates, scale = range(r.ITERATIONS), old.graph.n / n
    reached = reached_pages(old, pages, edges).persist(StorageLevel.MEMORY_AND_DISK)
    inside = edges.join(reached.select(F.col("title").alias("dst")), "dst", "left_semi")
    graph = r.prepare_graph(pages.join(reached, "title", "left_semi"),
                            inside.join(reached.select(F.col("title").alias("src")), "src", "left_semi"), n=n)
    # What comes from outside for each update, one column for each.
    shares = reduce(DataFrame.unionByName, (
        state.where("out_degree > 0").select("key", F.lit(k).alias("_update"), (F.col("rank") / F.col("out_degree")).alias("_share"))
        for k, state in zip(updates, old.states)))
    history = (shares.groupBy("key").agg(*(F.sum(F.when(F.col("_update") == k, F.col("_share"))).alias(f"_{k}") for k in updates))
               .join(old.graph.titles.select("key", F.col("title").alias("src")), "key").drop("key"))
    outside = inside.join(reached.select(F.col("title").alias("src")), "src", "left_anti")
    inflow = (outside.join(history, "src").groupBy(graph.key_of(F.col("dst")).alias("key"))
              .agg(*((F.sum(f"_{i}") * damping * scale).alias(f"_{i}") for i in updates))
              .persist(StorageLevel.MEMORY_AND_DISK))

    def keep(k: int, ranks: DataFrame) -> DataFrame:
        more = ranks.join(inflow.select("key", F.col(f"_{k - 1}").alias("_more")), "key", "left")
        return r.checkpoint_state(k, more.select("key", "out_degree", (
            F.col("rank") + F.coalesce("_more", F.lit(0.0))).alias("rank")))

    fresh = r.iterate(graph, damping=damping, keep=keep)[r.ITERATIONS].select("title", F.col("rank").alias("_fresh"))
    before = old.ranks().withColumnRenamed("rank", "previous_rank")
    return (pages.select("title").join(fresh, "title", "left").join(before, "title", "left")
            .select("title", F.coalesce("_fresh", F.col("previous_rank") * scale).alias("rank"), "previous_rank",
                    F.col("_fresh").isNotNull().alias("refreshed")))


def check_ranks(found: DataFrame, expected: DataFrame, tolerance: float = TOLERANCE) -> None:
    """Fail unless both hold the same titles with the same ranks."""
    both = found.select("title", "rank").join(expected.select("title", F.col("rank").alias("_expected")), "title", "full")
    same = F.abs(F.col("rank") - F.col("_expected")) <= tolerance * F.col("_expected")
    wrong = both.where(~F.coalesce(same, F.lit(False))).limit(3).collect()
    if wrong:
        raise ValueError(f"ranks differ from those of a full ranking: {wrong}")
