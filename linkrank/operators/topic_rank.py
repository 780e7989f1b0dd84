"""Rank a graph once for each of many topics, all in the same updates.

A topic's ranking starts and restarts at its member pages instead of at all
pages, so rank gathers near them. A state has a row only for a topic and a page
that the topic's members lead to so far.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators import rank as r
from linkrank.operators import skew


def topic_ranks(graph: r.RankGraph, members: DataFrame, iterations: int = r.ITERATIONS,
                damping: float = r.DAMPING) -> DataFrame:
    """(topic, title, rank, member) of all pages with a rank for a topic.

    ``members`` has distinct (topic, title) of pages of the graph. A topic of
    M members starts with 1/M at each; an update gives each (1 - d)/M and
    passes on d times the ranks along the links. Nothing is renormalised. Each
    update costs as much as there are links from the pages reached so far,
    summed over all topics.
    """
    sizes = members.groupBy("topic").agg(F.count(F.lit(1)).alias("_members"))
    start = (members.join(sizes, "topic")
             .select("topic", graph.key_of(F.col("title")).alias("key"), (1 / F.col("_members")).alias("start"))
             .persist(StorageLevel.MEMORY_AND_DISK))
    degrees = graph.pages.where("out_degree > 0").select(F.col("key").alias("src"), "out_degree")
    keys = ["src", "bucket"] if graph.hot_count else ["src"]
    if graph.hot_count:
        degrees = skew.replicate_over_buckets(degrees, "src", graph.hot)
    # Kept sorted, so that no update sorts the edges again.
    edges = graph.edges.join(degrees, keys).sortWithinPartitions(*keys).persist(StorageLevel.MEMORY_AND_DISK)
    ranks = start.select("topic", "key", F.col("start").alias("rank"))
    base = start.select("topic", "key", (F.col("start") * r.teleport(damping)).alias("rank"))
    for k in range(1, iterations + 1):
        senders = ranks.withColumnRenamed("key", "src")
        if graph.hot_count:
            senders = skew.replicate_over_buckets(senders, "src", graph.hot)
        passed = edges.join(senders, keys).select(
            "topic", F.col("dst").alias("key"), (F.col("rank") / F.col("out_degree") * damping).alias("rank"))
        ranks = r.checkpoint_state(k, base.unionByName(passed).groupBy("topic", "key").agg(F.sum("rank").alias("rank")))
    edges.unpersist()
    return (ranks.join(start, ["topic", "key"], "left").join(graph.titles, "key")
            .select("topic", "title", "rank", F.col("start").isNotNull().alias("member")))
