"""Damped iterative page ranking, as Spark joins and aggregations.

Update rule, for damping ``d`` (default 0.85) and ``N`` pages::

    r0(v)   = 1 / N
    rk+1(v) = (1 - d) / N  +  d * sum over edges u->v of rk(u) / out_degree(u)

Rank on pages without out-links is not passed on and nothing is
renormalised, so the total can fall below 1. Parallel edges and self-links
count every time. There is no convergence test: a run is a fixed number of
updates.

Physical plan of one update, designed for graphs far larger than memory:

* Edges are hash-partitioned by src once and kept (``persist``), so no
  update ever reshuffles them. A source page with a very large number of
  out-links is spread over several buckets, the edges then being
  partitioned by (src, bucket); its rank row is copied to each bucket
  (bounded: few pages qualify).
* Each update joins the current ranks (one row per page, shuffled or
  broadcast by adaptive execution) to the resident edges, then sums the
  shares per target. The ranks of a partition are looked up in a hash
  table, so the edges, by far the larger side, are never sorted. The sum is partially aggregated inside every edge
  partition before its shuffle, so a hub receiving a large share of all
  links costs one row per partition, not one row per link. Edges therefore
  lie in no more partitions than cores and memory ask for: more of them
  would send more rows for the same links.
* Every page row enters the same aggregation with a zero share, so pages
  without in-links come out with exactly (1 - d) / N and no outer join is
  needed.
* The new ranks are checkpointed to the shared checkpoint folder (or saved
  by the caller), which cuts lineage and survives executor loss.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators import skew
from linkrank.operators.order import ordered_positions
from linkrank.session import ensure_checkpoint_dir

DAMPING = 0.85
ITERATIONS = 8
REPORT_FACTOR = 5.0
# Target number of edge rows per partition of the resident edge table, and of page rows looked up there.
EDGES_PER_PARTITION = 4_000_000

RANK_SCHEMA = "title string, rank double"


def teleport(damping: float) -> float:
    """``1 - damping`` as the decimal it reads as (0.15 for 0.85, exactly)."""
    return float(Decimal(1) - Decimal(repr(float(damping))))


@dataclass
class RankGraph:
    """A graph prepared for repeated rank updates.

    Pages and edges are keyed by ``key``: the 64-bit hash of the title when
    that hash is proven distinct over every page and source title (exact
    check), else the title itself.

    ``pages``:  (key, out_degree), one row per page, kept.
    ``titles``: (key, title), one row per page, kept.
    ``edges``:  (src, dst) keys, partitioned by src, kept; when
                some sources are hot, (src, bucket, dst) partitioned by
                (src, bucket).
    ``hot``:    (src, buckets) for sources spread over several buckets.
    ``n``:      the N of the update rule.
    """

    pages: DataFrame
    titles: DataFrame
    edges: DataFrame
    hot: DataFrame
    n: int
    edge_count: int
    partitions: int
    hot_count: int = 0
    hashed: bool = False

    def key_of(self, title: Column) -> Column:
        """The key of a title column."""
        return F.xxhash64(title) if self.hashed else title

    def with_titles(self, state: DataFrame) -> DataFrame:
        """``state`` (key, out_degree, rank and any others) with ``title`` in place of ``key``."""
        others = [c for c in state.columns if c != "key"]
        if not self.hashed:
            return state.select(F.col("key").alias("title"), *others)
        return state.join(self.titles, "key").select("title", *others)

    def release(self) -> None:
        """Drop the kept tables."""
        for df in (self.edges, self.pages, self.titles, self.hot):
            df.unpersist()


def prepare_graph(pages: DataFrame, edges: DataFrame, n: int | None = None,
                  partitions: int | None = None, hash_keys: bool = True) -> RankGraph:
    """Prepare pages (distinct ``title``) and edges (``src``, ``dst``).

    Every ``dst`` should be a page (see ``drop_red_links``); edges from
    sources that are not pages never carry rank. ``n`` defaults to the
    number of pages. With ``hash_keys`` the graph is keyed by 64-bit title
    hashes when they are distinct over all page and source titles, which
    makes the kept edges and every update's shuffle several times smaller.
    """
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    # The edges are made once, for the degrees and for the table that is kept.
    made = (edges.select(F.col("src").alias("title"), F.xxhash64("dst").alias("dst") if hash_keys else "dst")
            .persist(StorageLevel.MEMORY_AND_DISK))
    degrees = (made.groupBy("title")
               .agg(F.count(F.lit(1)).alias("out_degree"))
               .persist(StorageLevel.MEMORY_AND_DISK))
    paged = (pages.select("title").join(degrees, "title", "left")
             .select("title", F.coalesce(F.col("out_degree"), F.lit(0)).cast("long")
                     .alias("out_degree"))
             .persist(StorageLevel.MEMORY_AND_DISK))
    stats = paged.agg(F.count(F.lit(1)).alias("pages"),
                      F.coalesce(F.sum("out_degree"), F.lit(0)).alias("edges")).first()
    page_count, edge_count = int(stats["pages"]), int(stats["edges"])
    hashed = False
    if hash_keys and page_count:
        every = paged.select("title").unionByName(degrees.select("title")).distinct()
        check = every.agg(F.count(F.lit(1)).alias("titles"),
                          F.count_distinct(F.xxhash64("title")).alias("hashes")).first()
        hashed = check["titles"] == check["hashes"]
    key = (lambda c: F.xxhash64(c)) if hashed else (lambda c: c)
    keyed = (paged.select(key(F.col("title")).alias("key"), "out_degree")
             .persist(StorageLevel.MEMORY_AND_DISK))
    titles = (pages.select(key(F.col("title")).alias("key"), "title")
              .persist(StorageLevel.MEMORY_AND_DISK))
    if partitions is None:
        partitions = max(spark.sparkContext.defaultParallelism,
                         math.ceil(max(edge_count, page_count) / EDGES_PER_PARTITION))
    # Sources holding a large share of all edges; at most 1 / HOT_SHARE rows.
    threshold = max(2, int(edge_count * skew.HOT_SHARE))
    per_bucket = max(1, edge_count // partitions, int(edge_count * skew.BUCKET_SHARE))
    hot = (keyed.where(F.col("out_degree") >= threshold)
           .select(F.col("key").alias("src"),
                   F.ceil(F.col("out_degree") / F.lit(per_bucket)).cast("int").alias("buckets"))
           .where(F.col("buckets") > 1)
           .persist(StorageLevel.MEMORY_AND_DISK))
    hot_count = hot.count()
    # Not before the keyed pages are there, which would else be made from the edges again.
    paged.unpersist()
    degrees.unpersist()
    # Two titles with the same hash are so rare that the edges may be made anew for them.
    again = hash_keys and not hashed
    keyed_edges = edges.select("src", "dst") if again else made.select(key(F.col("title")).alias("src"), "dst")
    if hot_count:
        bucketed = skew.with_buckets(keyed_edges, "src", hot, F.col("dst"))
        resident = bucketed.repartition(partitions, "src", "bucket")
    else:
        # No hot source: partition on src alone, so that the join key of
        # every update is exactly the partitioning of the kept edges.
        resident = keyed_edges.repartition(partitions, "src")
    resident = resident.persist(StorageLevel.MEMORY_AND_DISK)
    resident.count()
    made.unpersist()
    return RankGraph(keyed, titles, resident, hot, page_count if n is None else n, edge_count,
                     partitions, hot_count, hashed)


def initial_ranks(graph: RankGraph, initial: DataFrame | None = None,
                  initial_keyed: DataFrame | None = None) -> DataFrame:
    """(key, out_degree, rank) at the start: 1/N, or the given ranks.

    ``initial`` holds (title, rank); ``initial_keyed`` (key, rank), as a
    saved keyed state does.
    """
    if initial is None and initial_keyed is None:
        rank = F.lit(1.0 / graph.n) if graph.n else F.lit(None).cast("double")
        return graph.pages.select("key", "out_degree", rank.alias("rank"))
    given = initial_keyed.select("key", "rank") if initial_keyed is not None else \
        initial.select(graph.key_of(F.col("title")).alias("key"), "rank")
    return graph.pages.join(given, "key", "left").select("key", "out_degree", "rank")


def update_ranks(graph: RankGraph, ranks: DataFrame, damping: float = DAMPING) -> DataFrame:
    """One synchronous damped update of a keyed state (key, out_degree, rank)."""
    # No filter here: pages without out-links match no edge anyway, and a
    # selective filter would make the optimizer add a runtime bloom filter
    # (an extra job per update) in front of the kept edges.
    senders = ranks.select(
        F.col("key").alias("src"),
        F.when(F.col("out_degree") > 0, F.col("rank") / F.col("out_degree")).alias("share"))
    keys = ["src"]
    if graph.hot_count:
        senders = skew.replicate_over_buckets(senders, "src", graph.hot)
        keys = ["src", "bucket"]
    shares = (graph.edges.join(senders.hint("shuffle_hash"), keys)
              .select(F.col("dst").alias("key"),
                      F.lit(None).cast("long").alias("out_degree"), "share"))
    rows = ranks.select("key", "out_degree", F.lit(0.0).alias("share")).unionByName(shares)
    summed = rows.groupBy("key").agg(F.max("out_degree").alias("out_degree"),
                                     F.sum("share").alias("_received"))
    base = teleport(damping) / graph.n
    return (summed.where(F.col("out_degree").isNotNull())
            .select("key", "out_degree",
                    (F.lit(base) + F.col("_received") * F.lit(float(damping))).alias("rank")))


def checkpoint_state(iteration: int, ranks: DataFrame) -> DataFrame:
    """Default state keeper: a reliable checkpoint in the shared folder.

    The state is computed once into the cache, written by the checkpoint,
    and the cache is released; later reads come from the checkpoint files,
    so the lineage is cut and the loss of an executor loses nothing.
    """
    kept = ranks.persist(StorageLevel.MEMORY_AND_DISK)
    saved = kept.checkpoint(eager=True)
    kept.unpersist(blocking=False)
    return saved


def iterate(graph: RankGraph, iterations: int = ITERATIONS, damping: float = DAMPING,
            snapshots: Iterable[int] | None = None, initial: DataFrame | None = None,
            start: int = 0,
            keep: Callable[[int, DataFrame], DataFrame] | None = None,
            initial_keyed: DataFrame | None = None, titled: bool = True) -> dict[int, DataFrame]:
    """Run updates ``start+1 .. iterations``; return the requested states.

    Returns {iteration: DataFrame(title, out_degree, rank)} for every
    iteration in ``snapshots`` (default: the last); titles are joined on
    only when a state is read. Iteration ``start`` is the initial state
    (1/N, or ``initial``/``initial_keyed`` when resuming). Each new keyed
    state (key, out_degree, rank) goes through ``keep`` before the next
    update; by default a reliable checkpoint in the shared checkpoint
    folder, which also keeps the plan of every update the same size.
    Without ``titled`` the states are returned keyed.
    """
    shown = graph.with_titles if titled else lambda state: state
    wanted = {iterations} if snapshots is None else set(snapshots)
    if keep is None:
        keep = checkpoint_state
    out: dict[int, DataFrame] = {}
    if graph.n == 0:
        empty = shown(graph.pages.select(
            "key", "out_degree", F.lit(None).cast("double").alias("rank")))
        return {k: empty for k in wanted}
    ranks = initial_ranks(graph, initial, initial_keyed)
    if start in wanted:
        out[start] = shown(ranks)
    for k in range(start + 1, iterations + 1):
        ranks = keep(k, update_ranks(graph, ranks, damping))
        if k in wanted:
            out[k] = shown(ranks)
    return out


def run_ranking(pages: DataFrame, edges: DataFrame, iterations: int = ITERATIONS,
             damping: float = DAMPING, snapshots: Iterable[int] | None = None,
             n: int | None = None) -> tuple[RankGraph, dict[int, DataFrame]]:
    """Prepare the graph and run the updates; see :func:`iterate`."""
    graph = prepare_graph(pages, edges, n=n)
    return graph, iterate(graph, iterations, damping, snapshots)


def init_ranks(pages: DataFrame, n: int) -> DataFrame:
    """(title, rank = 1/N) for every page."""
    rank = F.lit(1.0 / n) if n else F.lit(None).cast("double")
    return pages.select("title", rank.alias("rank"))


def rank_contributions(state: DataFrame, column: str = "outlinks") -> DataFrame:
    """(src, dst, share) for every listed target of a rank state.

    A page with d > 0 listed targets sends rank / d along each; a target
    listed twice gets two rows. Pages without targets send nothing.
    """
    return (state.where(F.size(column) > 0)
            .select(F.col("title").alias("src"),
                    F.explode(column).alias("dst"),
                    (F.col("rank") / F.size(column)).alias("share")))


def threshold(n: int, factor: float = REPORT_FACTOR) -> float:
    """The report bound factor / N."""
    return factor / n


def filter_ranks(ranks: DataFrame, n: int, factor: float = REPORT_FACTOR) -> DataFrame:
    """Pages with rank >= factor / N, bound included (none when N = 0)."""
    if not n:
        return ranks.where(F.lit(False))
    return ranks.where(F.col("rank") >= F.lit(threshold(n, factor)))


def sort_ranks(ranks: DataFrame) -> DataFrame:
    """(position, title, rank): by rank descending, then title ascending."""
    return ordered_positions(ranks.select("title", "rank"),
                             [F.col("rank").desc(), F.col("title").asc()]) \
        .select("position", "title", "rank")


def report(ranks: DataFrame, n: int, factor: float = REPORT_FACTOR) -> DataFrame:
    """(position, title, rank) of the pages reaching factor / N."""
    return sort_ranks(filter_ranks(ranks, n, factor))
