"""Jobs over a link export: ``page_links`` (src, dst) and ``title_list``.

Pages are the distinct titles of the title list. Edges are the link rows
whose dst is exactly a page title; repeated rows are parallel edges.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import graph as g
from linkrank.operators import rank as r
from linkrank.operators import sensitivity, skew
from linkrank.operators.order import ordered_positions
from linkrank.plans.ranking import final_report
from linkrank.session import read_table

QUANTILES = [0.5, 0.9, 0.99, 0.999]
# percentile_approx accuracy: rank error at most 1/ACCURACY of the rows.
QUANTILE_ACCURACY = 20000


@dataclass
class ExportGraph:
    pages: DataFrame
    links: DataFrame
    edges: DataFrame
    n: int


def export_graph(spark: SparkSession, tables_dir: str) -> ExportGraph:
    """Pages (kept), raw links and surviving edges of a link export."""
    pages = g.distinct_titles(read_table(spark, tables_dir, "title_list")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    n, size = skew.measured_bytes(pages, ["title"])
    links = read_table(spark, tables_dir, "page_links").select("src", "dst")
    return ExportGraph(pages, links, g.drop_red_links(links, pages, pages_bytes=size), n)


def drop_red_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link rows whose target is an existing page, repeats kept."""
    return export_graph(spark, tables_dir).edges


def reverse_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link row with src and dst swapped."""
    return g.reverse_edges(read_table(spark, tables_dir, "page_links"))


def out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surviving out-links per page, 0 for pages without any."""
    eg = export_graph(spark, tables_dir)
    return g.out_degrees(eg.edges, eg.pages)


def in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surviving in-links per page, 0 for pages without any."""
    eg = export_graph(spark, tables_dir)
    return g.in_degrees(eg.edges, eg.pages)


def init_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with the starting rank 1/N."""
    eg = export_graph(spark, tables_dir)
    return r.init_ranks(eg.pages, eg.n)


def _states(eg: ExportGraph, iterations: int, snapshots) -> dict[int, DataFrame]:
    graph = r.prepare_graph(eg.pages, eg.edges, n=eg.n)
    return r.iterate(graph, iterations=iterations, snapshots=snapshots)


def rank_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks after one damped update from 1/N."""
    eg = export_graph(spark, tables_dir)
    return _states(eg, 1, [1])[1].select("title", "rank")


def rank_iterations(spark: SparkSession, tables_dir: str,
                    iterations: int = r.ITERATIONS) -> DataFrame:
    """(iteration, title, rank) after every update 1..iterations."""
    eg = export_graph(spark, tables_dir)
    graph = r.prepare_graph(eg.pages, eg.edges, n=eg.n)
    states = r.iterate(graph, iterations, snapshots=range(1, iterations + 1), titled=False)
    # Stacked first, so that the titles are joined, and moved, only once.
    stacked = reduce(DataFrame.unionByName, [
        states[k].withColumn("iteration", F.lit(k).cast("int")) for k in range(1, iterations + 1)])
    return graph.with_titles(stacked).select("iteration", "title", "rank")


def rank_link_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages with rank >= 5/N after eight updates, in rank order."""
    eg = export_graph(spark, tables_dir)
    return final_report(eg.pages, eg.edges, n=eg.n)


def rank_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's rank and position for damping 0.80, 0.85 and 0.90, and how far it moves between them."""
    eg = export_graph(spark, tables_dir)
    return sensitivity.rank_moves(r.prepare_graph(eg.pages, eg.edges, n=eg.n))


def top_linked_pages(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k pages with the most surviving in-links; ties at the cut kept."""
    eg = export_graph(spark, tables_dir)
    degrees = g.in_degrees(eg.edges, eg.pages).persist(StorageLevel.MEMORY_AND_DISK)
    # Distributed top-k (partial per partition, then merged): k values only.
    cut = (degrees.select("in_degree").orderBy(F.col("in_degree").desc()).limit(k)
           .agg(F.min("in_degree")).first()[0])
    chosen = degrees if cut is None else degrees.where(F.col("in_degree") >= F.lit(cut))
    return ordered_positions(chosen, [F.col("in_degree").desc(), F.col("title").asc()]) \
        .select("position", "title", "in_degree")


def degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages per (direction, degree), degree 0 included."""
    eg = export_graph(spark, tables_dir)
    degs = g.out_degrees(eg.edges, eg.pages).join(g.in_degrees(eg.edges, eg.pages), "title")
    both = degs.select(F.explode(F.array(
        F.struct(F.lit("in").alias("direction"), F.col("in_degree").alias("degree")),
        F.struct(F.lit("out").alias("direction"), F.col("out_degree").alias("degree")))).alias("d"))
    return (both.groupBy(F.col("d.direction").alias("direction"), F.col("d.degree").alias("degree"))
            .agg(F.count(F.lit(1)).alias("pages")))


def self_linked_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages with surviving links to themselves, with how many."""
    eg = export_graph(spark, tables_dir)
    return (eg.edges.where(F.col("src") == F.col("dst"))
            .groupBy(F.col("src").alias("title")).agg(F.count(F.lit(1)).alias("self_links")))


def _quantile_rows(values: DataFrame, col: str, alias: str) -> DataFrame:
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    est = values.agg(F.percentile_approx(col, qs, QUANTILE_ACCURACY).alias("_v"))
    return est.select(F.posexplode("_v").alias("_i", alias)) \
        .select(F.element_at(qs, F.col("_i") + 1).alias("q"), alias)


def approx_indegree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 0.5/0.9/0.99/0.999 quantiles of the in-degree."""
    eg = export_graph(spark, tables_dir)
    return _quantile_rows(g.in_degrees(eg.edges, eg.pages), "in_degree", "in_degree")


def approx_rank_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the iteration 8 rank."""
    eg = export_graph(spark, tables_dir)
    ranks = _states(eg, r.ITERATIONS, [r.ITERATIONS])[r.ITERATIONS]
    return _quantile_rows(ranks, "rank", "rank")
