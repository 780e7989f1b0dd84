"""Jobs over scanned dump records (table ``wiki_records``).

Each job takes a SparkSession and the folder holding the tables, reads what
it needs, and returns a DataFrame. Records with the same dump_file and
byte_offset are one record read twice and count once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import graph as g
from linkrank.operators import rank as r
from linkrank.operators import skew
from linkrank.operators import wiki
from linkrank.operators.order import ordered_positions
from linkrank.plans.ranking import final_report
from linkrank.plans.wiki_graph import WikiGraph, build_wiki_graph
from linkrank.session import join_path, read_table, table_path, work_dir
from linkrank.sources import sinks


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wiki_records")


def _graph(spark: SparkSession, tables_dir: str) -> WikiGraph:
    return build_wiki_graph(_records(spark, tables_dir))


def parse_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and wiki body of every distinct titled record."""
    return wiki.parse_pages(wiki.once_each(spark, table_path(tables_dir, "wiki_records")), deduplicate=False)


def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ``[[...]]`` markup of every page body, in order of appearance."""
    pages = wiki.parse_pages(_records(spark, tables_dir), deduplicate=False)
    return wiki.extract_links(pages).distinct()  # of links, not of whole bodies


def normalize_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised link targets of every page, in order, empty targets dropped."""
    return wiki.normalize_links(extract_links(spark, tables_dir))


def distinct_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One edge per distinct target of each record, red links included."""
    return _graph(spark, tables_dir).all_links


def page_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct normalised titles of the records."""
    return wiki.page_vertices(wiki.record_targets(_records(spark, tables_dir)))


def count_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct titles (not records)."""
    return g.count_pages(page_vertices(spark, tables_dir))


def outlink_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with its sorted surviving out-link targets."""
    wg = _graph(spark, tables_dir)
    return g.link_lists(wg.edges, wg.pages, "out", total_edges=_edge_total(wg))


def inlink_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with the sorted titles of the pages linking to it."""
    wg = _graph(spark, tables_dir)
    return g.link_lists(wg.edges, wg.pages, "in", total_edges=_edge_total(wg))


def _edge_total(wg: WikiGraph) -> int:
    return wg.records.agg(F.coalesce(F.sum(F.size("targets")), F.lit(0))).first()[0]


def rank_wiki_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages with rank >= 5/N after eight updates, in rank order."""
    wg = _graph(spark, tables_dir)
    return final_report(wg.pages, wg.edges, n=wg.n)


def wanted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing pages that records link to, with linking pages and links."""
    wg = _graph(spark, tables_dir)
    titles = skew.maybe_broadcast(wg.pages.select(F.col("title").alias("_page")), wg.pages_bytes)
    red = wg.all_links.join(titles, wg.all_links["dst"] == titles["_page"], "left_anti")
    return (red.groupBy(F.col("dst").alias("target"))
            .agg(F.count_distinct("src").alias("linking_pages"),
                 F.count(F.lit(1)).alias("links")))


def top_linked_pages_by_namespace(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k most linked targets of each namespace, missing pages included; ties at the cut kept."""
    wg = _graph(spark, tables_dir)
    target = F.col("target")
    counted = (wg.all_links.groupBy(F.col("dst").alias("target")).agg(F.count(F.lit(1)).alias("in_links"))
               .withColumn("namespace", F.when(target.startswith("File:"), "File")
                           .when(target.startswith("Category:"), "Category").otherwise("none"))
               .persist(StorageLevel.MEMORY_AND_DISK))
    cut = F.lit(None).cast("long")
    for namespace in ("File", "Category", "none"):  # k counts each, merged from every partition's own
        least = (counted.where(F.col("namespace") == namespace).select("in_links")
                 .orderBy(F.desc("in_links")).limit(k).agg(F.min("in_links")).first()[0])
        cut = F.when(F.col("namespace") == namespace, F.lit(least).cast("long")).otherwise(cut)
    placed = ordered_positions(counted.where(F.col("in_links") >= cut),
                               [F.col("namespace").asc(), F.col("in_links").desc(), target.asc()], "_place")
    starts = placed.groupBy("namespace").agg(F.min("_place").alias("_start"))
    totals = counted.groupBy("namespace").agg(F.sum("in_links").alias("namespace_links"))
    titles = wg.pages.select(F.col("title").alias("_page"))
    return (placed.join(F.broadcast(starts.join(totals, "namespace")), "namespace")  # three rows
            .join(skew.maybe_broadcast(titles, wg.pages_bytes), target == F.col("_page"), "left")
            .select("namespace", (F.col("_place") - F.col("_start") + 1).alias("position"), "target", "in_links",
                    F.col("_page").isNotNull().alias("is_page"), "namespace_links"))


def dead_end_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages without surviving out-links, with their in-degree."""
    wg = _graph(spark, tables_dir)
    outs = g.out_degrees(wg.edges, wg.pages)
    ins = g.in_degrees(wg.edges, wg.pages)
    return (outs.where(F.col("out_degree") == 0).join(ins, "title")
            .select("title", "in_degree"))


def orphan_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages no other page links to (self-links do not count), with out-degree."""
    wg = _graph(spark, tables_dir)
    linked = (wg.edges.where(F.col("src") != F.col("dst"))
              .select(F.col("dst").alias("title")).distinct())
    outs = g.out_degrees(wg.edges, wg.pages)
    return outs.join(linked, "title", "left_anti").select("title", "out_degree")


def duplicate_title_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles given by two or more records, merged into one vertex."""
    records = _records(spark, tables_dir)
    parsed = (records
              .select(*wiki.RECORD_KEY,
                      wiki.markup.raw_title("xml").alias("raw_title"),
                      wiki.markup.distinct_body_targets(
                          wiki.markup.page_body("xml")).alias("targets"))
              .withColumn("title", wiki.markup.normalise_whitespace("raw_title"))
              .where(F.col("title").isNotNull() & (F.col("title") != ""))
              .distinct())
    return (parsed.groupBy("title")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sort_array(F.collect_set("raw_title")).alias("raw_titles"),
                 F.sum(F.size("targets")).cast("long").alias("edges"))
            .where(F.col("records") >= 2))


def split_records(records: DataFrame, folder: str) -> None:
    """Write good records and, with the reason, those that cannot become pages."""
    good, bad = wiki.quarantine_bad_records(records)
    sinks.write_quarantine(bad, join_path(folder, "quarantine"))
    good.write.parquet(join_path(folder, "records"))


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that cannot become pages, with the reason.

    They are written to ``quarantine`` and the others to ``records`` of a new
    folder in the shared work folder, where later steps read the good ones.
    """
    split_records(_records(spark, tables_dir), folder := work_dir(spark, "checked-records"))
    return spark.read.schema("dump_file string, byte_offset bigint, reason string").json(
        join_path(folder, "quarantine"))


def comma_title_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comma titles whose links arrive only under the comma-less spelling."""
    wg = _graph(spark, tables_dir)
    comma = (wg.pages.where(F.col("title").contains(","))
             .select("title", F.regexp_replace("title", ",", "").alias("missed_target")))
    pages = skew.maybe_broadcast(wg.pages.select(F.col("title").alias("missed_target")),
                                 wg.pages_bytes)
    not_pages = comma.join(pages, "missed_target", "left_anti")
    counts = (wg.all_links.groupBy(F.col("dst").alias("missed_target"))
              .agg(F.count(F.lit(1)).alias("missed_links")))
    return not_pages.join(counts, "missed_target").select("title", "missed_target", "missed_links")


def graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile of the graph before and after dropping red links."""
    records = _records(spark, tables_dir)
    wg = build_wiki_graph(records)
    distinct_records = records.select(*wiki.RECORD_KEY).distinct().count()
    all_links = wg.records.agg(F.coalesce(F.sum(F.size("targets")), F.lit(0))).first()[0]
    edge_stats = wg.edges.agg(
        F.count(F.lit(1)).alias("edges"),
        F.coalesce(F.sum((F.col("src") == F.col("dst")).cast("long")), F.lit(0)).alias("self_links"),
    ).first()
    outs = g.out_degrees(wg.edges, wg.pages)
    ins = g.in_degrees(wg.edges, wg.pages)
    degree_stats = outs.join(ins, "title").agg(
        F.coalesce(F.sum((F.col("out_degree") == 0).cast("long")), F.lit(0)).alias("dead_ends"),
        F.coalesce(F.sum((F.col("in_degree") == 0).cast("long")), F.lit(0)).alias("orphans"),
        F.coalesce(F.max("in_degree"), F.lit(0)).alias("max_in_degree"),
    ).first()
    row = (distinct_records, wg.n, int(all_links), int(edge_stats["edges"]),
           int(edge_stats["self_links"]), int(degree_stats["dead_ends"]),
           int(degree_stats["orphans"]), int(degree_stats["max_in_degree"]))
    schema = ("records bigint, pages bigint, all_links bigint, edges bigint, self_links bigint, "
              "dead_ends bigint, orphans bigint, max_in_degree bigint")
    return spark.createDataFrame([row], schema)


def rank_convergence_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per iteration: total rank, rank on dead ends, L1 and max change."""
    wg = _graph(spark, tables_dir)
    graph = r.prepare_graph(wg.pages, wg.edges, n=wg.n)
    states = r.iterate(graph, snapshots=range(0, r.ITERATIONS + 1))
    if graph.n == 0:
        return spark.createDataFrame(
            [], "iteration int, total double, dead_end_rank double, "
                "l1_change double, max_change double")
    rows = []
    for k in range(1, r.ITERATIONS + 1):
        cur = states[k].select("title", "out_degree", "rank")
        prev = states[k - 1].select("title", F.col("rank").alias("_prev"))
        rows.append(cur.join(prev, "title").agg(
            F.lit(k).cast("int").alias("iteration"),
            F.sum("rank").alias("total"),
            F.coalesce(F.sum(F.when(F.col("out_degree") == 0, F.col("rank"))),
                       F.lit(0.0)).alias("dead_end_rank"),
            F.sum(F.abs(F.col("rank") - F.col("_prev"))).alias("l1_change"),
            F.max(F.abs(F.col("rank") - F.col("_prev"))).alias("max_change")))
    out = rows[0]
    for df in rows[1:]:
        out = out.unionByName(df)
    return out


def report_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages in the iteration 1 or 8 report: stayed, entered or left."""
    wg = _graph(spark, tables_dir)
    graph = r.prepare_graph(wg.pages, wg.edges, n=wg.n)
    states = r.iterate(graph, snapshots=(1, r.ITERATIONS))
    if graph.n == 0:
        return spark.createDataFrame(
            [], "title string, rank_1 double, rank_8 double, in_1 boolean, in_8 boolean, "
                "status string")
    bound = r.threshold(graph.n)
    both = (states[1].select("title", F.col("rank").alias("rank_1"))
            .join(states[r.ITERATIONS].select("title", F.col("rank").alias("rank_8")), "title")
            .withColumn("in_1", F.col("rank_1") >= F.lit(bound))
            .withColumn("in_8", F.col("rank_8") >= F.lit(bound))
            .where(F.col("in_1") | F.col("in_8")))
    status = (F.when(F.col("in_1") & F.col("in_8"), F.lit("stayed"))
              .when(F.col("in_8"), F.lit("entered")).otherwise(F.lit("left")))
    return both.select("title", "rank_1", "rank_8", "in_1", "in_8", status.alias("status"))


def approx_distinct_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct targets, red links included (HyperLogLog++)."""
    wg = _graph(spark, tables_dir)
    return wg.all_links.agg(
        F.approx_count_distinct("dst", rsd=0.005).cast("long").alias("distinct_targets"))


def write_link_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every page's out-link list as a text line; returns the lines."""
    folder = work_dir(spark, "outlink-lists")
    sinks.write_link_lists(outlink_lists(spark, tables_dir), folder)
    return sinks.read_back(spark, folder)


def write_page_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the single line ``N=⇥n``; returns it."""
    folder = work_dir(spark, "page-count")
    sinks.write_page_count(count_pages(spark, tables_dir), folder)
    return sinks.read_back(spark, folder)


def write_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the iteration 8 report as one ordered file; returns its lines."""
    folder = work_dir(spark, "ranking")
    return sinks.write_ranking(rank_wiki_records(spark, tables_dir), folder)
