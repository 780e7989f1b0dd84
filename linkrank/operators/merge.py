"""A wiki kept as one row per page, brought up to date with revisions.

A row is (title, changed_at, source, targets): when the page's text was last
written, whether that text came from a dump or an edit, and all its link
targets. A deleted page keeps its row, with null targets, so that an older
revision cannot bring it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions import markup
from linkrank.operators import graph as g
from linkrank.operators import revisions as rev
from linkrank.operators import skew
from linkrank.operators.wiki import RECORD_KEY


def pages_of_dump(records: DataFrame) -> DataFrame:
    """The pages of dump records; a page's time is the latest of its records' first timestamps.

    Each record gives each of its targets once, so two records of a page can
    give a target twice.
    """
    parsed = (records.select(*RECORD_KEY, markup.page_title("xml").alias("title"), markup.record_time("xml").alias("time"),
                             markup.distinct_body_targets(markup.page_body("xml")).alias("targets"))
              .where("title != ''").distinct())
    return parsed.groupBy("title").agg(F.max("time").alias("changed_at"), F.lit("dump").alias("source"),
                                       F.flatten(F.collect_list("targets")).alias("targets"))


def merge_edits(stored: DataFrame, edits: DataFrame) -> DataFrame:
    """``stored`` with each page's latest revision in place of a text that is not newer; new pages are added.

    Merging the same revisions again changes nothing.
    """
    latest = rev.latest_per_page(edits).select(
        "title", F.col("rev_time").alias("changed_at"), F.lit("edit").alias("source"),
        F.when(F.col("wikitext").isNotNull(), markup.distinct_body_targets("wikitext")).alias("targets"))
    fields = ["changed_at", "source", "targets"]
    old, new = (rows.select("title", F.struct(*fields).alias(name)) for rows, name in ((stored, "old"), (latest, "new")))
    both = old.join(new, "title", "full")
    keep_old = F.col("new").isNull() | (F.col("old.changed_at") > F.col("new.changed_at"))
    row = F.when(keep_old, F.col("old")).otherwise(F.col("new"))
    return both.select("title", row.alias("row")).select("title", *(F.col(f"row.{name}") for name in fields))


def outlinks(stored: DataFrame) -> DataFrame:
    """(title, source, outlinks) of all pages that exist, with their sorted links to others that do."""
    live = stored.where("targets is not null")
    pages = live.select("title")
    links = live.select(F.col("title").alias("src"), F.explode("targets").alias("dst"))
    _, size = skew.measured_bytes(pages, ["title"])
    lists = g.link_lists(g.drop_red_links(links, pages, size), pages)
    return live.select("title", "source").join(lists, "title")
