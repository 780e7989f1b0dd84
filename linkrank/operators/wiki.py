"""Dump records to pages, links, vertices and edges.

Input records have the columns ``dump_file``, ``byte_offset`` and ``xml``.
The same record can arrive twice (a scanner read it twice); such copies share
``dump_file`` and ``byte_offset``, are identical, and count once.
De-duplication happens on the narrowest rows that still carry what the caller
needs, so the shuffle it costs carries titles and link targets rather than
whole page bodies wherever possible. Because copies are identical, it is a
``distinct()`` of whole derived rows: a hash aggregation with partial
(map-side) de-duplication, rather than a sort of every record.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions import markup
from linkrank.operators import skew

RECORD_KEY = ["dump_file", "byte_offset"]


def _has_title(title: str = "title"):
    return F.col(title).isNotNull() & (F.col(title) != "")


def once_each(spark: SparkSession, path: str) -> DataFrame:
    """The records of the Parquet files at ``path``, each record once, without moving their text.

    Only the keys are grouped, to find records that occur again and the place
    of their first copy. That table is broadcast if it is measured to be small.
    """
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    records = spark.read.parquet(path)
    again = (records.select(*RECORD_KEY, place.alias("_place")).groupBy(*RECORD_KEY)
             .agg(F.count(F.lit(1)).alias("_copies"), F.min("_place").alias("_first")).where("_copies > 1")
             .drop("_copies").persist(StorageLevel.MEMORY_AND_DISK))
    _, size = skew.measured_bytes(again.select("dump_file", F.col("_first.file").alias("file")), ["dump_file", "file"])
    return (records.select("*", place.alias("_place")).join(skew.maybe_broadcast(again, size), RECORD_KEY, "left")
            .where(F.col("_first").isNull() | (F.col("_first") == F.col("_place"))).select(records.columns))


def parse_pages(records: DataFrame, deduplicate: bool = True) -> DataFrame:
    """One row per distinct record with a non-empty title: title and body.

    Columns: dump_file, byte_offset, title, body. Callers that reduce the
    bodies can do so first and drop repeated rows then (``deduplicate=False``).
    """
    pages = (records
            .select(*RECORD_KEY,
                    markup.page_title("xml").alias("title"),
                    markup.page_body("xml").alias("body"))
            .where(_has_title()))
    return pages.distinct() if deduplicate else pages


def extract_links(pages: DataFrame) -> DataFrame:
    """Raw ``[[...]]`` link markup of every page body, in order.

    Columns: dump_file, byte_offset, title, links.
    """
    return pages.select(*RECORD_KEY, "title", markup.wiki_links("body").alias("links"))


def normalize_links(links: DataFrame) -> DataFrame:
    """Normalised targets of every page's links, in order, repeats kept.

    Columns: dump_file, byte_offset, title, targets.
    """
    return links.select(*RECORD_KEY, "title", markup.link_targets("links").alias("targets"))


def record_targets(records: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Distinct targets of each distinct titled record, straight from the xml.

    The compact form the graph is built from: bodies are reduced to their
    link targets before the de-duplicating shuffle, so the shuffle never
    carries page text. Columns: the record key columns present, title,
    targets. Records read from files are unique by construction and need
    no de-duplication (``deduplicate=False``).
    """
    keys = [c for c in RECORD_KEY if c in records.columns]
    out = (records
           .select(*keys,
                   markup.page_title("xml").alias("title"),
                   markup.distinct_body_targets(markup.page_body("xml")).alias("targets"))
           .where(_has_title()))
    return out.distinct() if deduplicate else out


def distinct_links(record_links: DataFrame, targets: str = "targets") -> DataFrame:
    """One edge (src = record title, dst) per distinct target of each record.

    Records sharing a title each give their own edges, so parallel edges
    occur; self-links are kept. No shuffle.
    """
    return record_links.select(F.col("title").alias("src"),
                               F.explode(F.array_distinct(F.col(targets))).alias("dst"))


def page_vertices(pages: DataFrame) -> DataFrame:
    """The distinct page titles (column ``title``)."""
    return pages.select("title").distinct()


def quarantine_reason(xml: str = "xml"):
    """Why a record cannot become a page (null when it can)."""
    title = markup.raw_title(xml)
    return (F.when(title.isNull(), F.lit("no_title"))
            .when(title == "", F.lit("empty_title")))


def quarantine_bad_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct records into (good records, quarantined records).

    Good records keep their columns; quarantined ones are
    (dump_file, byte_offset, reason). A record without a text element is a
    valid page without links.
    """
    tagged = records.withColumn("reason", quarantine_reason("xml"))
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = (tagged.where(F.col("reason").isNotNull())
           .select(*RECORD_KEY, "reason").distinct())
    return good, bad
