"""Follow pages that only send readers on to another page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions import markup
from linkrank.operators.rank import checkpoint_state
from linkrank.operators.wiki import RECORD_KEY

REDIRECT = r"(?i)^\s*#redirect"


def redirect_targets(records: DataFrame) -> DataFrame:
    """Distinct titled records as (dump_file, byte_offset, title, targets, destination).

    ``destination`` is the first target of a record whose text begins with
    ``#REDIRECT`` in any case, else null. Texts are reduced to their targets
    before repeated records are dropped.
    """
    body = markup.page_body("xml")
    parsed = records.select(*RECORD_KEY, markup.page_title("xml").alias("title"),
                            markup.distinct_body_targets(body).alias("targets"), body.rlike(REDIRECT).alias("_sends"))
    return (parsed.where("title != ''")
            .select(*RECORD_KEY, "title", "targets", F.when(F.col("_sends"), F.get("targets", F.lit(0))).alias("destination"))
            .distinct())


def redirect_pages(records: DataFrame) -> DataFrame:
    """(title, destination) of pages all of whose records send readers to the same page."""
    found = records.groupBy("title").agg(
        F.min("destination").alias("destination"), F.max("destination").alias("_other"),
        F.count_if(F.col("destination").isNull()).alias("_texts"))
    return found.where("_texts = 0 and destination = _other").select("title", "destination")


def follow_redirects(redirects: DataFrame) -> DataFrame:
    """(title, end) of redirects: the first title on the way that is none, null if the way runs in a circle.

    ``redirects`` has each title once. Each turn doubles the steps that are
    known, so a chain takes as many turns as its length has binary digits.
    A turn that brings no more titles to their end leaves only circles.
    """
    sends = redirects.select(F.col("title").alias("end"), F.lit(False).alias("_there"))
    ways = checkpoint_state(0, redirects.select("title", F.col("destination").alias("end")).join(sends, "end", "left")
                            .select("title", "end", F.coalesce("_there", F.lit(True)).alias("there")))
    turn, before, waiting = 0, None, ways.where("not there").count()
    while waiting and waiting != before:
        turn += 1
        onward = ways.select(F.col("title").alias("end"), F.col("end").alias("_end"), F.col("there").alias("_there"))
        # Ends that are no redirects find nothing onward and stay. A union of both kinds would double the partitions.
        ways = checkpoint_state(turn, ways.join(onward, "end", "left").select(
            "title", F.coalesce("_end", "end").alias("end"), F.coalesce("_there", "there").alias("there")))
        before, waiting = waiting, ways.where("not there").count()
    return ways.select("title", F.when(F.col("there"), F.col("end")).alias("end"))
