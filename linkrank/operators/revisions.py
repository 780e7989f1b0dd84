"""Page revisions: latest revision per page, merges, link changes.

Revision rows are (edit_id, title, rev_time, arrived_at, wikitext); a null
wikitext deletes the page. A page is the title with every whitespace
character replaced by ``_``. The latest revision of a page has the greatest
rev_time, ties broken by the greater edit_id; arrival time plays no part,
so late and repeated deliveries never change the outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions import markup
from linkrank.operators.graph import empty_strings
from linkrank.operators.sequence import with_previous

TABLE_SCHEMA = "title string, edit_id bigint, rev_time timestamp, wikitext string"


def with_page(edits: DataFrame) -> DataFrame:
    """Revisions with ``title`` replaced by the page name."""
    return edits.withColumn("title", markup.normalise_whitespace("title"))


def latest_per_page(edits: DataFrame) -> DataFrame:
    """(title, edit_id, rev_time, wikitext) of each page's latest revision.

    Deletions are kept (null wikitext) so that a later merge still knows a
    page was deleted. ``max_by`` is partially aggregated, so a page with a
    very large number of revisions costs one row per map task.
    """
    paged = with_page(edits)
    latest = paged.groupBy("title").agg(
        F.max_by(F.struct("edit_id", "rev_time", "wikitext"),
                 F.struct("rev_time", "edit_id")).alias("_r"))
    return latest.select("title", "_r.edit_id", "_r.rev_time", "_r.wikitext")


def merge_latest(current: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` (latest-per-page rows) into ``current``.

    Both sides hold (title, edit_id, rev_time, wikitext) with deletions as
    null wikitext. A change replaces the stored row only when it is newer
    by (rev_time, edit_id), so a late or repeated delivery changes nothing.
    """
    if current is None:
        return changes
    both = current.select("title", "edit_id", "rev_time", "wikitext").unionByName(
        changes.select("title", "edit_id", "rev_time", "wikitext"))
    return latest_per_page(both.withColumn("arrived_at", F.lit(None).cast("timestamp")))


def live(table: DataFrame) -> DataFrame:
    """Current pages only: deletions removed."""
    return table.where(F.col("wikitext").isNotNull())


def current_pages(edits: DataFrame) -> DataFrame:
    """One row per page whose latest revision is not a deletion."""
    return live(latest_per_page(edits))


def page_links(pages: DataFrame) -> DataFrame:
    """(title, targets): distinct normalised targets of each page's wikitext."""
    return pages.select("title", markup.distinct_body_targets(
        F.coalesce(F.col("wikitext"), F.lit(""))).alias("targets"))


def revision_targets(edits: DataFrame) -> DataFrame:
    """(edit_id, title, rev_time, targets) of each distinct revision; a deletion has no targets."""
    return (with_page(edits)
            .select("edit_id", "title", "rev_time",
                    F.array_sort(F.array_distinct(markup.body_targets(
                        F.coalesce(F.col("wikitext"), F.lit(""))))).alias("targets"))
            .distinct())  # rows without their text


def target_changes(revs: DataFrame) -> DataFrame:
    """Targets each revision added and removed against the page's previous one."""
    paired = with_previous(revs, "title", ["rev_time", "edit_id"], ["targets"])
    prev = F.coalesce(F.col("prev_targets"), empty_strings())
    return paired.select(
        "edit_id", "title", "rev_time",
        F.array_sort(F.array_except(F.col("targets"), prev)).alias("added"),
        F.array_sort(F.array_except(prev, F.col("targets"))).alias("removed"))


def link_changes(edits: DataFrame) -> DataFrame:
    """Targets each revision added and removed against the page's previous one.

    Identical repeated rows count once; a deletion has no targets; the
    first revision of a page adds all its targets.
    """
    return target_changes(revision_targets(edits))


def daily_changes(revs: DataFrame) -> DataFrame:
    """(day, added, removed): links added and removed on each day with a revision."""
    return (target_changes(revs).groupBy(F.to_date("rev_time").alias("day"))
            .agg(F.sum(F.size("added")).alias("added"), F.sum(F.size("removed")).alias("removed")))
