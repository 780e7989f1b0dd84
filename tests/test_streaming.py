"""Streams: restart resumes, replays change nothing, results equal the batch jobs."""

from __future__ import annotations

import datetime as dt
import os

from linkrank.operators import revisions as rev
from linkrank.streaming.churn import LinkChurn, start_churn_stream
from linkrank.streaming.revisions import EDIT_SCHEMA, CurrentWiki, start_revision_stream


def t(sec):
    return dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=sec)


# Made-up revisions in three arrival files; the third holds a late, older
# revision of A, a repeat, and the creation of C that B already links to.
ARRIVALS = [
    [(1, "A", t(10), t(11), "[[B]] [[C]]"), (2, "B", t(12), t(13), "[[A]]")],
    [(3, "A", t(20), t(21), "[[B]]"), (4, "B", t(22), t(23), None), (5, "B_x", t(5), t(24), "x")],
    [(6, "A", t(15), t(40), "[[Z]]"), (3, "A", t(20), t(21), "[[B]]"),
     (7, "C", t(30), t(41), "[[A]]"), (8, "B", t(31), t(42), "[[C]] [[A]]")],
]


def write_arrival(spark, folder, i):
    spark.createDataFrame(ARRIVALS[i], EDIT_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, f"arrival-{i}"))


def test_revision_stream_restarts_and_matches_batch(spark, scratch):
    source = os.path.join(scratch, "in")
    root = os.path.join(scratch, "wiki")
    ckpt = os.path.join(scratch, "ckpt")
    wiki = CurrentWiki(spark, root)
    write_arrival(spark, source, 0)
    write_arrival(spark, source, 1)
    q = start_revision_stream(spark, source, wiki, ckpt, publishers=[wiki.publish_edges],
                              available_now=True)
    q.awaitTermination()
    assert {x.title for x in wiki.current_pages().collect()} == {"A", "B_x"}
    versions = len(wiki.pages.versions())
    # A restart with the same checkpoint only processes the new file.
    write_arrival(spark, source, 2)
    wiki2 = CurrentWiki(spark, root)
    q = start_revision_stream(spark, source, wiki2, ckpt, publishers=[wiki2.publish_edges],
                              available_now=True)
    q.awaitTermination()
    assert len(wiki2.pages.versions()) == versions + 1
    all_rows = spark.createDataFrame([r for a in ARRIVALS for r in a], EDIT_SCHEMA)
    batch = rev.current_pages(all_rows)
    assert sorted(map(tuple, wiki2.current_pages().collect())) == sorted(map(tuple, batch.collect()))
    edges = sorted(map(tuple, wiki2.latest(wiki2.edges, "src string, dst string").collect()))
    assert edges == [("A", "B"), ("B", "A"), ("B", "C"), ("C", "A")]


def test_replayed_batch_is_not_applied_twice(spark, scratch):
    wiki = CurrentWiki(spark, os.path.join(scratch, "wiki"))
    merge = wiki.merge_batch()
    first = spark.createDataFrame(ARRIVALS[0], EDIT_SCHEMA)
    merge(first, 0)
    merge(spark.createDataFrame(ARRIVALS[1], EDIT_SCHEMA), 1)
    before = sorted(map(tuple, wiki.current_pages().collect()))
    merge(spark.createDataFrame(ARRIVALS[1], EDIT_SCHEMA), 1)
    assert sorted(wiki.pages.versions()) == [0, 1]
    assert sorted(map(tuple, wiki.current_pages().collect())) == before


def page(title, body):
    return f"<page><title>{title}</title><text>{body}</text></page>"


def test_late_revisions_change_days_already_counted(spark, scratch):
    """Made-up revisions of one page: the one between the two others arrives last, after a restart."""
    def day(number):
        return dt.datetime(2026, 3, number, 12, tzinfo=dt.timezone.utc)

    def count(rows):
        folder = os.path.join(scratch, "in", f"arrival-{rows[0][0]}")
        spark.createDataFrame(rows, EDIT_SCHEMA).coalesce(1).write.parquet(folder)
        churn = LinkChurn(spark, os.path.join(scratch, "churn"))
        start_churn_stream(spark, os.path.join(scratch, "in"), churn, os.path.join(scratch, "ckpt"),
                           available_now=True).awaitTermination()
        return {r.day.day: (r.added, r.removed) for r in churn.per_day().collect()}

    first, last = (1, "A", day(1), day(1), "[[X]] [[Y]]"), (3, "A", day(5), day(5), "[[Y]] [[Z]]")
    assert count([first, last]) == {1: (2, 0), 5: (1, 1)}
    # Now X goes on the third day, so that the fifth only adds Z.
    late = (2, "A", day(3), day(9), "[[Y]]")
    assert count([late, first, (4, "B", day(3), day(9), None)]) == {1: (2, 0), 3: (0, 1), 5: (1, 0)}
    # A batch that is repeated changes nothing.
    churn = LinkChurn(spark, os.path.join(scratch, "churn"))
    churn.merge_batch(spark.createDataFrame([late], EDIT_SCHEMA), 1)
    assert {r.day.day: (r.added, r.removed) for r in churn.per_day().collect()} == {1: (2, 0), 3: (0, 1), 5: (1, 0)}
