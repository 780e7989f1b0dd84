"""Writers for the text formats: link lists, rank state, rankings, counts.

Lists and states are written by all tasks in parallel (one part file per
partition). Rankings and the page count are single files by definition, so
one task writes them and sorts the ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions import text


def write_lines(lines: DataFrame, path: str, single_file: bool = False,
                order_by: str | None = None) -> None:
    """Write column ``line`` as plain text (no quoting, no header)."""
    out = lines.repartition(1) if single_file else lines
    if order_by is not None:  # after the move into one task, which keeps no order
        out = out.sortWithinPartitions(order_by)
    out.select("line").write.mode("errorifexists").text(path)


def link_list_lines(lists: DataFrame, column: str = "outlinks") -> DataFrame:
    """(line) per page: ``title⇥a⇥b...``, or ``title⇥`` without neighbours."""
    return lists.select(text.list_line("title", column).alias("line"))


def write_link_lists(lists: DataFrame, path: str, column: str = "outlinks") -> DataFrame:
    """Write link lists; returns the written lines."""
    lines = link_list_lines(lists, column)
    write_lines(lines, path)
    return lines


def rank_state_lines(state: DataFrame, column: str = "outlinks") -> DataFrame:
    """(line) per page: ``title, rank⇥a⇥b...`` with shortest round-trip ranks."""
    return state.select(text.rank_state_line("title", text.double_text("rank"),
                                             column).alias("line"))


def write_rank_state(state: DataFrame, path: str, column: str = "outlinks") -> DataFrame:
    """Write a rank state (title, rank, outlinks); returns the written lines."""
    lines = rank_state_lines(state, column)
    write_lines(lines, path)
    return lines


def ranking_lines(report: DataFrame) -> DataFrame:
    """(position, line) with ``title⇥rank`` lines."""
    return report.select("position", text.ranking_line("title", text.double_text("rank"))
                         .alias("line"))


def write_ranking(report: DataFrame, path: str) -> DataFrame:
    """Write (position, title, rank) as one ordered file of ``title⇥rank``."""
    lines = ranking_lines(report)
    write_lines(lines, path, single_file=True, order_by="position")
    return lines


def page_count_lines(count: DataFrame) -> DataFrame:
    """(line) ``N=⇥n`` from a one-row DataFrame with column ``n``."""
    return count.select(text.page_count_line("n").alias("line"))


def write_page_count(count: DataFrame, path: str) -> DataFrame:
    """Write the page count as one single-line file; returns that line."""
    lines = page_count_lines(count)
    write_lines(lines, path, single_file=True)
    return lines


def write_quarantine(bad: DataFrame, path: str) -> None:
    """Write quarantined rows (any columns, one ``reason``) as JSON lines."""
    bad.write.mode("errorifexists").json(path)


def read_back(spark: SparkSession, path: str) -> DataFrame:
    """The lines of written text files (column ``line``)."""
    return spark.read.text(path).select(F.col("value").alias("line"))
