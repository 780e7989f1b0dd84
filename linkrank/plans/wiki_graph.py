"""Build the link graph of a set of dump records.

Records (dump_file, byte_offset, xml) are reduced to (title, distinct
targets) inside the scan stage, de-duplicated on their location, and kept.
From there: pages are the distinct titles, all links are one edge per
distinct target per record, and edges are the links whose target is a page.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from linkrank.operators import graph as g
from linkrank.operators import skew, wiki


@dataclass
class WikiGraph:
    """Link graph of dump records.

    ``records``: (dump_file, byte_offset, title, targets), kept.
    ``pages``: distinct titles, kept. ``all_links``: (src, dst), red links
    included. ``edges``: (src, dst) whose dst is a page. ``n``: page count.
    """

    records: DataFrame
    pages: DataFrame
    all_links: DataFrame
    edges: DataFrame
    n: int
    pages_bytes: int

    def release(self) -> None:
        self.pages.unpersist()
        self.records.unpersist()


def build_wiki_graph(records: DataFrame, deduplicate: bool = True) -> WikiGraph:
    """Graph of raw records with columns dump_file, byte_offset, xml.

    ``deduplicate=False`` for records that cannot repeat (read from files).
    """
    linked = wiki.record_targets(records, deduplicate).persist(StorageLevel.MEMORY_AND_DISK)
    pages = wiki.page_vertices(linked).persist(StorageLevel.MEMORY_AND_DISK)
    n, size = skew.measured_bytes(pages, ["title"])
    all_links = wiki.distinct_links(linked)
    edges = g.drop_red_links(all_links, pages, pages_bytes=size)
    return WikiGraph(linked, pages, all_links, edges, n, size)
