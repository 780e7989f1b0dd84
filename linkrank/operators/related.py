"""For every page the pages most similar to it, by who links to both.

Pages that exactly the same pages link to are alike to every other page, so
they are compared as one kind: the hundred thousand entries that only one list
names cost as much as one. Each page's links are paired in blocks, so a page
with very many links spreads over many tasks.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.order import ordered_positions
from linkrank.operators.reach import title_keys

MOST_RELATED = 10
#: Kinds of pages that one page links to and that are paired in one go.
BLOCK = 1000


def _pairs(links: DataFrame, block: int) -> DataFrame:
    """(kind, other, shared) for kinds, ``kind`` < ``other``, with a common linker; ``links`` has distinct (src, kind)."""
    sizes = links.groupBy("src").agg(F.ceil(F.count(F.lit(1)) / F.lit(block)).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("kind"), F.col("blocks")).cast("int")
    # A block meets each block of its page, itself included, in a group of two.
    placed = (links.join(sizes, "src").withColumn("block", mine)
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("src", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "block", "kind"))
    others = placed.select("src", "low", "high", F.col("block").alias("_block"), F.col("kind").alias("other"))
    met = placed.join(others, ["src", "low", "high"]).where(
        "kind < other and (block != _block or low = high)")
    return met.groupBy("kind", "other").agg(F.count(F.lit(1)).alias("shared"))


def related_pages(pages: DataFrame, edges: DataFrame, k: int = MOST_RELATED, block: int = BLOCK) -> DataFrame:
    """(title, position, related, shared, similarity): the ``k`` most similar pages of each page.

    ``shared`` counts the pages that link to both, ``similarity`` is its share
    of those that link to at least one. Order: similarity, then shared, both
    descending, then title. Pages that share no linker are not related.
    Repeated edges change nothing; a page linking to itself is one of its
    linkers. Work grows with the square of the kinds of pages that one page
    links to.
    """
    titles, key_of = title_keys(pages)
    links = edges.select(key_of(F.col("src")).alias("src"), key_of(F.col("dst")).alias("key")).distinct() \
        .persist(StorageLevel.MEMORY_AND_DISK)
    # Two 64-bit sums over the linkers, and their number, tell sets of linkers apart.
    linked_by = links.groupBy("key").agg(
        F.count(F.lit(1)).alias("linkers"), *(F.bit_xor(F.xxhash64("src", F.lit(i))).alias(f"_{i}") for i in (1, 2)))
    alike = (linked_by.join(titles, "key").select(F.struct("linkers", "_1", "_2").alias("alike"), "key", "title")
             .persist(StorageLevel.MEMORY_AND_DISK))
    # More than k + 1 pages of a kind are never listed for one page.
    by_title = Window.partitionBy("alike").orderBy("title")
    firsts = (alike.withColumn("place", F.row_number().over(by_title)).where(F.col("place") <= k + 1)
              .groupBy("alike").agg(F.sort_array(F.collect_list("title")).alias("members")))
    # A kind goes by the place of its first title among those of all kinds: a small number that also settles ties.
    kinds = (ordered_positions(firsts, [F.col("members")[0]], "number")
             .select("alike", F.struct("number", "alike.linkers").alias("kind"), "members")
             .persist(StorageLevel.MEMORY_AND_DISK))
    named = alike.join(kinds.select("alike", "kind"), "alike").select("key", "title", "kind").persist(StorageLevel.MEMORY_AND_DISK)
    pairs = _pairs(links.join(named.select("key", "kind"), "key").select("src", "kind").distinct(), block)
    # Each pair is found once and turned round here.
    turns = F.array(F.struct("kind", "other"), F.struct(F.col("other").alias("kind"), F.col("kind").alias("other")))
    both = (pairs.select(F.explode(turns).alias("turn"), "shared").select("turn.kind", "turn.other", "shared")
            .unionByName(kinds.select("kind", F.col("kind").alias("other"), F.col("kind.linkers").alias("shared")))
            .withColumn("similarity", F.col("shared") / (F.col("kind.linkers") + F.col("other.linkers") - F.col("shared"))))
    best_first = [F.desc("similarity"), F.desc("shared")]
    # Titles join only the few pairs that are left.
    near = (both.withColumn("place", F.row_number().over(Window.partitionBy("kind").orderBy(*best_first, "other.number")))
            .where(F.col("place") <= k + 1)
            .join(kinds.select(F.col("kind").alias("other"), "members"), "other")
            .select("kind", "shared", "similarity", F.explode("members").alias("related")))
    listed = (near.withColumn("place", F.row_number().over(Window.partitionBy("kind").orderBy(*best_first, "related")))
              .where(F.col("place") <= k + 1)
              .groupBy("kind").agg(F.sort_array(F.collect_list(F.struct("place", "related", "shared", "similarity"))).alias("list")))
    return (named.join(listed, "kind")
            .select("title", F.posexplode(F.slice(F.filter("list", lambda r: r["related"] != F.col("title")), 1, k)))
            .select("title", (F.col("pos") + 1).cast("long").alias("position"), "col.related", "col.shared", "col.similarity"))
