"""Group near-duplicate texts by MinHash with tensored banding.

Two small collections of bands are computed for each text. A table key is a
pair of bands, one of each collection, so 14 + 14 bands of three hashes serve
196 tables of six hashes. Texts that share a key are candidates; the most
connected text of a bucket, its hub, stands for it, and all texts of its
buckets are compared on their full sets of shingles, also those unlike the
hub: two of them may still be near copies of each other. Large surroundings
are searched in blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.words import Words, binary_column, slices, split_words
from linkrank.operators.skew import maybe_broadcast
from linkrank.session import work_dir

BANDS, BAND_HASHES = 14, 3
#: Shingles in a block of sets; a task compares one block or two at a time. Texts with few distinct shingles
#: count by their length, a shingle for each ``SHINGLE_BYTES``.
BLOCK_SHINGLES, SHINGLE_BYTES = 1_000_000, 16

_random = np.random.default_rng(20)
_FACTORS = _random.integers(1, 2**63, 2 * BANDS * BAND_HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct runs of ``size`` words; fewer words are one run."""
    words: Words = split_words(texts)
    spelled = words.vocabulary.cast(pa.large_binary()).to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, spelled), np.uint64, len(spelled))
    word = hashes[words.ids] if len(spelled) else hashes
    runs = np.zeros(max(len(word) - size + 1, 0), np.uint64)
    for k in range(size):
        runs = _mixed(runs + word[k:len(runs) + k]) if len(runs) else runs
    sets = []
    for a, b in zip(words.starts.tolist(), words.starts[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(runs[a:b - size + 1]))
        else:
            whole = np.full(min(b - a, 1), b - a, np.uint64)
            for k in range(a, b):
                whole = _mixed(whole + word[k])
            sets.append(whole)
    return sets


def _bands(shingles: np.ndarray) -> np.ndarray:
    least = np.full(len(_FACTORS), ~np.uint64(0))
    for at in range(0, len(shingles), 1 << 16):
        part = shingles[at:at + (1 << 16)]
        np.minimum(least, (part * _FACTORS[:, None]).min(1), out=least)
    keys = np.arange(1, 2 * BANDS + 1, dtype=np.uint64)
    for column in least.reshape(-1, BAND_HASHES).T:
        keys = _mixed(keys + column)
    return keys.view(np.int64)


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, weight, set_key, bands`` of ``doc_id, text``; equal sets, equal keys."""
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, n_shingles long, " \
             "weight long, set_key binary, bands array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), size)
                lengths = np.array([len(s) for s in sets], np.int64)
                sizes = pc.binary_length(binary_column(part.column("text"))).to_numpy() // SHINGLE_BYTES
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), pa.array(lengths), pa.array(np.maximum(lengths, sizes)),
                     pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                     pa.array([_bands(s) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                    names=["doc_id", "text_key", "n_shingles", "weight", "set_key", "bands"])

    return docs.mapInArrow(run, schema)


def _near_hubs(sets: DataFrame) -> DataFrame:
    """``hub, set_key``: each set with the hubs of its buckets, and each hub with itself."""
    bands = sets.select("set_key", F.posexplode("bands").alias("place", "band"))
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    first = F.col("place") < BANDS
    held = (bands.join(shared, "band").groupBy("set_key")
            .agg(F.sum("held").alias("links"), F.collect_list(F.when(first, F.col("band"))).alias("a"),
                 F.collect_list(F.when(~first, F.col("band"))).alias("b")))
    tables = (held.select("set_key", "links", "b", F.explode("a").alias("a"))
              .select("set_key", "links", "a", F.explode("b").alias("b"))
              .select(F.xxhash64("a", "b").alias("table"), "set_key", "links"))
    hubs = (tables.groupBy("table").agg(F.max(F.struct("links", "set_key"))["set_key"].alias("hub"),
                                        F.count(F.lit(1)).alias("n")).where("n > 1"))
    near = tables.join(hubs, "table").select("hub", "set_key").distinct()
    return near


def _connected_with(sets: list[np.ndarray], seeds: Iterable[int], least: float) -> np.ndarray:
    """For each set, the first of ``seeds`` that links connect it with, or -1.

    Linked sets share so many shingles that, with both sorted rarest first, one
    shared shingle is among the first few (the prefix) of each. Only sets with a
    common prefix shingle are compared. A set once reached is not looked at
    again, so the many copies in a group cost one comparison each.
    """
    _, elements, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.empty(len(held), np.int64)
    order[np.argsort(held, kind="stable")] = np.arange(len(held))  # rarest first
    lengths = np.array([len(s) for s in sets])
    firsts = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(sets)), lengths)
    elements = np.sort(owner * len(held) + order[elements]) - owner * len(held)
    starts = lengths - np.ceil(least * lengths - 1e-9).astype(np.int64) + 1
    prefix = np.flatnonzero(np.arange(len(elements)) - firsts[owner] < starts[owner])
    prefix = prefix[np.argsort(elements[prefix], kind="stable")]
    holders = owner[prefix]
    ends = np.cumsum(np.bincount(elements[prefix], minlength=len(held)))
    left: dict[int, np.ndarray] = {}  # holders of a prefix shingle that were not reached when last looked at
    marked, found = np.zeros(len(held), bool), np.full(len(sets), -1)

    def linked(one: int) -> np.ndarray:
        near = [holders[:0]]
        for e in elements[firsts[one]:firsts[one] + starts[one]].tolist():
            some = left[e] if e in left else holders[ends[e - 1] if e else 0:ends[e]]
            if len(some):
                left[e] = some = some[found[some] < 0]
                near.append(some)
        near = np.unique(np.concatenate(near))
        if not len(near):
            return near
        sizes = lengths[near]
        begins = np.cumsum(sizes) - sizes
        own = elements[firsts[one]:firsts[one] + lengths[one]]
        marked[own] = True
        both = np.add.reduceat(marked[elements[np.arange(sizes.sum()) + np.repeat(firsts[near] - begins, sizes)]]
                               .astype(np.int32), begins)
        marked[own] = False
        # A share of exactly `least` counts.
        return near[both / (sizes + lengths[one] - both) >= least - 1e-12]

    for seed in seeds:
        reached = [seed] if found[seed] < 0 else []
        found[reached] = seed
        while reached:
            more = linked(reached.pop())
            found[more] = seed
            reached += more.tolist()
    return found


def _search(near: DataFrame, texts: DataFrame, size: int, least: float) -> DataFrame:
    """``hub, one, other``: links found in each ``hub, part, block`` of ``near``.

    Links are searched from the sets marked ``start``, the hub first; ``other``
    is null for those not connected with the hub.
    """
    rows = near.join(texts, "set_key").select("hub", "part", "block", "set_key", "start", "text")

    def run(table: pa.Table) -> pa.Table:
        keys = table.column("set_key").to_pylist()
        hub = table.column("hub")[0].as_py()
        starts = np.flatnonzero(table.column("start").to_numpy()).tolist()
        starts.sort(key=lambda i: keys[i] != hub)
        sets = [s for batch in table.select(["text"]).to_batches() for part in slices(batch, "text")
                for s in shingle_sets(part.column("text"), size)]
        seeds = _connected_with(sets, starts, least).tolist()
        links = [(a, b) for b, a in enumerate(seeds) if a not in (b, -1)]
        outside = [i for i in starts if keys[seeds[i]] != hub]
        one = [keys[a] for a, _ in links] + [keys[a] for a in outside]
        other = [keys[b] for _, b in links] + [None] * len(outside)
        return pa.table({"hub": pa.array([hub] * len(one), pa.binary()), "one": pa.array(one, pa.binary()),
                         "other": pa.array(other, pa.binary())})

    return rows.groupBy("hub", "part", "block").applyInArrow(run, "hub binary, one binary, other binary")


def _saved(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _blocks() -> Column:
    """How many blocks the sets of a group fill."""
    return F.ceil(F.sum("weight") / BLOCK_SHINGLES).cast("int")


def _find_links(sets: DataFrame, docs: DataFrame, size: int, least: float, folder: str) -> DataFrame:
    """Links ``one, other`` that connect all sets of a group."""
    near = _saved(_near_hubs(sets), f"{folder}/near")
    weighed = near.join(sets.select("set_key", "weight"), "set_key")
    sizes = weighed.groupBy("hub").agg(_blocks().alias("blocks"))
    block = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)  # the hub is in each block
    placed = _saved(weighed.join(sizes, "hub").select("hub", "set_key", "weight", F.explode(
        F.when(F.col("hub") == F.col("set_key"), every).otherwise(F.array(block))).alias("block")), f"{folder}/placed")
    # One text stands for all with the same set.
    wanted = near.select("set_key").distinct().join(sets.select("set_key", "sample"), "set_key") \
        .select("set_key", F.col("sample.doc_id").alias("_id"), F.col("sample.text_key").alias("_key"))
    count = wanted.count()
    texts = docs.join(maybe_broadcast(wanted, 64 * count),
                      F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))) \
        .select("set_key", "text").dropDuplicates(["set_key"])
    first = placed.select("hub", F.lit(0).alias("part"), "block", "set_key", F.lit(True).alias("start"))
    found = _saved(_search(first, texts, size, least), f"{folder}/found")
    links = found.where("other is not null").select("one", "other")
    # Sets that one block left outside may be linked to sets in the hub's other blocks. They are
    # dealt out to parts, and each part is searched with each block.
    outside = _saved(found.where("other is null").select("hub", F.col("one").alias("set_key"))
                     .join(sizes.where("blocks > 1"), "hub").join(sets.select("set_key", "weight"), "set_key"),
                     f"{folder}/outside")
    if outside.isEmpty():
        return links
    parts = outside.groupBy("hub").agg(_blocks().alias("parts"))
    part = F.pmod(F.xxhash64("set_key", F.lit(1)), F.col("parts")).cast("int")  # not in step with the blocks
    again = outside.join(parts, "hub").select("hub", part.alias("part"), F.explode(every).alias("block"), "set_key",
                                              F.lit(True).alias("start"))
    blocks = placed.join(parts, "hub").select("hub", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                                              "block", "set_key", F.lit(False).alias("start"))
    pairs = blocks.unionByName(again).groupBy("hub", "part", "block", "set_key").agg(F.max("start").alias("start"))
    more = _saved(_search(pairs, texts, size, least), f"{folder}/found-again")
    return links.unionByName(more.where("other is not null").select("one", "other"))


def connected(links: DataFrame, folder: str) -> DataFrame:
    """``node, root`` for each node of ``links (one, other)``; the root is a group's smallest node.

    Each turn moves a node's neighbours to its smallest one, first the larger
    neighbours, then the smaller, until only stars are left.
    """
    edges = links.where("one <> other").select(F.greatest("one", "other").alias("v"), F.least("one", "other").alias("u"))
    edges, turn, before = _saved(edges.distinct(), f"{folder}/edges-0"), 0, None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("v").alias("node"), F.col("u").alias("root"))
        before, turn = state, turn + 1
        both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.min("u").alias("m")).select("v", F.least("v", "m").alias("m"))
        large = both.where("u > v").join(least, "v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(least, "v").select(F.explode(F.array(
            F.struct("v", F.col("m").alias("u")), F.struct(F.col("u").alias("v"), F.col("m").alias("u")))).alias("e"))
        edges = _saved(small.select("e.v", "e.u").where("v <> u").distinct(), f"{folder}/edges-{turn}")


def _text_key(text: Column) -> Column:
    return F.xxhash64(text)


def group_near_duplicates(docs: DataFrame, size: int = 5, least: float = 0.8, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """``doc_id, text_key, n_shingles, set_key, group_key, component_id, kept`` for each row.

    Two texts are linked if their sets of ``size``-word shingles have a Jaccard
    similarity of ``least`` or more (above 0.5). ``component_id`` is the smallest id among
    all that links reach, and ``kept`` marks the row with that id. Texts
    without words, null ones too, are linked with nothing. Rows without an id
    are grouped, but only an id can be a ``component_id``.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "near-duplicates")
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                         F.coalesce(_text_key(F.col(text)), F.lit(0)).alias("text_key"))
    rows = _saved(_signatures(source, size), f"{folder}/signatures")
    sets = _saved(rows.where("n_shingles > 0").groupBy("set_key").agg(
        F.max("weight").alias("weight"), F.first("bands").alias("bands"),
        F.min(F.struct("doc_id", "text_key")).alias("sample")), f"{folder}/sets")
    roots = connected(_find_links(sets, source, size, least, folder), folder)
    grouped = rows.drop("bands", "weight").join(roots, F.col("set_key") == F.col("node"), "left") \
        .withColumn("group_key", F.coalesce("root", "set_key")).drop("node", "root")
    smallest = grouped.where("n_shingles > 0").groupBy("group_key").agg(F.min("doc_id").alias("_smallest"))
    joined = grouped.join(smallest, "group_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("_smallest")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "text_key", "n_shingles", "set_key", "group_key", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, least: float = 0.8, doc_id: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that with the smallest id.

    Rows without words all stay, except that equal rows (id and text) count once.
    """
    grouped = group_near_duplicates(docs, size, least, doc_id, text).persist(StorageLevel.DISK_ONLY)
    row = F.struct("doc_id", "text_key")
    with_id = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")
    best = grouped.where("n_shingles > 0").groupBy("group_key").agg(F.min(with_id).alias("best"))
    lost = (grouped.where("n_shingles > 0").join(best, "group_key").where(with_id != F.col("best"))
            .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct())
    same = (F.col(doc_id).eqNullSafe(F.col("_id"))) & (F.coalesce(_text_key(F.col(text)), F.lit(0)) == F.col("_key"))
    left = docs.join(maybe_broadcast(lost, 32 * lost.count()), same, "left_anti")
    again = grouped.groupBy(row.alias("row")).count().where("count > 1").select(
        F.col("row.doc_id").alias("_id"), F.col("row.text_key").alias("_key"))
    n = again.count()
    if not n:
        return left
    again = maybe_broadcast(again, 32 * n)
    return left.join(again, same, "left_anti").unionByName(
        left.join(again, same, "left_semi").dropDuplicates([doc_id, text]))
