"""Links among texts that all share one bucket."""

from __future__ import annotations

from pyspark.sql import functions as F

from linkrank.llm import near_duplicates
from linkrank.session import work_dir


def groups_in_one_bucket(spark, texts):
    """The ids that links connect when every text has the same bands."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("text_key", F.xxhash64("text"))
    same = F.array(*[F.lit(i).cast("long") for i in range(2 * near_duplicates.BANDS)])
    folder = work_dir(spark, "one-bucket")
    sets = near_duplicates._saved(near_duplicates._signatures(docs, 5).withColumn("bands", same)
                                  .withColumn("sample", F.struct("doc_id", "text_key")), f"{folder}/sets")
    links = near_duplicates._find_links(sets, docs, 5, 0.8, folder)
    ids = {r.set_key: r.doc_id for r in sets.collect()}
    groups = {}
    for r in near_duplicates.connected(links, folder).collect():
        groups.setdefault(r.root, {ids[r.root]}).add(ids[r.node])
    return sorted(map(sorted, groups.values()))


def pairs(n):
    """Texts 2k and 2k + 1 are near copies; other texts have nothing in common."""
    return [" ".join([f"p{k // 2}w{i}" for i in range(50)] + [f"end{k}"]) for k in range(2 * n)]


def test_near_copies_unlike_the_hub_are_linked(spark):
    assert groups_in_one_bucket(spark, pairs(6)) == [[2 * k, 2 * k + 1] for k in range(6)]


def test_blocks_stay_small_when_most_texts_are_unlike_the_hub(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 1000)
    search, largest = near_duplicates._search, []

    def watched(near, *rest):
        groups = near.groupBy([c for c in ("hub", "part", "block") if c in near.columns]).count()
        largest.append(groups.agg(F.max("count")).first()[0])
        return search(near, *rest)

    monkeypatch.setattr(near_duplicates, "_search", watched)
    # 200 texts of 47 shingles: about 21 in a block, 42 in two.
    assert groups_in_one_bucket(spark, pairs(100)) == [[2 * k, 2 * k + 1] for k in range(100)]
    assert len(largest) == 2 and max(largest) < 80
