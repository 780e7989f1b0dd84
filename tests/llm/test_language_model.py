"""The language model's scores against plain Python, and its growth with the words that it has seen."""

from __future__ import annotations

import zlib
from collections import Counter
from math import exp, isclose, log, log10

from pyspark.sql import functions as F

from linkrank.llm import language_model as lm

TEXTS = ["the cat sat on the mat", "The dog sat\ton the log", None, "", "a cat and a dog and a cat", "the cat sat on the mat",
         "\u00e9tude in C", "the " * 40]


def plain_score(model: lm.Model, counts: Counter, words: list[str]) -> float:
    size, total = model.size, 0.0
    before = [0, 0]
    for word in [*words, lm.END]:
        pair = before[0] * 0x9E3779B1 + before[1] * 0x85EBCA77
        pair = ((pair + 2**63) % 2**64 - 2**63) >> 7  # as a signed number of 64 bits
        rows = [f % size.places + i * size.places for i, f in enumerate((*before, pair))]
        scores = [sum(float(model.weights[r][c]) for r in (*rows, -1)) for c in range(size.classes)]
        kind = model.own.get(word, size.own_classes + zlib.crc32(word[:2].encode()) % size.shared_classes)
        total += (scores[kind] - log(sum(map(exp, scores)))) / log(10)
        total += log10(counts[word] + 1) - log10(model.class_sizes[kind])
        before = [zlib.crc32(word.encode()) + 1, before[0]]
    return total


def test_scores_follow_the_weights(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string")
    scores, model = lm.train_and_score(docs, F.col("id") != 1)
    words = [(t or "").lower().split() for t in TEXTS]
    counts = Counter(w for i, own in enumerate(words) if i != 1 for w in [*own, lm.END])
    assert abs(model.weights[:-1]).max() > 0
    for row in scores.collect():
        assert isclose(row.score, plain_score(model, counts, words[row.id]), rel_tol=1e-4, abs_tol=1e-4), row


def test_probabilities_of_a_class_add_up(spark):
    """A class gives its words, and one unseen word if it is shared, a probability of 1 together."""
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string").withColumn("learn", F.lit(True))
    counts = lm.count_words(docs)
    model = lm.train(docs, counts)
    sums = Counter({c: 1.0 for c in range(model.size.own_classes, model.size.classes)})
    for row in counts.collect():
        kind = model.own.get(row.word, model.size.own_classes + zlib.crc32(row.word[:2].encode()) % model.size.shared_classes)
        sums[kind] += row.learnt + 1
    assert all(isclose(model.class_sizes[c], n) for c, n in sums.items())


def test_a_model_of_more_words_tells_more_apart():
    sizes = [lm.size_for(10 ** k) for k in range(10)]
    for small, large in zip(sizes, sizes[1:]):
        assert large.places > small.places and large.classes > small.classes
    assert lm.size_for(0).places >= 1 and lm.size_for(0).shared_classes >= 1
