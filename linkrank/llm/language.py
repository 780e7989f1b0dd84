"""Tell the language of a text by hyperdimensional profiles.

Each letter has a random vector of +1 and -1. Three letters in a row bind into
the product of their vectors, shifted by place. A text is the sum of its
bindings, a language's prototype the sum of all its texts, and a text belongs
to the prototype with the nearest direction (cosine).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.words import binary_column, slices, with_text_columns

DIMENSIONS = 1024
#: Languages summed up together, and sums that a task holds before it passes them on.
LANGUAGE_BLOCK, HELD_SUMS = 32, 1024
#: Different letter triples whose vectors are held at once, and texts whose sums are.
TRIPLE_BLOCK, ROW_BLOCK = 4096, 4096
#: Prediction for a text without a letter.
UNKNOWN = "und"
_BITS = 21  # of a code point
_SEED = 77


class Prototypes(NamedTuple):
    languages: list[str | None]
    directions: np.ndarray  # one unit vector for each language


#: Finds null for each text with a letter.
NOTHING_LEARNT = Prototypes([None], np.zeros((1, DIMENSIONS)))


def _small_letters() -> np.ndarray:
    """For each code point, its small letter (0: no letter), made once by each worker."""
    global _SMALL
    if _SMALL is None:
        _SMALL = np.fromiter((ord(c.lower()[0]) if c.isalpha() else 0 for c in map(chr, range(0x110000))), np.uint32, 0x110000)
    return _SMALL


_SMALL: np.ndarray | None = None
_LETTERS: dict[int, np.ndarray] = {}


def _letter_vector(point: int) -> np.ndarray:
    """The same random signs for a letter in every task; word ends (0) have theirs too."""
    if point not in _LETTERS:
        signs = np.random.default_rng((_SEED, point)).integers(0, 2, DIMENSIONS, np.int8)
        _LETTERS[point] = (2 * signs - 1).astype(np.int8)
    return _LETTERS[point]


def _bindings(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, numbers, counts) of the letter triples of each text, and the triples' vectors, block by block.

    A block has at most ``TRIPLE_BLOCK`` different triples, since their
    vectors take a thousand times the space of the letters.
    """
    small = _small_letters()
    found = []
    for row, text in enumerate(binary_column(texts).to_pylist()):
        letters = small[np.frombuffer(text.decode().encode("utf-32-le"), np.uint32)]
        # Word ends: one 0 between words and on both sides.
        letters = np.concatenate(([0], letters, [0])).astype(np.int64)
        letters = letters[(letters > 0) | np.concatenate(([True], letters[:-1] > 0))]
        if len(letters) < 3:
            continue
        letters = letters if letters[-1] == 0 else np.append(letters, 0)
        triples, counts = np.unique((letters[:-2] << 2 * _BITS) | (letters[1:-1] << _BITS) | letters[2:],
                                    return_counts=True)
        found.append((np.full(len(triples), row), triples, counts))
    if not found:
        return
    rows, triples, counts = map(np.concatenate, zip(*found))
    found.clear()
    distinct, numbers = np.unique(triples, return_inverse=True)
    del triples
    for first in range(0, len(distinct), TRIPLE_BLOCK):
        block = distinct[first:first + TRIPLE_BLOCK]
        vectors = np.ones((len(block), DIMENSIONS), np.int8)
        for place in range(3):
            points, at = np.unique((block >> place * _BITS) & ((1 << _BITS) - 1), return_inverse=True)
            vectors *= np.roll(np.stack([_letter_vector(int(p)) for p in points]), place, axis=1)[at]
        here = slice(None) if len(block) == len(distinct) else np.flatnonzero(numbers // TRIPLE_BLOCK == first // TRIPLE_BLOCK)
        yield rows[here], numbers[here] - first, counts[here], vectors.astype(np.float32)


def learn_prototypes(docs: DataFrame, lang: str = "lang", text: str = "text") -> Prototypes:
    """Prototypes of the languages in ``lang`` from all its texts; null languages teach nothing."""
    source = docs.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))

    def table(sums: dict[str, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()),
                                           pa.array(list(sums.values()), pa.list_(pa.float64()))], names=["lang", "bundle"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                languages = part.column("lang").dictionary_encode()
                names, owner = languages.dictionary.to_pylist(), languages.indices.to_numpy()
                for (rows, numbers, counts, vectors), first in product(_bindings(part.column("text")),
                                                                       range(0, len(names), LANGUAGE_BLOCK)):
                    some = names[first:first + LANGUAGE_BLOCK]
                    mine = owner[rows] // LANGUAGE_BLOCK == first // LANGUAGE_BLOCK
                    weights = np.bincount((owner[rows[mine]] - first) * len(vectors) + numbers[mine], counts[mine],
                                          len(some) * len(vectors))
                    bundles = weights.reshape(len(some), -1).astype(np.float32) @ vectors
                    for name, bundle in zip(some, bundles):
                        sums[name] = sums.get(name, 0) + bundle.astype(float)
                    if len(sums) > HELD_SUMS:
                        yield table(sums)
                        sums = {}
        yield table(sums)

    found = (source.mapInArrow(run, "lang string, bundle array<double>").groupBy("lang")
             .agg(Summarizer.sum(array_to_vector("bundle")).alias("bundle"))
             .select("lang", vector_to_array("bundle").alias("bundle")).orderBy("lang").toArrow())
    sums = found.column("bundle").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, DIMENSIONS)
    return Prototypes(found.column("lang").to_pylist(),
                      sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12))


def identify_language(docs: DataFrame, prototypes: Prototypes, text: str = "text",
                      keep_text: bool = True, names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``docs`` with the language found and a score (columns ``names``), the cosine with that language (at least 0).

    A null text, one without a letter, and any text when there are no
    prototypes get ``und`` and 0. Of equally near languages the first by name
    wins. Columns of ``docs`` with the new names are replaced.
    """
    directions = prototypes.directions.astype(np.float32)

    def compute(batch: pa.RecordBatch) -> list:
        found: list[str | None] = [UNKNOWN] * batch.num_rows
        scores = np.zeros(batch.num_rows)
        for top in range(0, batch.num_rows if len(directions) else 0, ROW_BLOCK):
            texts = batch.column(text).slice(top, ROW_BLOCK)
            bundles = np.zeros((len(texts), DIMENSIONS), np.float32)
            lettered = np.zeros(len(texts), bool)
            for rows, numbers, counts, vectors in _bindings(texts):
                starts = np.searchsorted(rows, np.arange(len(texts) + 1))
                for row in np.flatnonzero(np.diff(starts)).tolist():
                    own = slice(starts[row], starts[row + 1])
                    bundles[row] += counts[own].astype(np.float32) @ vectors[numbers[own]]
                    lettered[row] = True
            near = bundles @ directions.T
            best = near.argmax(1)
            lengths = np.maximum(np.linalg.norm(bundles, axis=1), 1e-12)
            scores[top:top + len(texts)] = np.clip(near[np.arange(len(texts)), best] / lengths, 0, 1)
            for row in np.flatnonzero(lettered).tolist():
                found[top + row] = prototypes.languages[best[row]]
        return [found, scores]

    return with_text_columns(docs, text, f"`{names[0]}` string, `{names[1]}` double", compute, keep_text)
