"""Rearrange texts so that a model learns to fill in a missing middle.

A text is a row of units: words with the white space before them. An indexable
skip list over them tells where any number of units ends: each link knows how
many units and how many characters it passes, so a few steps along the express
lanes and down lead to the exact place.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.words import with_text_columns

#: A word with the white space before it, or white space that ends a text.
UNIT = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Shares of texts rearranged, and of those in which the suffix comes first, in percent.
REARRANGED, SUFFIX_FIRST = 50, 80
SEED = 42
#: Links of one lane that a link of the lane above passes.
SPAN = 16


class UnitList:
    """An indexable skip list over the units of a text.

    ``lanes[0]`` has a link for each unit, each lane above one for ``SPAN``
    links below. A link is (units, characters) that it passes.
    """

    def __init__(self, characters: np.ndarray):
        links = np.stack([np.ones_like(characters), characters], axis=1)
        self.lanes = [links]
        while len(links) > SPAN:
            links = np.add.reduceat(links, np.arange(0, len(links), SPAN))
            self.lanes.append(links)

    def characters_before(self, rank: int) -> int:
        """Characters in the first ``rank`` units."""
        at = characters = 0
        for links in reversed(self.lanes):
            at *= SPAN  # the same place, one lane below
            while at < len(links) and links[at, 0] <= rank:
                rank -= int(links[at, 0])
                characters += int(links[at, 1])
                at += 1
        return characters


def unit_widths(text: str) -> np.ndarray:
    """Characters of each unit."""
    return np.diff(np.fromiter((found.end() for found in UNIT.finditer(text)), np.int64), prepend=0)


def draws(doc_id: object, seed: int) -> list[int]:
    """Four 32-bit numbers that depend on the seed and the document's id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[at:at + 4]) for at in range(0, 16, 4)]


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rearranged: int = REARRANGED,
                   suffix_first: int = SUFFIX_FIRST, seed: int = SEED, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``n_units, form, prefix_chars, middle_chars, rearranged``.

    Two cuts between units, drawn from the document's id, part a text into
    prefix, middle and suffix, each of which may be empty. ``form`` tells what
    ``rearranged`` is: ``psm`` is prefix, suffix, middle, ``spm`` is suffix,
    prefix, middle, each after its mark, and ``plain`` is the text as it was,
    with null widths. About ``rearranged`` percent of the texts are not plain;
    those that are empty or hold a mark always are. A null text is an empty
    one, a null id as an empty one. Rows with the same id are cut alike;
    columns of ``docs`` with the new names, in any case, are replaced.
    """
    def one(number: object, whole: str) -> tuple:
        first, second, chance, order = draws(number, seed)
        widths = unit_widths(whole)
        n = len(widths)
        if not whole or chance % 100 >= rearranged or any(mark in whole for mark in (PREFIX, SUFFIX, MIDDLE)):
            return n, "plain", None, None, whole
        units = UnitList(widths)
        start, stop = (units.characters_before(cut) for cut in sorted((first % (n + 1), second % (n + 1))))
        before, middle, after = whole[:start], whole[start:stop], whole[stop:]
        if order % 100 < suffix_first:
            return n, "spm", start, stop - start, f"{SUFFIX}{after}{PREFIX}{before}{MIDDLE}{middle}"
        return n, "psm", start, stop - start, f"{PREFIX}{before}{SUFFIX}{after}{MIDDLE}{middle}"

    def compute(batch: pa.RecordBatch) -> list:
        rows = [one(number, whole or "") for number, whole in
                zip(batch.column(doc_id).to_pylist(), batch.column(text).to_pylist())]
        return [list(values) for values in zip(*rows)]

    return with_text_columns(docs, text, "n_units long, form string, prefix_chars long, middle_chars long, "
                             "rearranged string", compute, keep_text)


def restored(form: Column, text: Column) -> Column:
    """The original of a rearranged text."""
    return (F.when(form == "psm", F.regexp_replace(text, f"(?s)^{PREFIX}(.*){SUFFIX}(.*){MIDDLE}(.*)", "$1$3$2"))
            .when(form == "spm", F.regexp_replace(text, f"(?s)^{SUFFIX}(.*){PREFIX}(.*){MIDDLE}(.*)", "$2$3$1"))
            .otherwise(text))
