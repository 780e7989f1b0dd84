"""Texts encoded piece by piece against the tokenizer library."""

from __future__ import annotations

import random
from array import array

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from linkrank.llm.tokenizers import PieceEncoder, id_bytes, tokenizer_path

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
# Characters that tokenizers treat in different ways; texts made of them are invented.
CHARACTERS = "abst CdeÉñßÿ ×÷,.!'’\"-_<|>\n\n  re 12٣́中µªİ \t#("


@pytest.mark.parametrize("name", VOCABULARIES)
def test_ids_are_those_of_the_library(name):
    chance = random.Random(3)
    texts = ["".join(chance.choice(CHARACTERS) for _ in range(chance.randrange(30))) for _ in range(20_000)]
    texts += ["Internationalization, naïveté.\nIt's", "one two  three\n\nfour", "x<|endoftext|>y", ""]
    path = tokenizer_path(name)
    want = Tokenizer.from_file(path).encode_batch_fast(texts, add_special_tokens=False)
    assert id_bytes(path).encode(pa.array(texts)) == [array("I", e.ids).tobytes() for e in want]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_words_and_marks_take_the_short_way(name, monkeypatch):
    long_way = []
    monkeypatch.setattr(PieceEncoder, "_encode", lambda self, batch: long_way.extend(batch))
    encoder = PieceEncoder(tokenizer_path(name), len, sum)
    encoder.learn([" word", "Déjà", " end.\nNew", " (so-called)"])
    assert not long_way and len(encoder.known) == 4
