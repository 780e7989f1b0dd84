"""Encodings by merge ranks against the library that the ranks are made for."""

from __future__ import annotations

import random
from array import array

import pytest
import regex
import tiktoken

from linkrank.llm.byte_pairs import SPLIT, Encoding, Vocabulary, decode_texts, encode_texts
from linkrank.llm.queries import RANKS
from linkrank.llm.tokenizers import tokenizer_path

# Characters that split patterns treat in different ways; texts made of them are invented.
CHARACTERS = " \t\n\r\x0b\x0c\x1c\x1f\x85\xa0 　᠎​'sdtrellm012٣½_-#<é́中文аб😀aaabbbeeiing"


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(tokenizer_path(RANKS))


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("same", pat_str=SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={})


def made_up(chance: random.Random, most: int) -> str:
    return "".join(chance.choice(CHARACTERS) for _ in range(chance.randrange(most)))


def test_pieces(vocabulary, library):
    chance = random.Random(1)
    pieces = {piece for _ in range(3000) for piece in regex.findall(SPLIT, made_up(chance, 40))}
    for piece in sorted(pieces | {"a" * 500, "ing" * 99, "the", "internationalization"}):
        assert Encoding(vocabulary, piece.encode()).ids() == library.encode_ordinary(piece)


def test_appending_and_editing_equal_encoding_anew(vocabulary):
    chance = random.Random(2)
    for _ in range(300):
        data = made_up(chance, 300).encode()
        encoding = Encoding(vocabulary, data)
        for _ in range(4):
            start = chance.randrange(len(data) + 1)
            stop = min(len(data), start + chance.randrange(6))
            new = made_up(chance, 6).encode()
            data = data[:start] + new + data[stop:]
            encoding.replace(start, stop, new)
            encoding.append(b" more")
            data += b" more"
            assert (encoding.data, encoding.last) == (data, Encoding(vocabulary, data).last)


def test_an_edit_changes_little(vocabulary):
    encoding = Encoding(vocabulary, b"internationalization" * 500)
    assert encoding.replace(5000, 5001, b"xy") < 200


def test_texts(spark, library):
    chance = random.Random(3)
    texts = [made_up(chance, 80) for _ in range(2000)] + [
        None, "", " ", "the  end", "<|endoftext|>", "it's we'll", "z" * 20_000, "word " * 60_000, "word " * 60_000]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "id long, text string, IDS string")
    path = tokenizer_path(RANKS)
    encoded = encode_texts(docs, path)
    assert encoded.columns == ["id", "text", "ids"]
    rows = decode_texts(encoded, path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert list(array("I", row.ids)) == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")
    assert decode_texts(encode_texts(docs.limit(0), path), path).count() == 0


def test_null_and_unknown_ids(spark):
    path = tokenizer_path(RANKS)
    assert decode_texts(spark.createDataFrame([(None,)], "ids binary"), path).first().decoded == b""
    with pytest.raises(Exception, match="no token|out of bounds"):
        decode_texts(spark.createDataFrame([(bytes([255, 255, 255, 0]),)], "ids binary"), path).collect()


def test_incomplete_vocabulary(scratch):
    with open(f"{scratch}/ranks", "wb") as file:
        file.write(b"YQ== 0\n")
    with pytest.raises(ValueError, match="lacks a byte"):
        Vocabulary(f"{scratch}/ranks")
