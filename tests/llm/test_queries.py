"""Each report against a plain computation of the same figures, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import struct
import zlib
from collections import Counter, defaultdict
from math import isclose, log10

import pytest
import tiktoken
from tokenizers import Tokenizer

from linkrank.llm import byte_pairs, queries
from linkrank.llm.tokenizers import tokenizer_path

TERM, WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), re.compile(r"[^\x20\x09-\x0D]+")


def low(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def docs(spark, tables):
    rows = spark.read.parquet(os.path.join(tables, "documents.parquet")).collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r for r in rows}


def result(spark, tables, docs, query):
    rows = query(spark, tables).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    return rows


def test_contaminated_documents(spark, tables, docs):
    windows = defaultdict(set)
    for item in spark.read.parquet(os.path.join(tables, "benchmark.parquet")).collect():
        words = TERM.findall(low(item.text))
        for i in range(max(1, len(words) - 9)) if words else ():
            windows[tuple(words[i:i + 10])].add(str(item.item_id))
    sizes = {len(w) for w in windows}
    for r in result(spark, tables, docs, queries.contaminated_documents):
        words, hit, items = TERM.findall(low(docs[r.doc_id].text)), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert tuple(r) == (r.doc_id, len(words), len(hit), len(items), digest, bool(hit))


def test_language_model_scores(spark, tables, docs):
    words = {i: [*WORD.findall(low(d.text)), ""] for i, d in docs.items()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in docs}
    counts = Counter(w for i in docs if not held[i] for w in words[i])
    total, distinct = sum(counts.values()), len(counts)
    better = 0.0
    for r in result(spark, tables, docs, queries.language_model_scores):
        base = sum(log10((counts[w] + 1) / (total + distinct + 1)) for w in words[r.doc_id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.doc_id], len(words[r.doc_id]), total)
        assert r.n_known == sum(w in counts for w in words[r.doc_id])
        assert isclose(r.base_score, base, abs_tol=1e-6)
        better += (r.score - r.base_score) * r.held_out
    assert better > 0


def test_packed_sequences(spark, tables, docs):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.PACKING_TOKENIZER))
    pieces, places = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, tables).collect():
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == docs.keys()
    total = 0
    for i, own in pieces.items():
        ids = [*tokenizer.encode(docs[i].text or "", add_special_tokens=False).ids, 1]
        total += len(ids)
        parts = [ids[a:a + 4096] for a in range(0, len(ids), 4096)]
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in sorted(own, key=lambda r: r.piece)] == [
            (k, 4096 * k, len(p), zlib.crc32(struct.pack(f"<{len(p)}I", *p))) for k, p in enumerate(parts)]
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 4096
    assert len(places) <= 1.02 * total / 4096 + 1


def test_quality_verdicts(spark, tables, docs):
    for r in result(spark, tables, docs, queries.quality_verdicts):
        text = docs[r.doc_id].text or ""
        words = WORD.findall(text)
        runs = defaultdict(list)
        for i in range(len(words) - 2):
            runs[tuple(words[i:i + 3])].append(i)
        repeated = {i + k for at in runs.values() if len(at) > 1 for i in at for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert tuple(r)[1:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                 len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_quality_follows_labels(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(tables, "labels.parquet")).collect()}
    judged = [(labels[r.doc_id], r.kept) for r in queries.quality_verdicts(spark, tables).collect()
              if r.doc_id in labels and r.n_words >= 50]
    kept = Counter(judged)
    assert kept[1, True] >= 0.99 * (kept[1, True] + kept[1, False])
    assert kept[0, False] >= 0.9 * (kept[0, True] + kept[0, False])


def test_secret_spans(spark, tables, docs):
    kinds = [("assign", r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
             ("access", r"(AKIA[A-Z0-9]+)", 20), ("hex", r"([0-9a-f]+)", 24)]
    for r in result(spark, tables, docs, queries.secret_spans):
        spans = sorted((m.start(), order, kind, m.end()) for order, (kind, pattern, least) in enumerate(kinds)
                       for m in re.finditer(pattern, docs[r.doc_id].text or "") if len(m[1]) >= least)
        listed = ",".join(f"{kind}:{start}:{stop}" for start, _, kind, stop in spans)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        counts = Counter(s[2] for s in spans)
        assert (r.n_assign, r.n_access, r.n_hex) == (counts["assign"], counts["access"], counts["hex"])
        assert set(listed.split(",")) - {""} <= set(r.spans.split(","))


def test_document_languages(spark, tables, docs):
    right = []
    for r in result(spark, tables, docs, queries.document_languages):
        own = docs[r.doc_id]
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in own.text or ""))
        if r.held_out and own.lang and own.text:
            right.append(r.lang_pred == own.lang)
    assert sum(right) >= 0.97 * len(right)


def test_document_shards(spark, tables, docs):
    shards = defaultdict(list)
    for r in result(spark, tables, docs, queries.document_shards):
        text = (docs[r.doc_id].text or "").encode()
        assert (r["size"], r.text_crc32, r.law) == (len(text) + 1, zlib.crc32(text), "key")
        assert r.grown_shard in (r.shard, queries.SHARDS)
        shards[r.shard].append(r.slot)
    assert set(shards) <= set(range(queries.SHARDS))
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())


def test_license_labels(spark, tables, docs):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    for r in result(spark, tables, docs, queries.license_labels):
        words = TERM.findall(low(docs[r.doc_id].text))
        places = [(i, label) for p, label in phrases.items() for i in range(len(words))
                  if words[i:i + len(p.split())] == p.split()]
        starts = [i for i, _ in places]
        labels = {label for _, label in places}
        assert tuple(r)[1:6] == (len(words), len(places), min(starts, default=None), max(starts, default=None),
                                 ",".join(sorted(labels)))
        assert labels <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_near_duplicate_groups(spark, tables, docs):
    sets = {}
    for i, d in docs.items():
        words = WORD.findall(low(d.text))
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    holders, root = defaultdict(list), {i: i for i in docs}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, own in sets.items():
        shared = Counter(j for s in own for j in holders[s])
        for j, n in shared.items():
            if 100 * n >= 80 * (len(own) + len(sets[j]) - n):
                a, b = sorted((top(i), top(j)))
                root[b] = a
        for s in own:
            holders[s].append(i)
    for r in result(spark, tables, docs, queries.near_duplicate_groups):
        assert tuple(r) == (r.doc_id, len(sets[r.doc_id]), top(r.doc_id), top(r.doc_id) == r.doc_id)


def test_token_lengths(spark, tables, docs):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.COUNTING_TOKENIZER))
    for r in result(spark, tables, docs, queries.token_lengths):
        text = docs[r.doc_id].text or ""
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert tuple(r) == (r.doc_id, len(text.encode()), n, n > 512)


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_rearranged_documents(spark, tables, docs):
    for r in result(spark, tables, docs, queries.rearranged_documents):
        text = docs[r.doc_id].text or ""
        assert r.n == len(re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text))
        assert r.restored_sha256 == sha256(text.encode())
        assert (r.output_sha256 == r.restored_sha256) == (r.form == "plain")


def test_encoded_documents(spark, tables, docs):
    ranks = byte_pairs.Vocabulary(tokenizer_path(queries.RANKS)).ranks
    library = tiktoken.Encoding("same", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for r in result(spark, tables, docs, queries.encoded_documents):
        text = docs[r.doc_id].text or ""
        ids = library.encode_ordinary(text)
        assert tuple(r) == (r.doc_id, len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(text.encode()))
