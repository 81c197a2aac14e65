"""Language-model scores against exact counts made one word at a time."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from circulo.llm import language_model as lm


def tokens(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [*filter(None, re.split("[\x20\x09-\x0d]+", lower)), ""]


def held_out(owner):
    return zlib.crc32(str("" if owner is None else owner).encode()) % 5 == 1


def model(rows):
    """Counts of single words and of pairs in the documents to learn from."""
    words, pairs = Counter(), Counter()
    for owner, text in rows:
        if not held_out(owner):
            own = tokens(text)
            words.update(own)
            pairs.update(zip(["", *own], own, strict=False))
    return words, pairs


def scores(text, words, pairs):
    total, own = sum(words.values()), tokens(text)
    mass = total + 0.5 * (len(words) + 1)
    share = {w: (words[w] + 0.5) / mass for w in own}
    base = sum(math.log10(share[w]) for w in own)
    score = sum(math.log10((pairs[v, w] + lm.STRENGTH * share[w]) / (words[v] + lm.STRENGTH)) for v, w in zip(["", *own], own, strict=False))
    return len(own), sum(w in words for w in own), total, base, score


def compare(docs, near=0.02):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    words, pairs = model(rows)
    want = sorted(((r[0] is None, r[0] or 0, held_out(r[0]), *scores(r[1], words, pairs)) for r in rows))
    got = sorted((r.doc_id is None, r.doc_id or 0, r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in lm.score_texts(docs).collect())
    assert [g[:6] for g in got] == [w[:6] for w in want]
    assert np.allclose([g[6] for g in got], [w[6] for w in want], rtol=1e-9, atol=1e-9)
    # Quantised counts move the score of a word a little either way.
    gaps = np.array([(g[7] - w[7]) / w[3] for g, w in zip(got, want, strict=True)])
    assert abs(gaps.mean()) < near and np.abs(gaps).max() < 0.2
    return got


def test_whole_table(spark, sf0001):
    got = compare(spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text"))
    unseen = [g for g in got if g[2]]
    assert sum(g[7] for g in unseen) > sum(g[6] for g in unseen)  # better than single words on texts it has not seen


def test_rare_words_and_many_parts_give_the_same(spark, sf0001, monkeypatch):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(docs.limit(3))
    whole = {r.doc_id: r for r in lm.score_texts(docs).collect()}
    monkeypatch.setattr(lm, "SLICE_WORDS", 1 << 12)
    monkeypatch.setattr(lm, "PART_BITS", 1 << 18)
    apart = lm.score_texts(docs).collect()
    # Another layout of the filter has its rare false hits elsewhere.
    assert all(r.score == pytest.approx(whole[r.doc_id].score, rel=0.03) for r in apart)
    assert sum(r.score for r in apart) == pytest.approx(sum(whole[r.doc_id].score for r in apart), rel=0.002)
    monkeypatch.setattr(lm, "FREQUENT", 50)
    found = lm.score_texts(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        assert (r.n_tokens, r.n_known) == (whole[r.doc_id].n_tokens, whole[r.doc_id].n_known)
        assert r.base_score == pytest.approx(whole[r.doc_id].base_score)


def test_filter_gives_counts_back_within_half_an_octave():
    keys = lm._mixed(np.arange(40_000, dtype=np.uint64))
    counts = (np.arange(20_000) % 1000 + 1).astype(np.int64)
    row = lm._fill(pa.table({"slice": pa.array([0] * 2, pa.int32()), "keys": [keys[:20_000].tobytes(), b""], "counts": [counts.tobytes(), b""]}))
    part = lm.Part(1, 0, row["size"].to_numpy(), np.frombuffer(row["bits"][0].as_py(), np.uint8))
    ratio = part.counts(keys[:20_000]) / counts
    assert ratio.min() > 0.7 and (ratio > 1.42).mean() < 0.004
    assert (part.counts(keys[20_000:]) > 0).mean() < 0.004


def test_filter_is_cut_into_even_parts(spark, monkeypatch):
    monkeypatch.setattr(lm, "PART_BITS", 5120)
    table = spark.createDataFrame([(i, 512, bytes([i] * 64)) for i in range(11)], "slice int, size long, bits binary")
    parts = list(lm._parts(table, 11))
    assert [(p.first, len(p.sizes)) for p in parts] == [(0, 6), (6, 5)]
    assert b"".join(p.bits.tobytes() for p in parts) == b"".join(bytes([i] * 64) for i in range(11))


ROWS = [(1, "One two  two\tTHREE\n"), (1, "One two  two\tTHREE\n"), (2, None), (3, ""), (4, " \r\n "), (None, "one É é x"), (5, "two " * 3000), (7, "İ one")]


def test_odd_rows(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").select("*", *[F.lit("own").alias(c) for c in ("key", "row", "score", "rare")])
    compare(docs.select("doc_id", "text", "key", "row").drop("key", "row"), near=0.2)
    assert lm.score_texts(docs).count() == len(ROWS)
    assert lm.score_texts(docs.limit(0)).count() == 0
    unlearned = docs.filter(lm.is_held_out(F.col("doc_id")))
    assert [r.base_score for r in lm.score_texts(unlearned).collect()] == [0.0] * unlearned.count()
