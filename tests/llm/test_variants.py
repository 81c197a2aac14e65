"""Spelling variants against a search through all possible edits."""

import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from circulo.llm import variants


def counted(rows):
    """Words with slips, counted one run at a time."""
    counts = Counter()
    for owner, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            mark = zlib.crc32(f"{'' if owner is None else owner}:{word}".encode())
            if mark % 97 == 0:
                word = word[: mark % len(word)] + word[mark % len(word) + 1 :]
            counts[word] += 1
    return {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}


def one_edit_away(word, words, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    edits = {a + b[1:] for a, b in cuts if b}
    edits |= {a + c + b[k:] for a, b in cuts for c in letters for k in (0, 1)}
    return [w for w in edits if w in words and w != word]


def expected(counts):
    letters = sorted({c for w in counts for c in w})
    near = {w: one_edit_away(w, counts, letters) for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


def test_whole_table_equals_a_search_through_all_edits(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    found = variants.spelling_variants(variants.words_with_slips(docs))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    want = expected(counted([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]))
    assert len(want) > 1000 and any(row[1] for row in want)
    assert {tuple(r) for r in found.collect()} == want


LONG = "ab" * 3000
ROWS = [  # made-up texts: chains of forms, ties, accents, doubled letters and very long words
    (1, "paper " * 60 + "papers " * 28 + "papersy " * 13 + "papersyy " * 6 + "paperssyy " * 3),
    (2, "Étude étude " * 9 + "ÉTUDE " * 4 + "aaaaa " * 8 + "aaaaaa " * 8 + "aaaaaaa " * 8),
    (3, "baker maker taker " * 4 + "faker " * 3 + "rare unseen"),
    (4, f"{LONG} " * 9 + f"{LONG}a " * 4 + f"{LONG[:2000]}x{LONG[2001:]} " * 3),
    (None, "paper baker " * 3),
    (5, None),
    (6, ""),
    (1, "paper"),
]


@pytest.mark.parametrize("rows", [ROWS, []])
def test_chains_ties_and_long_words(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").select("*", *[F.lit(0).alias(c) for c in ("word", "n", "node")])
    found = {tuple(r) for r in variants.spelling_variants(variants.words_with_slips(docs)).collect()}
    assert found == expected(counted(rows))
    if rows:
        roots = {r[0]: r[2] for r in found}
        assert roots["paperssyy"] == "paper" and roots[f"{LONG}a"] == LONG
