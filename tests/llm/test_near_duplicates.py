import re
import string
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa

from circulo.llm import near_duplicates
from circulo.llm.shingles import shingle_sets

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, size):
    words = WORD.findall((text or "").translate(LOWER))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def brute_force(rows, size, percent):
    sets = {i: shingles(text, size) for i, text in rows}
    root = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def edited(rng, words, edits):
    out = list(words)
    for at in rng.integers(0, len(out), edits):
        out[at] = f"new{rng.integers(1 << 30)}"
    return " ".join(out)


def corpus():
    """Made-up texts: copies, near copies around the threshold, and a passage many share."""
    rng = np.random.default_rng(1)
    vocabulary = [f"w{i}" for i in range(3000)]
    base = rng.choice(vocabulary, 200)
    passage = " ".join(rng.choice(vocabulary, 60))
    texts = [edited(rng, base, int(edits)) for edits in rng.integers(0, 12, 120)]
    texts += [" ".join(rng.choice(vocabulary, 40)) + " " + passage for _ in range(60)]
    texts += ["  Same TEXT here, twice over ", "same text here, twice over", None, "", " \n\t ", "one two", "One two", "one"]
    texts += [texts[0]] * 5
    return [(i, text) for i, text in enumerate(texts)]


def test_components_equal_comparing_every_pair(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FREQUENT_FROM", 5)
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for size, percent in ((4, 85), (5, 80)):
        found = near_duplicates.link_documents(docs, size, percent)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_force(rows, size, percent)


def test_one_document_of_each_group_stays_with_all_its_columns(spark):
    rows = [(3, "a b c d e f", "x"), (1, "A b c d e f", None), (2, "other words are here now ok", "y"), (4, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string")
    kept = near_duplicates.one_per_group(docs)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {rows[1], rows[2], rows[3]}


def test_different_texts_under_one_id_are_different_documents(spark):
    rows = [
        (1, "the first text has these words"),
        (1, "nothing in common with it at all"),
        (1, "nothing in common with it at all"),
        (2, "the first text has these words"),
        (None, "the first text has these words"),
        (None, "a text without an id stays too"),
        (None, None),
        (None, ""),
    ]
    kept = near_duplicates.one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([rows[0], rows[1], *rows[5:]], key=repr)


def test_empty_table(spark):
    assert near_duplicates.link_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_edited_copies_of_one_template_are_told_apart_before_their_sets_are_fetched(spark, monkeypatch):
    """Made-up texts that share most shingles; few pairs are near enough to link."""
    rng = np.random.default_rng(2)
    base = [f"t{i}" for i in range(300)]
    rows = [(i, edited(rng, base[: 300 - i % 50], 5)) for i in range(150)]
    rows += [(i + 1000, text + " more") for i, text in rows[:5]]
    fetched = []
    linked = near_duplicates._linked
    monkeypatch.setattr(near_duplicates, "_linked", lambda docs, pairs, *a: fetched.append(pairs.count()) or linked(docs, pairs, *a))
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 40)
    found = near_duplicates.link_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_force(rows, 4, 85)
    assert fetched[1] < len(rows)


def test_members_of_shingles_go_without_parities(spark, monkeypatch):
    written, write = {}, near_duplicates.Scratch.write
    monkeypatch.setattr(near_duplicates.Scratch, "write", lambda self, df, name: written.setdefault(name, write(self, df, name)))
    monkeypatch.setattr(near_duplicates, "FEW_MEMBERS", 6)
    rows = corpus()
    found = near_duplicates.link_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_force(rows, 4, 85)
    assert "parity" not in written["open"].columns


def test_differing_parities_never_exceed_differing_shingles():
    rng = np.random.default_rng(3)
    for size in (1, 40, 700):
        a, b = (np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64)) for _ in range(2))
        b = np.union1d(a[: size // 2], b)
        x, y = near_duplicates._parity(a), near_duplicates._parity(b)
        short = min(len(x), len(y))
        x, y = (np.bitwise_xor.reduce(v.reshape(-1, short)) for v in (x, y))
        assert np.bitwise_count(x ^ y).sum() <= len(np.setxor1d(a, b))


def test_hashing_many_texts_takes_little_memory_beside_the_result():
    texts = pa.array([" ".join(f"w{i * j % 9973}" for j in range(2000)) for i in range(1, 1501)])
    tracemalloc.start()
    sets = shingle_sets(texts, 4)
    kept, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(sets) == 1500 and peak - kept < 4 * texts.nbytes


def test_frequent_shingles_are_ordered_once_for_all_texts(monkeypatch):
    lengths, mix = [], near_duplicates.mix
    monkeypatch.setattr(near_duplicates, "mix", lambda x: lengths.append(len(x)) or mix(x))
    frequent = np.arange(5000, dtype=np.uint64)
    texts = pa.array([f"text number {i} has a few words" for i in range(50)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(50)), texts, pa.array([0] * 50)], ["doc_id", "text", "slot"])
    fetched = list(near_duplicates._fetch(4, 85, frequent, np.ones(1, np.uint64))(iter([batch, batch])))
    assert sum(b.num_rows for b in fetched) == 100
    assert sum(n == 5000 for n in lengths) == len(near_duplicates.ORDER_SALTS)
