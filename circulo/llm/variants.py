"""Spelling variants: words one edit apart, found by walking a trie held in tables.

The trie has one node per prefix at which words part or end, and an edge table
(node, first letter, label, child) that Spark keeps distributed. States (word,
rest of the word, node, edits) are joined with the edges level by level: a state
without an edit is a node on the word's own path; there it may skip a letter of its own or follow
an edge with another letter, and then has one edit and follows exact matches only. A
state that ends where a word ends has found a neighbour.

Two words one edit apart share their first or their last half. So the words are also
entered in reverse, and edits wait for the second half of either direction, where
nodes have few children: no node near the root, through which a large share of
all words passes, is ever joined. Nodes also know which letters and word lengths lie below
them, which ends most states early. Labels of any length are one level, so long words
need no more levels than short ones.

Nodes are named by 64-bit hashes of their prefix. Prefixes that share a hash only
add candidates; every pair is checked at the end.

Defined cases: a null text has no words; repeated rows of a document count each; a null
id reads as an empty one; ties of frequency go to the first word in code-point order.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from operator import methodcaller

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from circulo.sources.storage import Scratch

SLIP_EVERY = 97
HELD_WORDS = 1 << 18  # distinct words that a task counts before it passes them on
END = 63  # the bit that says that a word ends at a node; letters share the other 63

PATH_SCHEMA = "forward long, backward long, reversed boolean, size int, depth int, node long, letter int"
KEYED = "word string, n long, forward long, backward long"


def _slipped(owner: int | None, runs: Counter, into: Counter) -> None:
    """Add a document's runs, lower-cased from A to Z, with one letter missing in about 1 of 97."""
    start = zlib.crc32(f"{'' if owner is None else owner}:".encode())
    for run, n in runs.items():
        raw = run.encode().lower()  # of bytes, this changes A to Z only
        mark = zlib.crc32(raw, start)
        word = raw.decode()
        if mark % SLIP_EVERY == 0:
            at = mark % len(word)
            word = word[:at] + word[at + 1 :]
        into[word] += n


def words_with_slips(docs: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n) of the runs of letters that are long and frequent enough.

    Which runs of a document lose a letter, and which one, follows from its id and the run alone.
    """
    letters = re.compile(f"[A-Za-zÀ-ÿ]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for owner, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                _slipped(owner, Counter(map(methodcaller("group"), letters.finditer(text.as_py() or ""))), held)
                if len(held) >= HELD_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})
                    held = Counter()
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(held), pa.string()), "n": pa.array(list(held.values()), pa.int64())})

    counts = docs.select("doc_id", "text").mapInArrow(count, "word string, n long").filter(F.length("word") >= min_letters)
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers (the splitmix finaliser)."""
    z = values + np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def _prefixes(words: list[str], backwards: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all prefixes of all words: owner, length, hash and next letter (-1 at the end)."""
    sizes = np.array([len(w) + 1 for w in words])
    text = "".join(w[::-1] + "\0" if backwards else w + "\0" for w in words)
    letters = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    starts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(words)), sizes)
    depth = np.arange(len(letters)) - starts[owner]
    side = np.uint64(1 << 63 if backwards else 0)
    placed = _mixed(letters | (depth.astype(np.uint64) << np.uint64(32)) | side)
    before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(placed)[:-1]])
    node = _mixed(before - before[starts][owner] + side)
    return owner, depth, node, np.where(letters == 0, -1, letters.astype(np.int64))


def _ends(node: np.ndarray, letter: np.ndarray) -> np.ndarray:
    return node[letter == -1].view(np.int64)


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The prefixes in the second half of every word, read forwards and backwards (a middle letter is in the first)."""
    for batch in batches:
        for at in range(0, batch.num_rows, 2048):
            words = batch["word"].slice(at, 2048).to_pylist()
            sides = [_prefixes(words, backwards) for backwards in (False, True)]
            forward, backward = (_ends(node, letter) for _, _, node, letter in sides)
            sizes = np.array([len(w) for w in words], np.int32)
            for backwards, (owner, depth, node, letter) in enumerate(sides):
                late = depth >= (sizes[owner] + backwards) // 2
                owner = owner[late]
                columns = [
                    forward[owner],
                    backward[owner],
                    np.full(len(owner), bool(backwards)),
                    sizes[owner],
                    depth[late].astype(np.int32),
                    node[late].view(np.int64),
                    letter[late].astype(np.int32),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=PATH_SCHEMA.replace(",", "").split()[::2])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch["word"].to_pylist()
        keys = [pa.array(_ends(*_prefixes(words, b)[2:]) if words else [], pa.int64()) for b in (False, True)]
        yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], *keys], names=["word", "n", "forward", "backward"])


def _bit(number: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), number.cast("int"))


def _trie(words: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Every word's own nodes, each with the edge that the word takes, and all edges."""
    steps = scratch.write(words.select("word").mapInArrow(_paths, PATH_SCHEMA), "steps")
    nodes = steps.groupBy("node").agg(
        F.min("letter").alias("least"),
        F.max("letter").alias("most"),
        F.bit_or(_bit(F.when(F.col("letter") == -1, END).otherwise(F.col("letter") % END))).alias("next"),
        F.bit_or(_bit(F.col("size") % 64)).alias("sizes"),
    )
    # Prefixes where all words go on with the same letter are inside a label.
    nodes = nodes.filter((F.col("least") != F.col("most")) | (F.col("least") == -1)).select("node", "next", "sizes")
    own = steps.select("forward", "backward", "reversed", "depth", "node").join(nodes, "node")
    path = Window.partitionBy("forward", "backward", "reversed").orderBy("depth")
    following = [F.lead(c).over(path).alias(f"child_{c}") for c in ("depth", "node", "next", "sizes")]
    own = own.select("*", *following)
    keyed = words.select("word", "n").mapInArrow(_keys, KEYED)
    spelled = F.when(F.col("reversed"), F.reverse("word")).otherwise(F.col("word"))
    after = F.col("depth") + 1
    own = keyed.join(own, ["forward", "backward"]).select(
        "word",
        F.length("word").alias("size"),
        F.substring(spelled, after, F.length("word")).alias("rest"),
        F.substring(spelled, after, F.col("child_depth") - F.col("depth")).alias("label"),
        "node",
        "next",
        "sizes",
        *[F.col(f"child_{c}") for c in ("node", "next", "sizes")],
    )
    own = scratch.write(own, "own")
    edges = own.filter("label is not null").groupBy("node", "label", F.col("child_node").alias("child")).agg(
        F.first("child_next").alias("next"), F.first("child_sizes").alias("sizes")
    )
    edges = scratch.write(edges.withColumn("letter", F.ascii("label")), "edges")
    scratch.drop("steps")
    return own.select("word", "size", "rest", "node", "next", "sizes"), edges


def _goes_on(rest: Column, size: Column) -> Column:
    """False only if below a node no word has the wanted length, or none goes on (or ends) like ``rest``."""
    letter = F.when(rest == "", END).otherwise(F.ascii(rest) % END)
    return (F.getbit("sizes", size % 64) == 1) & (F.getbit("next", letter.cast("int")) == 1)


def near_words(words: DataFrame, scratch: Scratch) -> DataFrame:
    """(word, near, near_n) for all ordered pairs of words exactly one edit apart.

    ``words`` has distinct ``word`` and its frequency ``n``, both not null.
    """
    own, edges = _trie(words, scratch)
    size, state = F.col("size"), ["word", "size", "rest", "node"]
    tail, left = F.expr("substring(rest, 2)"), F.expr("substring(rest, length(label) + 1)")
    # Pairs of different length are found from the longer word, others from the one with the later letter.
    skipped = own.filter((F.col("rest") != "") & _goes_on(tail, size - 1))
    skipped = skipped.select("word", (size - 1).alias("size"), tail.alias("rest"), "node")
    turns = own.filter("rest != ''").select(*state, F.ascii("rest").alias("letter"), tail.alias("tail"))
    other = edges.select("node", "label", "child", F.col("letter").alias("turn"), F.expr("substring(label, 2)").alias("onward"), "next", "sizes")
    swapped = turns.join(other, "node").filter((F.col("turn") < F.col("letter")) & F.startswith("tail", "onward"))
    swapped = swapped.filter(_goes_on(left, size)).select("word", "size", left.alias("rest"), F.col("child").alias("node"))
    states = scratch.write(skipped.unionByName(swapped), "states-0")
    found, turn = states.filter("rest = ''"), 0
    while not states.filter("rest != ''").isEmpty():
        turn += 1
        moving = states.filter("rest != ''").withColumn("letter", F.ascii("rest"))
        moved = moving.join(edges, ["node", "letter"], "inner").drop("letter").filter(F.startswith("rest", "label"))
        states = scratch.write(
            moved.filter(_goes_on(left, size)).select("word", "size", left.alias("rest"), F.col("child").alias("node")), f"states-{turn}"
        )
        found = found.unionByName(states.filter("rest = ''"))
    keyed = words.select("word", "n").mapInArrow(_keys, KEYED)
    ends = keyed.select(F.explode(F.array("forward", "backward")).alias("node"), F.col("word").alias("near"))
    pairs = found.select("word", "node").join(ends, "node").filter(F.levenshtein("word", "near", 1) == 1)
    pairs = scratch.write(pairs.select("word", "near").distinct(), "pairs")
    scratch.drop("own", "edges", *[f"states-{i}" for i in range(turn + 1)])
    both = pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))
    return both.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")


def _roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """(word, root): where each word's chain of forms ends. Every round doubles the way covered."""
    roots, turn = scratch.write(forms.select("word", F.col("form").alias("root")), "roots-0"), 0
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        turn += 1
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        roots = scratch.write(roots, f"roots-{turn}")
        scratch.drop(f"roots-{turn - 1}")


def spelling_variants(counts: DataFrame, times: int = 2) -> DataFrame:
    """Every word with the much more frequent word that it is probably a variant of.

    ``counts`` has distinct ``word`` and its frequency ``n``. ``form`` is the most frequent near word
    if it occurs at least ``times`` (2 or more) as often, else null; ``root`` is the word at the end of the
    chain of forms. Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.
    """
    scratch = Scratch(counts.sparkSession, "spelling-variants")
    words = scratch.write(counts.select("word", "n"), "words")
    best = near_words(words, scratch).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    near = scratch.write(best.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n")), "near")
    scratch.drop("pairs")
    ranked = words.join(near, "word", "left")
    ahead = F.col("form_n") >= F.lit(times) * F.col("n")
    ranked = ranked.select("word", "n", "n_near", F.when(ahead, F.col("form")).alias("form"), F.when(ahead, F.col("form_n")).alias("form_n"))
    roots = _roots(ranked.filter("form is not null"), scratch)
    return ranked.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
