"""Language-model scores of texts from a log-frequency Bloom filter of word-pair counts.

Counts are quantised in half octaves. A pair of count c is entered into the filter
once for every step up to c; a later probe goes up the steps until one is missing, so
the number of hits gives the count back. The filter holds hashes only, about 16 bits
per entry, and overestimates a count in about 2 of 1,000 cases.

The probability of word w after v is (c(vw) + s p(w)) / (c(v) + s) with a strength s. p(w) comes from
exact counts of the most frequent words; all others share what is left equally. The
document's end is a word of its own and also what comes before the first word.

The filter grows with the corpus. It is built in slices, one per so many words, and broadcast in
parts of bounded size. A pair's count and its context's count enter the score as separate terms, so
each part gives a sum of its own per document, and the sums add up.

The base score of single words is exact: frequent words from the broadcast table, all
others by a join with the table of counts. Words are told apart by 64-bit hashes.

Defined cases: a null text counts as empty and scores its end alone; repeated rows count
and return each; a null id hashes like an empty one; with nothing to learn from, all counts are 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circulo.sources.storage import Scratch

STEPS = np.unique(np.round(2.0 ** (np.arange(120) / 2)))
# The count that a number of hits stands for: the middle, on a log scale, of its step.
COUNTS = np.concatenate([[0.0], np.sqrt(STEPS[:-1] * (STEPS[1:] - 1)), STEPS[-1:]])
BITS, PROBES = 16, 5
SLICE_WORDS = 1 << 20
PART_BITS = 1 << 30  # a broadcast part of the filter has at most 128 MB and one slice
FREQUENT = 1 << 20  # words with an exact count on every worker, 16 MB
TEXT_AT_ONCE = 4 << 20
SCORED_AT_ONCE = 1 << 20  # less than is counted at once, as a part of the filter is in memory too
STRENGTH = 300.0
END = np.uint64(0x5DEECE66D1234567)

SCORED = "doc_id long, held_out boolean, key string, n_tokens long, n_known long, base_score double, score double, rare array<long>"


def is_held_out(doc_id: Column) -> Column:
    """About a fifth of all documents, picked by the hash of their id: never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 1


def _mixed(z: np.ndarray) -> np.ndarray:
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def _chunks(batches: Iterator[pa.RecordBatch], most: int = TEXT_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Rows in groups of about ``most`` bytes of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        group = np.cumsum(sizes) // most
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:], strict=False):
            if stop > start:
                yield batch.slice(start, stop - start)


@dataclass
class Words:
    """The words of some texts, each followed by its end, as places in a list of distinct hashes."""

    hashes: np.ndarray
    place: np.ndarray
    owner: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        owner = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        words = lists.flatten()
        real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
        coded = pc.dictionary_encode(words)
        hashes = np.append(pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False), END)
        owner = owner[real]
        ends = np.arange(len(lists))
        at = np.arange(len(owner)) + owner
        place = np.full(len(owner) + len(lists), len(hashes) - 1)
        place[at] = coded.indices.to_numpy()[real]
        owners = np.empty(len(place), np.int64)
        owners[at] = owner
        owners[np.cumsum(np.bincount(owner, minlength=len(lists)) + 1) - 1] = ends
        return cls(hashes, place, owners)

    def pairs(self) -> np.ndarray:
        """A hash of every word with the one before it."""
        own = self.hashes[self.place]
        before = np.concatenate([[END], own[:-1]])
        return _mixed(before * np.uint64(0x9E3779B97F4A7C15) + own)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _chunks(batches):
        words = Words.of(chunk["text"])
        n = np.bincount(words.place, minlength=len(words.hashes))
        yield pa.RecordBatch.from_arrays([pa.array(words.hashes[n > 0].view(np.int64)), pa.array(n[n > 0])], names=["word", "n"])


def _packed(keys: np.ndarray, counts: np.ndarray, slices: int) -> pa.RecordBatch:
    """Counts as one row per slice of the filter."""
    into = keys.view(np.int64) % slices
    order = np.argsort(into, kind="stable")
    keys, counts, into = keys[order], counts[order].astype(np.int64), into[order]
    cuts = np.flatnonzero(np.diff(into, prepend=-1, append=slices))
    packed = [pa.array([part[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()) for part in (keys, counts)]
    return pa.RecordBatch.from_arrays([pa.array(into[cuts[:-1]].astype(np.int32)), *packed], names=["slice", "keys", "counts"])


PACKED = "slice int, keys binary, counts binary"


def _count_pairs(slices: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            yield _packed(*np.unique(Words.of(chunk["text"]).pairs(), return_counts=True), slices)

    return run


def _count_contexts(slices: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _packed(batch["word"].to_numpy().view(np.uint64), batch["n"].to_numpy(), slices)

    return run


def _bits(keys: np.ndarray, step: int | np.ndarray) -> Iterator[np.ndarray]:
    """The hashes whose places in a slice stand for a key at one step."""
    first = _mixed(keys + np.uint64(0x9E3779B97F4A7C15) * np.asarray(step + 1, np.uint64))
    stride = _mixed(first) | np.uint64(1)
    for probe in range(PROBES):
        yield (first + np.uint64(probe) * stride) >> np.uint64(1)


def _fill(packed: pa.Table) -> pa.Table:
    """One slice of the filter from all counts that belong to it."""
    keys, counts = (np.frombuffer(b"".join(packed[c].to_pylist()), t) for c, t in (("keys", np.uint64), ("counts", np.int64)))
    keys, place = np.unique(keys, return_inverse=True)
    counts = np.bincount(place, counts).astype(np.int64)
    hits = np.searchsorted(STEPS, counts, side="right")
    size = int(hits.sum()) * BITS // 8 * 8 + 64
    bits = np.zeros(size, bool)
    for step in range(hits.max(initial=0)):
        for at in _bits(keys[hits > step], step):
            bits[at % np.uint64(size)] = True
    return pa.table({"slice": packed["slice"][:1], "size": pa.array([size]), "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()])})


@dataclass
class Part:
    """Consecutive slices of the filter, from ``first``, out of ``slices`` in all."""

    slices: int
    first: int
    sizes: np.ndarray
    bits: np.ndarray

    def holds(self, keys: np.ndarray) -> np.ndarray:
        own = keys.view(np.int64) % self.slices - self.first
        return (own >= 0) & (own < len(self.sizes))

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Estimated counts of keys that this part holds, from probes that go on while they hit."""
        own = keys.view(np.int64) % self.slices - self.first
        start, size = (np.cumsum(self.sizes) - self.sizes)[own], self.sizes[own].astype(np.uint64)
        hits, left, step = np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
        while len(left) and step < len(STEPS):
            there = np.arange(len(left))
            for places in _bits(keys[left], step):
                of = left[there]
                at = start[of] + (places[there] % size[of]).astype(np.int64)
                there = there[(self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1]
            left, step = left[there], step + 1
            hits[left] = step
        return COUNTS[hits]


@dataclass
class Frequent:
    """Exact counts of the most frequent words, and the totals of all words learned from."""

    words: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int

    @property
    def mass(self) -> float:
        return self.total + 0.5 * (self.distinct + 1)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """The count of each word; -1 if it is not among the frequent ones."""
        if not len(self.words):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.counts[at], -1)

    def share(self, counts: np.ndarray) -> np.ndarray:
        """Probability of single words; the infrequent ones and an unseen one share the rest equally."""
        rest = self.mass - self.counts.sum() - 0.5 * len(self.counts)
        return np.where(counts >= 0, counts + 0.5, rest / (self.distinct - len(self.counts) + 1)) / self.mass


def _score(frequent, part, strength: float):
    """Scores of whole texts, as far as their pairs and contexts lie in the part; both arguments are broadcast."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held = frequent.value, part.value
        for chunk in _chunks(batches, SCORED_AT_ONCE):
            words, size = Words.of(chunk["text"]), chunk.num_rows
            counts = known.of(words.hashes)
            share = known.share(counts)

            keys, at = np.unique(words.pairs(), return_inverse=True)
            here = held.holds(keys)
            pairs = np.zeros(len(keys))
            pairs[here] = held.counts(keys[here])
            terms = np.where(here[at], np.log10(pairs[at] + strength * share[words.place]), 0.0)

            here = held.holds(words.hashes)
            contexts = counts.astype(float)
            rare = here & (counts < 0)
            contexts[rare] = held.counts(words.hashes[rare])
            before = np.where(here, np.log10(np.maximum(contexts, 0) + strength), 0.0)
            # Every text starts after an end.
            terms -= before[np.concatenate([[len(words.hashes) - 1], words.place[:-1]])]

            unknown = counts[words.place] < 0
            base = np.log10((np.maximum(counts, 0) + 0.5) / known.mass)[words.place]
            numbers = [np.bincount(words.owner, minlength=size), np.bincount(words.owner, ~unknown, minlength=size).astype(np.int64)]
            offsets = np.concatenate([[0], np.cumsum(np.bincount(words.owner, unknown, minlength=size))]).astype(np.int32)
            sums = [np.bincount(words.owner, t, minlength=size) for t in (base, terms)]
            left = pa.ListArray.from_arrays(pa.array(offsets), pa.array(words.hashes[words.place[unknown]].view(np.int64)))
            columns = [*(chunk[c] for c in ("doc_id", "held_out", "key")), *map(pa.array, numbers + sums), left]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "held_out", "key", "n_tokens", "n_known", "base_score", "score", "rare"])

    return run


def _frequent(words: DataFrame) -> tuple[Frequent, int]:
    """The words above the lowest count that at most FREQUENT words reach, and that count."""
    octave = F.floor(2 * F.log2("n"))
    levels = sorted(words.groupBy(octave.alias("level")).agg(F.count("*"), F.min("n"), F.sum("n")).collect(), reverse=True)
    least, taken = 2**63 - 1, 0
    for _, n, low, _ in levels:
        taken += n
        if taken > FREQUENT:
            break
        least = low
    top = words.filter(F.col("n") >= least).toArrow()
    hashes, counts = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(hashes)
    return Frequent(hashes[order], counts[order], sum(row[3] for row in levels), sum(row[1] for row in levels)), least


def _parts(table: DataFrame, slices: int) -> Iterator[Part]:
    """The filter in consecutive parts of bounded size."""
    sizes = np.full(slices, 64)  # slices that nothing fell into are empty
    for row in table.select("slice", "size").collect():
        sizes[row["slice"]] = row["size"]
    # All parts are about as large: a full one and a small rest would take more memory for as many passes.
    number_of_parts = -(-int(sizes.sum()) // PART_BITS)
    group = (np.cumsum(sizes) - sizes) * number_of_parts // sizes.sum()
    for number in np.unique(group):
        own = np.flatnonzero(group == number)
        first, last = int(own[0]), int(own[-1])
        starts = np.cumsum(sizes[own]) - sizes[own]
        bits = np.zeros(int(sizes[own].sum()) // 8, np.uint8)
        for row in table.filter(F.col("slice").between(first, last)).toLocalIterator():
            at = int(starts[row["slice"] - first]) // 8
            bits[at : at + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
        yield Part(slices, first, sizes[own], bits)


def score_texts(docs: DataFrame, strength: float = STRENGTH) -> DataFrame:
    """Log10 probability of every text, learned from all documents that are not held out.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known``
    (seen in training), ``train_tokens``, ``base_score`` (single words with exact counts) and ``score``.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "language-model")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), is_held_out(F.col("doc_id")).alias("held_out"), "text")
    training = rows.filter("not held_out").select("text")
    words = training.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = scratch.write(words, "words")
    frequent, least = _frequent(words)
    slices = max(-(-frequent.total // SLICE_WORDS), 1)
    packed = training.mapInArrow(_count_pairs(slices), PACKED).unionByName(words.mapInArrow(_count_contexts(slices), PACKED))
    table = scratch.write(packed.groupBy("slice").applyInArrow(_fill, "slice int, size long, bits binary"), "filter", compression="none")

    known = spark.sparkContext.broadcast(frequent)
    keyed = rows.select("doc_id", "held_out", F.md5(F.concat_ws(" ", "doc_id", "text")).alias("key"), "text")
    scored, more = None, None
    for part in _parts(table, slices):
        found = keyed.mapInArrow(_score(known, spark.sparkContext.broadcast(part), strength), SCORED)
        if scored is None:
            scored = scratch.write(found.withColumn("row", F.monotonically_increasing_id()), "scored")
        else:
            # Rows with one key are equal and so are their scores.
            own = found.groupBy("key").agg(F.max("score").alias("more"))
            more = own if more is None else more.unionByName(own)
    if more is not None:
        scored = scored.join(more.groupBy("key").agg(F.sum("more").alias("more")), "key").withColumn("score", F.col("score") + F.col("more"))

    others = words.filter(F.col("n") < least)
    seen = scored.select("row", F.explode("rare").alias("word")).join(others, "word").groupBy("row")
    seen = seen.agg(F.count("*").alias("seen"), F.sum(F.log10((F.col("n") + 0.5) / 0.5)).alias("gain"))
    return scored.join(seen, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(frequent.total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("gain", F.lit(0.0))).alias("base_score"),
        "score",
    )
