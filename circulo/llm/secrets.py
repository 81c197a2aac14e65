"""Find credentials in texts: fixed patterns plus a character convolutional network.

Three patterns give the base findings. The network looks at every other run of
``MIN_RUN`` or more key characters together with the text around it, and adds
those that look like a secret. It reads a run in overlapping windows, and the
highest score of a window is the score of the run. It is trained on labelled findings; without
labels of one's own, :func:`pattern_findings` labels the runs of all documents
by whether a pattern covers them. Every run is learned from or held out: groups of about ``GROUP_RUNS`` runs
each train a copy of the network, whose weights are averaged after each of ``ROUNDS`` rounds.
Every batch has secrets in it, so that rare ones do not get lost among other runs. Half of the training
windows have their surroundings blanked, so that the shape of a value counts
on its own. Scores are calibrated on a fifth of all findings, held out from training, with and
without their surroundings. The threshold keeps ``MIN_RECALL`` of the held-out
secrets; it lies halfway between the lowest score to keep and the next lower one
of another run.

Defined cases: a null text counts as empty and has no findings; every input row
gives one row; with fewer than ``MIN_SECRETS`` labelled secrets no network is
trained and only patterns count.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulo.llm.shingles import mix
from circulo.sources.storage import materialize

KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_RUN = 12
RUN = re.compile(rf"[A-Za-z0-9+/_.=-]{{{MIN_RUN},}}")

BEFORE, INSIDE, AFTER = 20, 36, 8
WIDTH = BEFORE + INSIDE + AFTER
STEP = INSIDE // 2
PART_WINDOWS = 16
JOINED_CHARS = 100_000
GROUP_RUNS = 50_000
ROUNDS = 2
PER_UNIT = 100
MIN_SECRETS = 20
MIN_RECALL = 0.98
SYMBOLS = 96
WEIGHTS = ("embedding", "filters", "bias", "output")

_SYMBOL = np.ones(128, np.uint8)
_SYMBOL[0] = 0
_SYMBOL[32 : 30 + SYMBOLS] = np.arange(2, SYMBOLS)
_INSIDE = np.zeros(WIDTH, np.float32)
_INSIDE[BEFORE : BEFORE + INSIDE] = 1

Span = tuple[int, int, str]


def run_spans(text: str) -> list[tuple[int, int]]:
    """(start, end) of every run of key characters that is long enough for a secret."""
    return [m.span() for m in RUN.finditer(text)]


def pattern_spans(text: str, runs: list[tuple[int, int]] | None = None) -> list[Span]:
    """(start, end, kind) of all pattern findings, by start and then kind.

    Every finding has a run in it, so nothing else is searched where there are none. ``runs`` are those of
    :func:`run_spans`, if already known.
    """
    runs = run_spans(text) if runs is None else runs
    if not runs:
        return []
    found = [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    for start, end in runs:
        found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text, start, end)]
    # Looking for the words first is far faster than this pattern, and most texts have none.
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _windows(text: str, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the overlapping windows of runs (0 is nothing, 1 not ASCII), and where each run's begin.

    A window holds up to ``INSIDE`` characters of its run and what stands around them.
    """
    last = np.maximum(starts, ends - INSIDE)
    counts = -(-(last - starts) // STEP) + 1
    first = np.concatenate([[0], np.cumsum(counts)])
    begins = np.repeat(starts, counts) + STEP * (np.arange(first[-1]) - np.repeat(first[:-1], counts))
    begins = np.minimum(begins, np.repeat(last, counts))
    stops = np.minimum(begins + INSIDE, np.repeat(ends, counts))
    symbols = np.zeros(BEFORE + len(text) + INSIDE + AFTER, np.uint8)
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols[BEFORE : BEFORE + len(text)] = _SYMBOL[np.minimum(points, 127)]
    codes = np.empty((len(begins), WIDTH), np.uint8)
    codes[:, :-AFTER] = sliding_window_view(symbols, BEFORE + INSIDE)[begins]
    codes[:, BEFORE:-AFTER][np.arange(INSIDE) >= (stops - begins)[:, None]] = 0
    codes[:, -AFTER:] = sliding_window_view(symbols, AFTER)[stops + BEFORE]
    return codes, first


def _alone(codes: np.ndarray) -> np.ndarray:
    """The same windows with nothing around them."""
    alone = np.zeros_like(codes)
    alone[:, BEFORE:-AFTER] = codes[:, BEFORE:-AFTER]
    return alone


def _covered(stretches: Iterable[tuple[int, int]], spans: list[Span]) -> Iterator[tuple[int, int, bool]]:
    """(start, end, covered) of every stretch; stretches and ``spans`` are in order of their start."""
    at, furthest = 0, 0
    for start, end in stretches:
        while at < len(spans) and spans[at][0] < end:
            furthest = max(furthest, spans[at][1])
            at += 1
        yield start, end, furthest > start


def _runs(text: str, spans: list[Span], runs: list[tuple[int, int]] | None = None) -> Iterator[tuple[int, int, bool]]:
    """(start, end, covered) of every candidate run; ``runs`` as in :func:`pattern_spans`."""
    return _covered(run_spans(text) if runs is None else runs, spans)


def _parts(runs: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """All candidate runs, those of more than ``PART_WINDOWS`` windows in overlapping parts."""
    most = INSIDE + STEP * (PART_WINDOWS - 1)
    for start, end in runs:
        while end - start > most:
            yield start, start + most
            start += most - STEP
        yield start, end


def _windows_of_texts(
    found: Iterable[tuple[str, list[tuple[int, int, bool]]]],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text number, start, end, covered) of the runs of texts, one row each, with their windows as in :func:`_windows`.

    Texts are joined up to about ``JOINED_CHARS`` characters, as most have too few runs to be worth their own arrays.
    """
    gap = "\0" * BEFORE  # so that no window sees the next text

    def windows() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        *rows, offsets = np.array(runs).T
        return np.array(rows), *_windows(gap.join(texts), rows[1] + offsets, rows[2] + offsets)

    texts, runs, size = [], [], 0
    for i, (text, own) in enumerate(found):
        if own:
            runs += [(i, *run, size) for run in own]
            texts.append(text)
            size += len(text) + len(gap)
        if size >= JOINED_CHARS:
            yield windows()
            texts, runs, size = [], [], 0
    if runs:
        yield windows()


@dataclass
class CharacterNetwork:
    """Embedding, one convolution, max and mean pooling, one logistic output."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 2.0

    WIDTH = 5

    @classmethod
    def fresh(cls, seed: int = 0, channels: int = 8, count: int = 24) -> CharacterNetwork:
        draw = np.random.default_rng(seed).normal
        shape = (cls.WIDTH * (channels + 1), count)
        values = draw(0, 0.5, (SYMBOLS, channels)), draw(0, 0.2, shape), np.zeros(count), draw(0, 0.1, 2 * count + 1)
        return cls(*[v.astype(np.float32) for v in values])

    def _taps(self) -> np.ndarray:
        """Filters by position in the filter; the last input of each tells whether a character belongs to the run."""
        return self.filters.reshape(self.WIDTH, self.embedding.shape[1] + 1, -1)

    def _layers(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Activations by position, window and filter; what is pooled from them by window; and the logits."""
        taps, steps = self._taps(), codes.shape[1] - self.WIDTH + 1
        # Positions come first, so that pooling goes through memory in long stretches.
        symbols = np.ascontiguousarray(codes.T)
        # A symbol adds the same to a filter wherever it stands, so that is worked out per symbol, not per character.
        active = np.take(self.embedding @ taps[0, :-1], symbols[:steps], axis=0)
        for k in range(1, self.WIDTH):
            active += np.take(self.embedding @ taps[k, :-1], symbols[k : k + steps], axis=0)
        active += (sliding_window_view(_INSIDE, self.WIDTH) @ taps[:, -1] + self.bias)[:, None]
        np.maximum(active, 0, out=active)
        pooled = np.concatenate([active.max(0), active.mean(0), np.ones((len(codes), 1), np.float32)], axis=1)
        return active, pooled, pooled @ self.output

    def logits(self, codes: np.ndarray) -> np.ndarray:
        parts = [self._layers(codes[at : at + 256])[2] for at in range(0, len(codes), 256)]
        return np.concatenate(parts) if parts else np.empty(0)

    def highest(self, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Highest logit of every run; run ``i`` owns the windows ``codes[first[i]:first[i + 1]]``."""
        return np.maximum.reduceat(self.logits(codes), first[:-1]) if len(codes) else np.empty(0)

    def top_windows(self, codes: np.ndarray, first: np.ndarray, runs: np.ndarray) -> np.ndarray:
        """The window with the highest logit of each of some ``runs``."""
        top, sizes = first[runs], first[runs + 1] - first[runs]
        several = np.flatnonzero(sizes > 1)
        if len(several):
            ends = np.cumsum(sizes[several])
            rows = np.repeat(top[several] - ends + sizes[several], sizes[several]) + np.arange(ends[-1])
            order = np.lexsort((self.logits(codes[rows]), np.repeat(several, sizes[several])))
            top[several] = rows[order[ends - 1]]
        return top

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * logits + self.shift, -40, 40)))

    def gradients(self, codes: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weighted log loss by embedding, filters, bias and output."""
        active, pooled, logit = self._layers(codes)
        error = (weights * (1 / (1 + np.exp(-np.clip(logit, -40, 40))) - labels) / len(codes)).astype(np.float32)
        count, (steps, rows, _) = len(self.bias), active.shape
        peaks = (active == pooled[:, :count]).astype(np.float32)
        back = peaks * (error[:, None] * self.output[:count] / peaks.sum(0))
        back += error[:, None] * self.output[count : 2 * count] / steps
        back *= active > 0
        back = np.ascontiguousarray(back.swapaxes(0, 1))
        taps, inputs = self._taps(), np.take(self.embedding, codes, axis=0)
        by_input, by_tap, by_step = np.zeros_like(inputs), np.empty_like(taps), back.sum(0)
        flat = back.reshape(-1, count)
        for k in range(self.WIDTH):
            by_input[:, k : k + steps] += (flat @ taps[k, :-1].T).reshape(rows, steps, -1)
            by_tap[k, :-1] = inputs[:, k : k + steps].reshape(rows * steps, -1).T @ flat
            by_tap[k, -1] = _INSIDE[k : k + steps] @ by_step
        by_channel = by_input.reshape(codes.size, -1).T
        by_symbol = np.stack([np.bincount(codes.ravel(), channel, SYMBOLS) for channel in by_channel], axis=1)
        return [by_symbol, by_tap.reshape(self.filters.shape), by_step.sum(0), pooled.T @ error]


def _batches(labels: np.ndarray, rng: np.random.Generator) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batches that hold every run of the more frequent label once, with runs of the other in each; and their weights."""
    few, many = sorted((np.flatnonzero(labels), np.flatnonzero(~labels)), key=len)
    few, many = rng.permutation(few), rng.permutation(many)
    for turn, at in enumerate(range(0, len(many), 96)):
        own = many[at : at + 96]
        other = few[np.arange(32 * turn, 32 * turn + 32) % len(few)] if len(few) else few
        yield np.concatenate([own, other]), np.repeat([2 / 3, 2.0], [len(own), len(other)])


def _learn(net: CharacterNetwork, codes: np.ndarray, begins: np.ndarray, labels: np.ndarray, seed: int) -> None:
    """Train ``net`` in place.

    Run ``i`` has the label ``labels[i]`` and the windows ``codes[begins[i]:begins[i + 1]]``; the
    window with its highest score is the one that learns.
    """
    rng = np.random.default_rng(seed)
    values = [net.embedding, net.filters, net.bias, net.output]
    first, second, turn = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    # Few runs are gone through several times.
    for _ in range(max(1, min(50_000 // len(labels), max(3, 1500 // len(labels))))):
        for batch, weights in _batches(labels, rng):
            turn += 1
            seen = codes[net.top_windows(codes, begins, batch)]
            blank = rng.random(len(batch)) < 0.5
            seen[blank] = _alone(seen[blank])
            for v, m, s, g in zip(values, first, second, net.gradients(seen, labels[batch], weights), strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= 0.01 * (m / (1 - 0.9**turn)) / (np.sqrt(s / (1 - 0.999**turn)) + 1e-8)


def _calibrate(net: CharacterNetwork, logits: np.ndarray, labels: np.ndarray, counts: np.ndarray | None = None) -> None:
    """Fit scale and shift of the scores to the labels, then the threshold to the recall.

    ``counts`` tells how many runs each logit stands for (one, if not given).
    """
    counts = np.ones(len(logits)) if counts is None else counts
    spread = max(float(np.abs(logits).max()), 1.0)
    inputs = np.stack([logits / spread, np.ones_like(logits)], axis=1)
    fit = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ fit, -40, 40)))
        curve = (inputs * (counts * p * (1 - p))[:, None]).T @ inputs + 1e-2 * np.eye(2)
        fit += np.linalg.solve(curve, inputs.T @ (counts * (labels - p)) - 1e-2 * fit)
    net.scale, net.shift = fit[0] / spread, fit[1]
    order = np.argsort(logits[labels])
    below = np.cumsum(counts[labels][order])
    limit = logits[labels][order][np.searchsorted(below, np.floor((1 - MIN_RECALL) * below[-1]), side="right")]
    others = logits[~labels & (logits < limit)]
    net.threshold = float(net.probabilities((limit + others.max()) / 2 if len(others) else limit))


def pattern_findings(docs: DataFrame) -> DataFrame:
    """All candidate runs of all documents with their labels: ``codes`` binary, their windows; ``secret`` boolean.
    Each part of a very long run has its own label. ``place`` is a hash of where the run stands."""

    def labelled(text: str) -> tuple[str, list[tuple[int, int, bool]]]:
        runs = run_spans(text)
        return text, list(_covered(_parts(runs), pattern_spans(text, runs)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = mix(batch.column("seed").to_numpy().view(np.uint64))
            texts = batch.column("text").to_pylist()
            for (numbers, starts, _, covered), codes, first in _windows_of_texts(map(labelled, texts)):
                places = mix(seeds[numbers] + starts.astype(np.uint64)).view(np.int64)
                own = [codes[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                columns = [pa.array(places), pa.array(own, pa.binary()), pa.array(covered.astype(bool))]
                yield pa.RecordBatch.from_arrays(columns, ["place", "codes", "secret"])

    texts = docs.filter("text is not null").select("text", F.xxhash64("doc_id", "text").alias("seed"))
    return texts.mapInArrow(run, "place long, codes binary, secret boolean")


def _unpacked(runs: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows, where each run's begin, and labels."""
    first = np.concatenate([[0], np.cumsum(runs["codes"].map(len).to_numpy() // WIDTH, dtype=np.int64)])
    return np.frombuffer(b"".join(runs["codes"]), np.uint8).reshape(-1, WIDTH), first, runs["secret"].to_numpy(bool)


def train_on(findings: DataFrame, seed: int = 0) -> CharacterNetwork | None:
    """Train on all labelled findings, calibrate and set the threshold; None when there are too few of either label."""
    findings = materialize(findings.select("place", "codes", "secret"), "secret_runs")
    total, secret = findings.agg(F.count("*"), F.count_if("secret")).first()
    if min(secret, total - secret) < MIN_SECRETS:
        return None
    groups = -(-total // GROUP_RUNS)
    held_out = F.pmod("place", F.lit(5)) == 0
    dealt = findings.filter(~held_out).groupBy(F.pmod(F.xxhash64("place"), F.lit(groups)).alias("dealt_to"))
    net = CharacterNetwork.fresh(seed)
    for turn in range(ROUNDS):

        def learn(key: tuple, runs: pd.DataFrame) -> pd.DataFrame:
            own = replace(net, **{name: getattr(net, name).copy() for name in WEIGHTS})
            _learn(own, *_unpacked(runs.sort_values(["place", "codes"])), seed=seed + ROUNDS * int(key[0]) + turn)
            return pd.DataFrame([[int(key[0]), len(runs), *[getattr(own, name).tobytes() for name in WEIGHTS]]])

        columns = ", ".join(f"{name} binary" for name in WEIGHTS)
        learned = dealt.applyInPandas(learn, f"dealt_to long, runs long, {columns}").toPandas().sort_values("dealt_to")
        means = {
            name: np.average([np.frombuffer(w, np.float32) for w in learned[name]], axis=0, weights=learned["runs"]) for name in WEIGHTS
        }
        net = replace(net, **{name: mean.astype(np.float32).reshape(getattr(net, name).shape) for name, mean in means.items()})

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for runs in batches:
            codes, first, labels = _unpacked(runs)
            logits = np.concatenate([net.highest(seen, first) for seen in (codes, _alone(codes))])
            yield pd.DataFrame({"logit": np.floor(logits * PER_UNIT).astype(np.int64), "secret": np.tile(labels, 2)})

    for judged in (findings.filter(held_out), findings):  # all, if no secret was held out
        scores = judged.mapInPandas(score, "logit long, secret boolean").groupBy("logit", "secret").count().toPandas()
        if scores["secret"].any():
            break
    scores = scores.sort_values(["logit", "secret"])
    _calibrate(net, scores["logit"].to_numpy() / PER_UNIT, scores["secret"].to_numpy(bool), scores["count"].to_numpy(float))
    return net


def find_spans(texts: list[str | None], net: CharacterNetwork | None) -> list[list[Span]]:
    """All findings of each text, by start and then kind."""
    texts = [text or "" for text in texts]
    runs = [run_spans(text) for text in texts]
    spans = [pattern_spans(text, own) for text, own in zip(texts, runs, strict=True)]
    if net is not None:
        others = (
            (text, [run for run in _runs(text, known, own) if not run[2]])
            for text, known, own in zip(texts, spans, runs, strict=True)
        )
        if groups := list(_windows_of_texts(others)):
            rows, codes, firsts = zip(*groups, strict=True)
            first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(f) for f in firsts]))])
            scores = net.probabilities(net.highest(np.concatenate(codes), first))
            for i, start, end, _ in np.concatenate(rows, axis=1)[:, scores >= net.threshold].T.tolist():
                spans[i].append((start, end, "learned"))
    return [sorted(own, key=lambda s: (s[0], KINDS.index(s[2]))) for own in spans]


def find_secrets(docs: DataFrame, net: CharacterNetwork | None) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in characters, end exclusive) of every text."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find_spans(batch.column("text").to_pylist(), net)
            rows = [[{"kind": k, "start": s, "end": e} for s, e, k in spans] for spans in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "spans"])

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(run, schema)


def redact(docs: DataFrame, net: CharacterNetwork | None, mark: str = "[SECRET]") -> DataFrame:
    """The same rows with every finding in ``text`` replaced by ``mark``."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(texts, find_spans(list(texts), net), strict=True):
            parts, at = [], 0
            for start, end, _ in spans:
                if start >= at:
                    parts += [text[at:start], mark]
                at = max(at, end)
            out.append("".join([*parts, text[at:]]) if spans else text)
        return pd.Series(out, dtype=object)

    return docs.withColumn("text", clean("text"))
