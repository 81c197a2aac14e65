"""Encode documents to vocabulary pieces with the N best segmentations, and decode them.

The best segmentation comes from forward (Viterbi) scores. Those scores are also
the exact remaining cost for the backward A* search that lists the next best ones. A
text is a chain of independent pre-tokens, so its next best segmentations
change only the pre-tokens that lose least; the search runs on those few, and
alternatives are stored as edits of the best segmentation.

Defined cases: null and empty texts have no pieces, score 0 and no
alternatives, and decode to an empty text; every input row gives one row.
Decoding returns every text exactly, character for character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import nsmallest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from circulo.llm.pieces import LONG_PRE_TOKEN, Forward, PieceModel, PreTokens, load_model, per_text, pre_tokens, vocabulary_path
from circulo.llm.shingles import small_batches

N_BEST = 3
BATCH_BYTES = 1 << 23
_EDIT = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("pieces", pa.list_(pa.int32()))])
_ALTERNATIVES = pa.list_(pa.struct([("score", pa.float64()), ("edits", pa.list_(_EDIT))]))
_EDIT_SQL = "struct<start: int, end: int, pieces: array<int>>"
ENCODED = (
    "doc_id long, score double, pieces array<int>, "
    f"alternatives array<struct<score: double, edits: array<{_EDIT_SQL}>>>, restored boolean"
)


def _gather(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the lists ``values[offsets[r]:offsets[r + 1]]`` of all ``rows``; also where each begins."""
    sizes = offsets[rows + 1] - offsets[rows]
    begins = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.repeat(offsets[rows] - begins[:-1], sizes) + np.arange(begins[-1])], begins


def _closest(gaps: np.ndarray, n: int) -> np.ndarray:
    """Positions of the ``n`` smallest finite gaps; of equal ones, the first."""
    if len(gaps) > n:
        limit = np.partition(gaps, n - 1)[n - 1]
        below, equal = np.flatnonzero(gaps < limit), np.flatnonzero(gaps == limit)
        chosen = np.concatenate([below, equal[: n - len(below)]])
    else:
        chosen = np.arange(len(gaps))
    return chosen[np.isfinite(gaps[chosen])]


class Segmenter:
    def __init__(self, model: PieceModel, n: int):
        self.model, self.n = model, n
        self.options = lru_cache(maxsize=1 << 16)(model.n_best)
        self.spelling = {i: text for text, (i, _) in model.pieces.items()}
        self.spelling |= {int(i): bytes([b]) for b, i in enumerate(model.byte_ids)}

    def decode(self, pieces: list[int]) -> str:
        return b"".join(map(self.spelling.__getitem__, pieces)).decode()[1:]

    def _others(self, tokens: PreTokens, forward: Forward, begins: np.ndarray, pieces: np.ndarray, row: int) -> list[dict]:
        first, last = tokens.first[row], tokens.first[row + 1]
        ends = forward.terminal[tokens.member[first:last]]
        combined: list[tuple[float, tuple]] = [(0.0, ())]
        for at in _closest(forward.best[ends] - forward.second[ends], self.n - 1):
            token = tokens.member[first + at]
            own = slice(begins[first + at], begins[first + at + 1])
            start, best = int(begins[first + at] - begins[first]), tuple(pieces[own].tolist())
            text = bytes(tokens.data[tokens.starts[token] : tokens.ends[token]])
            options = (self.model.n_best if len(text) > LONG_PRE_TOKEN else self.options)(text, self.n)
            edits = [(options[0][0] - score, ((start, start + len(best), ids),)) for score, ids in options if ids != best]
            choices = [(0.0, ()), *edits[: self.n - 1]]
            combined = nsmallest(self.n, ((a + b, x + y) for a, x in combined for b, y in choices))
        return [
            {"score": -loss, "edits": [{"start": s, "end": e, "pieces": ids} for s, e, ids in sorted(edits)]}
            for loss, edits in combined[1:]
        ]

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        tokens = pre_tokens(texts)
        forward = self.model.forward(tokens.data, tokens.starts, tokens.ends)
        paths, offsets = forward.paths()
        pieces, begins = _gather(paths, offsets, tokens.member)
        scores = per_text(forward.best[forward.terminal], tokens)
        bounds = begins[tokens.first]
        others, restored = [], []
        for i, text in enumerate(texts.to_pylist()):
            found = self._others(tokens, forward, begins, pieces, i)
            others.append([{"score": scores[i] + x["score"], "edits": x["edits"]} for x in found])
            restored.append(self.decode(pieces[bounds[i] : bounds[i + 1]].tolist()) == (text or ""))
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(pieces, pa.int32()))
        return [pa.array(scores), lists, pa.array(others, _ALTERNATIVES), pa.array(restored)]


def encode_documents(docs: DataFrame, n: int = N_BEST, vocabulary: str | None = None) -> DataFrame:
    """Pieces of every text, their log-probability, up to ``n - 1`` next best
    segmentations, and whether decoding gave the text back (``restored``)."""
    segmenter = (load_model(vocabulary_path(vocabulary)), n)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Segmenter(*segmenter)
        for batch in small_batches(batches, BATCH_BYTES):
            columns = [batch.column("doc_id"), *own.encode(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "pieces", "alternatives", "restored"])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(run, ENCODED)


def decode_documents(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``pieces``."""
    segmenter = (load_model(vocabulary_path(vocabulary)), 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Segmenter(*segmenter)
        for batch in batches:
            texts = [own.decode(pieces or []) for pieces in batch.column("pieces").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(run, "doc_id long, text string")
