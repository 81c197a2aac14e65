"""Tokens per document under a unigram vocabulary, from a trie of distinct pre-tokens.

Each batch of texts puts its distinct pre-tokens in a trie, scores every shared
prefix once, reads off how many pieces the best segmentation of each pre-token
has, and adds these up per document (see :mod:`circulo.llm.pieces`).

Defined cases: null and empty texts have 0 tokens; every input row gives one
row, repeated or not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from circulo.llm.pieces import PieceModel, load_model, per_text, pre_tokens, vocabulary_path
from circulo.llm.shingles import small_batches


def count_tokens(texts: pa.Array, model: PieceModel) -> np.ndarray:
    tokens = pre_tokens(texts)
    forward = model.forward(tokens.data, tokens.starts, tokens.ends)
    return per_text(forward.count[forward.terminal].astype(np.int64), tokens)


def token_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens`` for every row of ``docs`` (needs ``doc_id`` and ``text``)."""
    model = load_model(vocabulary_path(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            counts = pa.array(count_tokens(batch.column("text"), model), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), counts], ["doc_id", "n_tokens"])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long")
