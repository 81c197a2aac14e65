"""Write a corpus as token sequences in training order.

Texts become byte-pair token ids, joined back to back with an end mark and cut
into sequences of one length. Sequence ``i`` of ``n`` goes to slot ``permute(i)``: a
keyed Feistel network shuffles the smallest even power of two that holds
``n``, and slots beyond the end are sent through it again until they fall inside
(cycle walking). The slots are thus a permutation of ``0 .. n - 1`` that any
task can compute alone. Shards hold ``SHARD_ROWS`` consecutive slots in order, each
record with the same number of bytes, so a reader can go on at any slot.

Defined cases: null and empty texts add no tokens; repeated rows are repeated
in the corpus; the last sequence of an input partition is filled up with end
marks (``n_tokens`` counts the rest); an empty table gives no sequences.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from circulo.llm.segmentation import _gather
from circulo.llm.shingles import _SPACE, mix, small_batches, span_codes, text_bytes
from circulo.sources.storage import Scratch

RANKS = "byte_bpe_50k.tiktoken"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LENGTH = 1024
SHARD_ROWS = 1 << 14
ROUNDS = 4
NO_ID = -(1 << 63)


@lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    sizes = np.zeros(len(merges) + 1, np.int64)
    for token, rank in merges.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={}), sizes


def tokenize(texts: pa.Array, ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in one array, and where each text's begin.

    Texts are cut before white space that follows a word; tokens never cross
    such a cut. Each distinct part of a batch is encoded once.
    """
    encoding, sizes = _encoding(ranks)
    data, offsets = text_bytes(texts)
    if len(data) == 0:
        return np.empty(0, np.uint16), np.zeros(len(texts) + 1, np.int64)
    space = _SPACE[data]
    # White space beyond ASCII ends in a byte over 0x7F and may not be parted from what follows.
    wide = np.zeros(len(data), bool)
    wide[2:] = (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
    wide[1:] |= data[:-1] == 0xC2
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = space[1:] & ~space[:-1] & ~wide[:-1]
    cut[offsets] = True
    at = np.flatnonzero(cut)
    _, index, member = np.unique(span_codes(data, at[:-1], at[1:], False), return_index=True, return_inverse=True)
    starts, ends = at[:-1][index], at[1:][index]
    plain = space[starts] & ~space[ends - 1] & ~wide[ends - 1]
    lists: list[np.ndarray] = [np.empty(0, np.uint16)] * len(starts)
    for k in np.flatnonzero(~plain):
        lists[k] = np.array(encoding.encode_ordinary(bytes(data[starts[k] : ends[k]]).decode()), np.uint16)
    joined, bounds = _joined(data, starts[plain], ends[plain])
    ids = np.array(encoding.encode_ordinary(joined.tobytes().decode()), np.uint16)
    edges = np.searchsorted(np.cumsum(sizes[ids]), bounds[1:]) + 1
    for k, part in zip(np.flatnonzero(plain), np.split(ids, edges[:-1]) if len(edges) else [], strict=True):
        lists[k] = part
    limits = np.concatenate([[0], np.cumsum([len(x) for x in lists])])
    tokens, begins = _gather(np.concatenate(lists), limits, member)
    return tokens, begins[np.searchsorted(at, offsets)]


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = ends - starts
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    return data[np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])], bounds


def permute(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """The slot of each index: a keyed permutation of ``0 .. n - 1``."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    slots = np.asarray(index).astype(np.uint64)
    open_ = np.arange(len(slots))
    while len(open_):
        left, right = slots[open_] >> half, slots[open_] & mask
        for turn in range(ROUNDS):
            left, right = right, left ^ (mix(right + np.uint64((key * ROUNDS + turn + 1) & ((1 << 63) - 1))) & mask)
        slots[open_] = left << half | right
        open_ = open_[slots[open_] >= n]
    return slots.astype(np.int64)


def _sequences(ranks: bytes, length: int):
    """Pack the texts of a partition into sequences of ``length`` tokens."""
    end = np.uint16(ranks.count(b"\n") + (not ranks.endswith(b"\n")))

    def rows(part: int, place: int, tokens: np.ndarray, owners: np.ndarray, real: int) -> pa.RecordBatch:
        count = len(tokens) // length
        docs = [list(dict.fromkeys(own.tolist())) for own in owners.reshape(count, length)] if count else []
        filled = np.full(count, length)
        filled[-1:] -= len(tokens) - real
        columns = [
            pa.array(np.full(count, part), pa.int32()),
            pa.array(np.arange(place, place + count), pa.int64()),
            pa.array([[None if d == NO_ID else d for d in own] for own in docs], pa.list_(pa.int64())),
            pa.array(filled, pa.int32()),
            pa.array([row.tobytes() for row in tokens.reshape(count, length)], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["part", "place", "doc_ids", "n_tokens", "tokens"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), 0
        tokens, owners = np.empty(0, np.uint16), np.empty(0, np.int64)
        for batch in small_batches(batches):
            ids, begins = tokenize(batch.column("text"), ranks)
            sizes = np.diff(begins)
            marks = begins[1:][sizes > 0]
            doc_ids = batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
            tokens = np.concatenate([tokens, np.insert(ids, marks, end)])
            owners = np.concatenate([owners, np.repeat(doc_ids, sizes + (sizes > 0))])
            whole = len(tokens) // length * length
            yield rows(part, place, tokens[:whole], owners[:whole], whole)
            place += whole // length
            tokens, owners = tokens[whole:], owners[whole:]
        if len(tokens):
            gap = length - len(tokens)
            padded = np.concatenate([tokens, np.full(gap, end)]), np.concatenate([owners, np.full(gap, owners[-1])])
            yield rows(part, place, *padded, len(tokens))

    return run


def training_order(docs: DataFrame, key: int = 0, length: int = LENGTH, folder: str | None = None) -> DataFrame:
    """Every sequence of the corpus at its slot, in shards of consecutive slots.

    ``folder`` holds the token ranks (default: the folder that TOKENIZER_DIR
    names). Columns: ``slot``, ``shard``, ``doc_ids``, ``n_tokens`` and ``tokens``, the
    ids as 16-bit little-endian numbers.
    """
    spark = docs.sparkSession
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        ranks = file.read()
    scratch = Scratch(spark, "training-order")
    packed = docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(
        _sequences(ranks, length), "part int, place long, doc_ids array<long>, n_tokens int, tokens binary"
    )
    packed = scratch.write(packed, "sequences", compression="zstd")
    counts = packed.groupBy("part").agg(F.count("*").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    total = packed.count()

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permute(index.to_numpy(), total, key))

    placed = packed.join(starts, "part").withColumn("slot", slot(F.col("start") + F.col("place")))
    placed = placed.select(
        "slot", F.floor(F.col("slot") / SHARD_ROWS).cast("int").alias("shard"), "doc_ids", "n_tokens", "tokens"
    )
    shards = max(1, -(-total // SHARD_ROWS))
    return placed.repartitionByRange(shards, "shard").sortWithinPartitions("slot")


def write_shards(ordered: DataFrame, folder: str) -> None:
    """Write ``shard=<k>`` folders under ``folder``, each one file of equal records.

    A record is the sequence's ids and one line feed. Spark's own writer commits
    the files, so a task that runs again leaves no second copy.
    """
    records = ordered.select("shard", F.col("tokens").cast("string").alias("record"))
    records.write.partitionBy("shard").text(folder)


def read_records(data: bytes, length: int, start: int = 0) -> np.ndarray:
    """The sequences of one shard file from its record ``start`` on."""
    rows = np.frombuffer(data, np.uint8).reshape(-1, 2 * length + 1)[start:, :-1]
    return np.ascontiguousarray(rows).view("<u2")
