"""Exact top-k inner products from an impact-ordered index, score at a time.

Components are scaled to integers, and every posting (vector, dimension) is
split by quantised impact: the leading bits of its value above the dimension's
least, then the next bits, and so on. A segment holds one such slice of all
postings of a block. Segments are processed by descending impact, each for many queries
at once as one matrix product. What the later segments can still add is bounded
on both sides, so a query stops only when these bounds prove that few vectors
can be among its best; those are scored exactly.

The queries of a block meet the vectors of a block in one task; both have a
bounded size, and each task returns at most ``k`` rows per query.

Defined cases: vectors that are null, empty or hold null or non-finite components take
no part; shorter vectors count as padded with zeros; ties go to the smaller
id; a query never returns its own id; repeated rows of an id are candidates
of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
VECTOR_ROWS = 1 << 16
QUERY_ROWS = 1 << 9
QUERIES_AT_ONCE = 64
SEGMENT_BITS = 4
FEW = 64


class ImpactIndex:
    """Vectors (one integer row each) as segments of descending impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.low = vectors.min(0)
        above = vectors - self.low
        left = int(above.max()).bit_length()
        self.segments: list[tuple[int, np.ndarray]] = []
        while left > 0:
            shift = max(left - SEGMENT_BITS, 0)
            self.segments.append((shift, ((above >> shift) & ((1 << (left - shift)) - 1)).astype(np.float64).T))
            left = shift

    def _possible(self, queries: np.ndarray, k: int) -> list[np.ndarray]:
        """Per query, the rows that the processed segments do not rule out."""
        found = [np.arange(len(self.ids))] * len(queries)
        if len(self.ids) <= FEW * k:
            return found
        scores = np.repeat((queries @ self.low).astype(np.float64)[:, None], len(self.ids), axis=1)
        open_queries = np.arange(len(queries))
        for shift, segment in self.segments:
            own = queries[open_queries].astype(np.float64)
            scores += (own @ segment) * float(1 << shift)
            # Bits still to come add between these two amounts to any vector's score.
            least, most = (np.minimum(own, 0).sum(1) * ((1 << shift) - 1), np.maximum(own, 0).sum(1) * ((1 << shift) - 1))
            floors = np.partition(scores, -k, axis=1)[:, -k] + least - most
            going_on = np.ones(len(open_queries), bool)
            for i, query in enumerate(open_queries):
                found[query] = np.flatnonzero(scores[i] >= floors[i] - abs(floors[i]) * 1e-12)
                going_on[i] = len(found[query]) > FEW * k
            if not going_on.any():
                break
            open_queries, scores = open_queries[going_on], scores[going_on]
        return found

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and exact scores of each query's ``k`` best vectors other than its own."""
        own = max((int((self.ids == q).sum()) for q in query_ids), default=0)
        results = []
        for query_id, query, rows in zip(query_ids, queries, self._possible(queries, k + own), strict=True):
            rows = rows[self.ids[rows] != query_id]
            scores = self.vectors[rows] @ query
            best = np.lexsort((self.ids[rows], -scores))[:k]
            results.append((self.ids[rows[best]], scores[best]))
        return results


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = vectors.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), width), np.int64)
    rows = np.repeat(np.arange(len(lists)), sizes)
    out[rows, np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return out


def _search_block(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if vectors.num_rows and queries.num_rows:
            width = max(max(t["vector"].combine_chunks().value_lengths().to_numpy()) for t in (vectors, queries))
            index = ImpactIndex(vectors["vec_id"].to_numpy(), _matrix(vectors["vector"], width))
            query_ids, rows = queries["vec_id"].to_numpy(), _matrix(queries["vector"], width)
            for at in range(0, len(rows), QUERIES_AT_ONCE):
                part = slice(at, at + QUERIES_AT_ONCE)
                for query_id, (ids, scores) in zip(query_ids[part], index.search(query_ids[part], rows[part], k), strict=True):
                    found.append((np.full(len(ids), query_id), ids, scores))
        columns = [np.concatenate([f[i] for f in found] or [np.empty(0)]).astype(np.int64) for i in range(3)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    return run


def _scaled(vectors: DataFrame) -> DataFrame:
    scaled = F.transform("embedding", lambda x: F.floor(F.lit(SCALE) * x.cast("double")))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    taken = vectors.filter((F.size("embedding") > 0) & usable & F.col("vec_id").isNotNull())
    return taken.select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("vector"))


def top_scores(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` highest scores of every query among all other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` tells the queries. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    rows = _scaled(vectors)
    queries = rows.filter(is_query).distinct()
    sizes = rows.agg(F.count("*"), F.count_if(is_query)).first()
    blocks, groups = (-(-n // most) or 1 for n, most in zip(sizes, (VECTOR_ROWS, QUERY_ROWS), strict=True))
    hashed = F.xxhash64("vec_id")
    each_group, each_block = F.sequence(F.lit(0), F.lit(groups - 1)), F.sequence(F.lit(0), F.lit(blocks - 1))
    left = rows.select("*", F.pmod(hashed, F.lit(blocks)).cast("int").alias("block"), F.explode(each_group).alias("part"))
    right = queries.select("*", F.explode(each_block).alias("block"), F.pmod(hashed, F.lit(groups)).cast("int").alias("part"))
    found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part"))
    found = found.applyInArrow(_search_block(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
