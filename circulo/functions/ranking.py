"""Ordering helpers: top-k lists, positions within a group, and running totals.

Borrowing is skewed: one student may own a large share of all loans or scans.
A plain ``Window.partitionBy(student)`` sends such a student's rows to one task.
The helpers here avoid that:

* :func:`top_k_per_group` filters ``row_number() <= k``; Spark plans a partial
  ``WindowGroupLimit`` before the shuffle, so each map task forwards at most
  ``k`` rows per group.
* :func:`rank_within` and :func:`running_totals` cut each group into buckets
  of its leading sort key (a day, an hour), so a hot group is spread over
  many tasks. Each (group, bucket) is numbered or summed on its own, and a
  small per-(group, bucket) table supplies the totals of earlier buckets.
  The cut is a pure function of the row, so every recomputation agrees.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = Column | str


def _cols(cols: Sequence[ColumnLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k(df: DataFrame, order: Sequence[ColumnLike], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order`` (a total order), numbered from 1.

    Spark plans ``TakeOrderedAndProject``: each task keeps its own top ``k``
    and only those rows meet in the final task.
    """
    order_cols = _cols(order)
    head = df.orderBy(*order_cols).limit(max(int(k), 0))
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order_cols)))


def number_all(df: DataFrame, order: Sequence[ColumnLike], name: str = "position") -> DataFrame:
    """Number every row of a small result (such as a list of statuses) by ``order``."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*_cols(order))))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnLike],
    k: int,
    name: str = "position",
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1."""
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= F.lit(int(k)))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, "inner")
    return joined.select(*left.columns, *[F.col(f"__r_{c}").alias(c) for c in right.columns if c not in keys])


def _earlier_buckets(group: Sequence[str], descending: bool) -> Window:
    bucket_order = F.desc("__bucket") if descending else F.asc("__bucket")
    return Window.partitionBy(*group).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)


def rank_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnLike],
    bucket: Column,
    descending: bool = False,
    name: str = "position",
) -> DataFrame:
    """Number the rows of each group 1, 2, ... by ``order``, safe for hot groups.

    ``bucket`` must be a coarsening of the first ``order`` key (for example the
    day of a timestamp), sorted the same way (``descending`` when that key is
    sorted descending). Rows are numbered within each (group, bucket), and a
    per-(group, bucket) count table gives the number of the group's rows in
    earlier buckets. ``order`` must be total (end with a unique key).
    """
    order_cols = _cols(order)
    keyed = df.withColumn("__bucket", bucket)
    local = keyed.withColumn(
        "__local", F.row_number().over(Window.partitionBy(*group, "__bucket").orderBy(*order_cols))
    )
    runs = keyed.groupBy(*group, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    runs = runs.select(
        *group, "__bucket", F.coalesce(F.sum("__n").over(_earlier_buckets(group, descending)), F.lit(0)).alias("__before")
    )
    ranked = _null_safe_join(local, runs, [*group, "__bucket"])
    return ranked.withColumn(name, (F.col("__local") + F.col("__before")).cast("int")).drop(
        "__bucket", "__local", "__before"
    )


def running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnLike],
    bucket: Column,
    values: dict[str, str],
    descending: bool = False,
) -> DataFrame:
    """For each ``out: value`` pair, add the sum of ``value`` over the group's
    earlier rows in ``order`` (the row itself excluded), safe for hot groups.

    ``bucket`` follows the same rule as in :func:`rank_within`; ``order`` must
    be total and the values non-null.
    """
    order_cols = _cols(order)
    keyed = df.withColumn("__bucket", bucket)
    within = Window.partitionBy(*group, "__bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = keyed.select(
        "*", *[F.coalesce(F.sum(v).over(within), F.lit(0)).alias(f"__l_{out}") for out, v in values.items()]
    )
    runs = keyed.groupBy(*group, "__bucket").agg(*[F.sum(v).alias(f"__t_{out}") for out, v in values.items()])
    earlier = _earlier_buckets(group, descending)
    runs = runs.select(
        *group,
        "__bucket",
        *[F.coalesce(F.sum(f"__t_{out}").over(earlier), F.lit(0)).alias(f"__b_{out}") for out in values],
    )
    joined = _null_safe_join(local, runs, [*group, "__bucket"])
    return joined.select(
        *df.columns,
        *[(F.col(f"__l_{out}") + F.col(f"__b_{out}")).cast("long").alias(out) for out in values],
    )


def max_before(df: DataFrame, order_micros: Column, bucket: Column, value: str, name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` among rows whose ``order_micros`` is
    strictly smaller (null when there is none).

    Rows are cut into ``bucket``s of the order key (which must sort like it):
    a window inside each bucket, plus the maxima of all earlier buckets from a
    small per-bucket table, so no single task sees the whole frame.
    """
    keyed = df.withColumn("__bucket", bucket).withColumn("__order", order_micros)
    inside = Window.partitionBy("__bucket").orderBy("__order").rangeBetween(Window.unboundedPreceding, -1)
    local = keyed.withColumn("__local", F.max(value).over(inside))
    per_bucket = keyed.groupBy("__bucket").agg(F.max(value).alias("__bmax"))
    earlier = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select("__bucket", F.max("__bmax").over(earlier).alias("__earlier"))
    joined = _null_safe_join(local, per_bucket, ["__bucket"])
    both = F.greatest(F.col("__local"), F.col("__earlier"))
    return joined.withColumn(name, both).drop("__bucket", "__order", "__local", "__earlier")


def latest_before(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnLike],
    bucket: Column,
    value: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: the largest non-null ``value`` (a struct that starts with the
    order keys, so largest means latest) among the group's earlier rows.

    Same bucket rule as :func:`rank_within`: a window inside each (group,
    bucket), and the maxima of earlier buckets from a small per-bucket table.
    """
    order_cols = _cols(order)
    keyed = df.withColumn("__bucket", bucket).withColumn("__value", value)
    inside = Window.partitionBy(*group, "__bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = keyed.withColumn("__local", F.max("__value").over(inside))
    runs = keyed.groupBy(*group, "__bucket").agg(F.max("__value").alias("__bmax"))
    runs = runs.select(*group, "__bucket", F.max("__bmax").over(_earlier_buckets(group, False)).alias("__earlier"))
    joined = _null_safe_join(local, runs, [*group, "__bucket"])
    latest = F.when(F.col("__local").isNull(), F.col("__earlier")).when(
        F.col("__earlier").isNull(), F.col("__local")
    ).otherwise(F.greatest("__local", "__earlier"))
    return joined.withColumn(name, latest).drop("__bucket", "__value", "__local", "__earlier")
