"""Incremental backups of keyed tables, and their restoration.

Backup 1 holds whole tables; every later one holds only the rows that are new or
changed since the one before, and the keys that are gone. A table as it was at any
backup is, per key, the latest row stored up to then, unless the key went later.
Backups are compared with what earlier backups restore, never with live tables, so
a lost or broken file shows at the next backup.

Layout: ``FOLDER/TABLE/NUMBER/rows`` and ``FOLDER/TABLE/NUMBER/gone``. A table's first
column is its key; keys are not null and do not repeat.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

REPORT = "backup int, table_name string, rows_total long, rows_added long, rows_changed long, rows_removed long"


class BackupFailed(RuntimeError):
    """A table restored from its backups differs from the one that was backed up."""


def _fingerprint(df: DataFrame) -> Column:
    """A hash of all values of a row, in which a null differs from a missing place."""
    return F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])


def checksum(df: DataFrame) -> tuple[int, Decimal | None]:
    """Number of rows, and a sum over them that does not depend on their order."""
    return tuple(df.agg(F.count(F.lit(1)), F.sum(_fingerprint(df).cast("decimal(38,0)"))).first())


def restore(spark: SparkSession, folder: str, table: str, number: int) -> DataFrame:
    """``table`` as it was at backup ``number``, from backup files alone."""
    first, *later = [f"{folder}/{table}/{n}" for n in range(1, number + 1)]
    base = spark.read.parquet(f"{first}/rows")
    if not later:
        return base
    key = base.columns[0]
    rows = [spark.read.schema(base.schema).parquet(f"{p}/rows").withColumn("__backup", F.lit(n)) for n, p in enumerate(later, 2)]
    gone = [spark.read.schema(base.select(key).schema).parquet(f"{p}/gone").withColumn("__backup", F.lit(n)) for n, p in enumerate(later, 2)]
    rows = reduce(DataFrame.unionByName, rows)
    # Only what changed after the first backup is grouped; the whole table is joined to it once.
    last = reduce(DataFrame.unionByName, [rows.select(key, "__backup"), *gone]).groupBy(key).agg(F.max("__backup").alias("__backup"))
    return base.join(last, key, "left_anti").unionByName(rows.join(last, [key, "__backup"], "left_semi").drop("__backup"))


def back_up(tables: dict[str, DataFrame], folder: str, number: int) -> list[tuple[int, str, int, int, int, int]]:
    """Write backup ``number`` of every table; return the rows of the report (see ``REPORT``)."""
    report = []
    for name, df in tables.items():
        spark, key, path = df.sparkSession, df.columns[0], f"{folder}/{name}/{number}"
        if number == 1:
            df.write.parquet(f"{path}/rows")
            total = spark.read.parquet(f"{path}/rows").count()
            report.append((number, name, total, total, 0, 0))
            continue
        before = restore(spark, folder, name, number - 1)
        was = before.select(key, _fingerprint(before).alias("__was"))
        now = df.withColumn("__now", _fingerprint(df))
        new = now.join(was, key, "left").filter("__was is null or __was != __now")
        seen = Observation()
        new = new.observe(seen, F.count_if(F.col("__was").isNull()).alias("added"), F.count_if(F.col("__was").isNotNull()).alias("changed"))
        new.select(*df.columns).write.parquet(f"{path}/rows")
        was.select(key).join(df.select(key), key, "left_anti").write.parquet(f"{path}/gone")
        removed = spark.read.parquet(f"{path}/gone").count()
        added, changed = seen.get["added"], seen.get["changed"]
        report.append((number, name, before.count() + added - removed, added, changed, removed))
    return report


def verify(tables: dict[str, DataFrame], folder: str, number: int) -> None:
    """Raise :class:`BackupFailed` unless backup ``number`` restores exactly these tables."""
    for name, df in tables.items():
        expected, found = checksum(df), checksum(restore(df.sparkSession, folder, name, number).select(*df.columns))
        if expected != found:
            raise BackupFailed(f"{name} at backup {number}: {found[0]} rows restored, {expected[0]} expected, or other values")
