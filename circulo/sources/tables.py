"""Reading the library tables with their declared schemas.

A :class:`Tables` bundle reads each table lazily from ``{path}/{name}.parquet``
(or any folder of Parquet files of that name) with the schema of
:mod:`circulo.sources.schemas`. Reading with a declared schema keeps Spark from
sampling files, and lets the Parquet scan prune columns and push filters down.

``strict=True`` first compares the file's own footer schema with the
declaration and raises :class:`SchemaMismatch` on a missing column or a type
that differs, instead of silently reading nulls.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from circulo.sources.schemas import ALL_TABLES, SIDE_TABLES

DECLARED = {**ALL_TABLES, **SIDE_TABLES}


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def use_utc(spark: SparkSession) -> None:
    """All dates and hours in this library are UTC calendar dates and hours."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(path: str, name: str) -> str:
    """Location of table ``name`` under ``path``: a Parquet file or folder."""
    direct = f"{path.rstrip('/')}/{name}.parquet"
    if "://" not in direct and not os.path.exists(direct) and os.path.isdir(f"{path.rstrip('/')}/{name}"):
        return f"{path.rstrip('/')}/{name}"
    return direct


def verify_schema(found: StructType, declared: StructType, name: str) -> None:
    """Raise when ``found`` lacks a declared column or types one differently."""
    found_types = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found_types:
            problems.append(f"missing column {f.name}")
        elif found_types[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {found_types[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(
    spark: SparkSession, path: str, name: str, schema: StructType | None = None, strict: bool = False
) -> DataFrame:
    """Read one table with its declared schema."""
    schema = schema or DECLARED[name]
    location = table_path(path, name)
    if strict:
        verify_schema(spark.read.parquet(location).schema, schema, name)
    return spark.read.schema(schema).parquet(location)


@dataclass
class Tables:
    """The library tables under one folder, read on first use.

    Tables can also be replaced (``tables.with_table("loans", df)``) so jobs can
    run on the output of earlier jobs without writing it first.
    """

    spark: SparkSession
    path: str | None
    strict: bool = False
    _frames: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in DECLARED:
            raise AttributeError(name)
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.path is None:
                raise KeyError(f"table {name} was not given")
            self._frames[name] = read_table(self.spark, self.path, name, strict=self.strict)
        return self._frames[name]

    def with_table(self, name: str, frame: DataFrame) -> "Tables":
        frames = dict(self._frames)
        frames[name] = frame
        return Tables(self.spark, self.path, self.strict, frames)

    def for_student(self, university_id: str) -> "Tables":
        """The same tables with only the student who has this university ID.

        Account views and recommendations join everything to ``students`` first, so
        on these tables they look up one student without ranking the others.
        """
        return self.with_table("students", self.students.filter(F.col("university_id") == university_id.strip()))


def read_tables(spark: SparkSession, path: str, strict: bool = False) -> Tables:
    """Open the tables under ``path`` in a UTC session."""
    use_utc(spark)
    return Tables(spark, path, strict)


def tables_from_frames(spark: SparkSession, frames: dict[str, DataFrame]) -> Tables:
    """A bundle over DataFrames built in memory, e.g. in tests."""
    use_utc(spark)
    return Tables(spark, None, False, dict(frames))
