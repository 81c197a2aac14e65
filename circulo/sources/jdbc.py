"""Reading the library tables from a relational database over JDBC.

The read is split into ``num_partitions`` ranges of a numeric or timestamp
column, so each task pulls one slice; the result is cast to the declared
schema, so downstream jobs see exactly the types they see from Parquet.
The JDBC driver of the database must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circulo.sources.schemas import ALL_TABLES
from circulo.sources.tables import use_utc


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    partition_column: str | None = None,
    lower_bound: str | int | None = None,
    upper_bound: str | int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
    dbtable: str | None = None,
) -> DataFrame:
    """Table ``name`` from the database at ``url`` with its declared column types."""
    use_utc(spark)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", dbtable or name)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    df = reader.load()
    found = {c.lower(): c for c in df.columns}
    schema = ALL_TABLES[name]
    missing = [f.name for f in schema.fields if f.name.lower() not in found]
    if missing:
        from circulo.sources.tables import SchemaMismatch

        raise SchemaMismatch(f"{name}: missing column(s) {', '.join(missing)}")
    return df.select(*[F.col(found[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])
