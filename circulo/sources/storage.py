"""Where jobs keep intermediate and output tables.

Intermediate results that cut a long lineage are written as Parquet under the
shared folder the cluster names in ``spark.checkpoint.dir``; a job never uses a
machine-local temporary folder. Writing once and reading back computes the
plan a single time (``Dataset.checkpoint`` computes it twice unless cached).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    A single-machine session (``local`` master) without one gets a fresh
    folder of its own; any other session must name one.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="circulo-"))
        folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/circulo/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once under the shared folder and continue from the written copy."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class Scratch:
    """Named intermediate tables of one run, in a fresh folder of its own.

    ``write`` computes a table once and continues from the written copy;
    ``drop`` removes tables that no later step reads. The tables behind a
    returned (still lazy) DataFrame stay.
    """

    def __init__(self, spark: SparkSession, job: str, compression: str = "snappy"):
        self._spark = spark
        self._compression = compression
        self._folder = run_folder(spark, job)
        self._paths: dict[str, str] = {}

    def write(self, df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
        path = f"{self._folder}/{name}"
        df.write.option("compression", compression or self._compression).parquet(path)
        self._paths[name] = path
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        conf = self._spark._jsparkSession.sessionState().newHadoopConf()
        for name in names:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop(name))
            path.getFileSystem(conf).delete(path, True)
