"""Prepare a text corpus for training: filter, deduplicate, redact, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and works on all rows that the stage before
it kept. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circulo.llm import mixing, near_duplicates, quality, secrets, segmentation
from circulo.sources.storage import Scratch


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return near_duplicates.one_per_group(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark and their length updated."""
    net = secrets.train_on(secrets.pattern_findings(docs))
    clean = secrets.redact(docs, net)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    return mixing.repeat_taken(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Vocabulary pieces of every document, with alternative segmentations."""
    return segmentation.encode_documents(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written before the next starts."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *filters, (_, last) = STAGES
    for turn, (_, stage) in enumerate(filters):
        docs = scratch.write(stage(spark, docs, sf_dir), f"stage-{turn}")
        if turn:
            scratch.drop(f"stage-{turn - 1}")
    return last(spark, docs, sf_dir)
