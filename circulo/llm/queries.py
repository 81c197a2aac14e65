"""Entry points of the corpus operators: functions of ``(spark, path)``.

``path`` holds one Parquet table per name (``documents``, ``embeddings``). Each
function runs its operator over the whole table with production settings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from circulo.llm import (
    language_model,
    mixing,
    near_duplicates,
    quality,
    secrets,
    segmentation,
    token_counts,
    top_scores,
    training_order,
    variants,
    whitening,
)


def _documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/documents.parquet")


def near_duplicate_groups(spark: SparkSession, path: str) -> DataFrame:
    """The component of every document among texts that share 85% of their 4-word shingles."""
    return near_duplicates.link_documents(_documents(spark, path), size=4, percent=85)


def tokens_in_training_order(spark: SparkSession, path: str) -> DataFrame:
    """The corpus as token sequences, each at its slot of the shuffled training order."""
    return training_order.training_order(_documents(spark, path))


def secret_findings(spark: SparkSession, path: str) -> DataFrame:
    """Findings per document: counts and a digest of the pattern findings, and all spans."""
    docs = _documents(spark, path)
    net = secrets.train_on(secrets.pattern_findings(docs))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"] != "learned")
    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = secrets.find_secrets(docs, net)
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def segmented_documents(spark: SparkSession, path: str) -> DataFrame:
    """Vocabulary pieces of every document with its next best segmentations."""
    return segmentation.encode_documents(_documents(spark, path))


def source_mix(spark: SparkSession, path: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    mixed = mixing.mix(_documents(spark, path))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def quality_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every document, and whether it is kept."""
    judged = quality.verdicts(_documents(spark, path))
    return judged.select(
        F.col("row.doc_id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "broken",
    )


def nearest_vectors(spark: SparkSession, path: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector among all others."""
    vectors = spark.read.parquet(f"{path}/embeddings.parquet")
    return top_scores.top_scores(vectors, F.col("vec_id") % 100 == 0, k=10)


def document_token_counts(spark: SparkSession, path: str) -> DataFrame:
    """Number of vocabulary pieces of every document."""
    return token_counts.token_counts(_documents(spark, path))


def spelling_variants(spark: SparkSession, path: str) -> DataFrame:
    """Words of the corpus with the much more frequent word that each is probably a variant of."""
    return variants.spelling_variants(variants.words_with_slips(_documents(spark, path)))


def whitened_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Every embedding along the eight directions of largest deviation, each scaled to deviation 1."""
    return whitening.whiten(spark.read.parquet(f"{path}/embeddings.parquet"), k=8)


def language_model_scores(spark: SparkSession, path: str) -> DataFrame:
    """Log10 probability of every document under a model learned from four fifths of them."""
    return language_model.score_texts(_documents(spark, path))
