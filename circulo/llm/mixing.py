"""Mix sources to target weights with Pareto order sampling.

Every source gets a target number of words from its weight, at most
``MAX_REPEATS`` times what it has; the excess goes to the other sources by
weight. Inside a source the expected copies of a document are proportional to
its size class (the binary logarithm of its words), so fragments are repeated
less than long documents, again at most ``MAX_REPEATS`` copies each. Whole expected
copies are certain. The fractional rest is an inclusion probability ``p``: the
documents are ranked by ``(u / (1 - u)) / (p / (1 - p))`` with ``u`` drawn from a
hash of the document's id, and taken in that order until the source's target
is reached. The sample is thus fixed in words, and reruns agree.

A source may hold any share of the rows. Ranks are cut into bins, the words
per bin tell in which bin the target is reached, and only that bin is sorted.

Defined cases: a null text has size 0 and is never taken; null is a source of
its own, last in order; rows that repeat an id are sampled like any others and
share its draw; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from circulo.llm.texts import word_count
from circulo.sources.storage import Scratch

MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
BINS = 1 << 14


def _level_shares(df: DataFrame, group: list[Column], total: str, cap: str, weight: str) -> Column:
    """Shares of ``total`` by ``weight`` within ``group``, none above its ``cap``.

    Rows are ordered by the level ``cap / weight`` at which they are full. For
    each row, ``level`` is what it and all later rows share if all earlier ones
    are full. It rises until the first row that it does not fill and falls
    after, so the highest level that leaves its own row open is the answer.
    """
    order = Window.partitionBy(*group).orderBy(F.col(cap) / F.col(weight), F.col("share_key"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy(*group)
    full_before = F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    weight_left = F.sum(weight).over(everyone) - F.coalesce(F.sum(weight).over(before), F.lit(0.0))
    level = (F.col(total) - full_before) / weight_left
    open_level = F.max(F.when(level * F.col(weight) <= F.col(cap), level)).over(everyone)
    return F.least(F.col(cap), F.coalesce(open_level * F.col(weight), F.col(cap)))


def source_targets(sizes: DataFrame) -> DataFrame:
    """One row per source: its words (``source_size``) and its ``target`` in words."""
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = per_source.withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    weighed = ranked.select(
        "source",
        "source_size",
        F.col("place").alias("share_key"),
        F.get(weights, (F.col("place") - 1) % len(WEIGHTS)).alias("weight"),
        (F.col("source_size") * float(MAX_REPEATS)).alias("cap"),
        F.sum("source_size").over(Window.partitionBy(F.lit(1))).cast("double").alias("total"),
    )
    share = _level_shares(weighed, [F.lit(1)], "total", "cap", "weight")
    return weighed.select("source", "source_size", share.alias("target"))


def _expected_copies(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source and size class: expected copies of each of its documents."""
    classes = sizes.filter("size > 0").groupBy("source", "size_class").agg(F.sum("size").alias("words"))
    joined = classes.alias("c").join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source")))
    weighed = joined.select(
        "c.source",
        "size_class",
        "words",
        "target",
        F.col("size_class").alias("share_key"),
        (F.col("words") * F.col("size_class").cast("double")).alias("pull"),
        (F.col("words") * float(MAX_REPEATS)).alias("cap"),
    )
    words = _level_shares(weighed, [F.col("source")], "target", "cap", "pull")
    return weighed.select("source", "size_class", (words / F.col("words")).alias("expected"))


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Choose how often the mix takes each document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Returns one row per input row:
    ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and
    ``taken`` (``copies`` times ``size``).
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    size = word_count(F.col("text"))
    sizes = docs.select("doc_id", "source", size.alias("size"))
    sizes = sizes.withColumn("size_class", F.ceil(F.log2(F.col("size") + 1.0)).cast("int"))
    sizes = scratch.write(sizes, "sizes")
    targets = scratch.write(source_targets(sizes), "targets")
    expected = _expected_copies(sizes, targets)
    # One row per source with the copies of each size class keeps the join to one small table.
    plan = (
        expected.groupBy("source")
        .agg(F.map_from_entries(F.collect_list(F.struct("size_class", "expected"))).alias("expected"))
        .alias("e")
        .join(targets.alias("t"), F.col("e.source").eqNullSafe(F.col("t.source")), "right")
        .select("t.source", "source_size", "target", "expected")
    )
    plan = scratch.write(plan, "plan")

    joined = sizes.alias("s").join(plan.alias("p"), F.col("s.source").eqNullSafe(F.col("p.source")))
    copies = F.coalesce(F.get(F.map_values(F.map_filter("expected", lambda k, _: k == F.col("size_class"))), F.lit(0)), F.lit(0.0))
    drawn = joined.select("doc_id", "s.source", "size", "source_size", "target", copies.alias("expected"))
    certain = F.floor(F.col("expected") + 1e-9)
    drawn = drawn.select("*", certain.alias("certain"), F.greatest(F.col("expected") - certain, F.lit(0.0)).alias("p"))
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    rank = (u / (1 - u)) / (F.col("p") / (1 - F.col("p")))
    drawn = drawn.withColumn("rank", F.when((F.col("p") > 1e-9) & (F.col("size") > 0), rank))
    drawn = drawn.withColumn("bin", F.floor(F.col("rank") / (1 + F.col("rank")) * BINS))

    cut = scratch.write(_cut_bins(drawn), "cuts")
    marked = drawn.alias("d").join(cut.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")), "left")
    marked = marked.select("d.*", "cut_bin", "room")
    at_cut = F.col("bin").isNotNull() & F.col("bin").eqNullSafe(F.col("cut_bin"))
    settled = marked.filter(~at_cut).withColumn(
        "extra", F.when(F.col("bin") < F.coalesce("cut_bin", F.lit(BINS + 1)), 1).otherwise(0)
    )
    order = Window.partitionBy("source").orderBy("rank", "doc_id", "size")
    earlier = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    fits = earlier + F.col("size") / 2 <= F.col("room")
    sorted_bin = marked.filter(at_cut).withColumn("extra", F.when(fits, 1).otherwise(0))
    copies = F.col("certain") + F.col("extra")
    return settled.unionByName(sorted_bin).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
        (copies * F.col("size")).cast("long").alias("taken"),
    )


def _cut_bins(drawn: DataFrame) -> DataFrame:
    """Per source: the bin of ranks in which its target is reached, and the words still free there."""
    bins = drawn.groupBy("source", "target", "bin").agg(
        F.sum(F.col("certain") * F.col("size")).alias("certain_words"),
        F.sum(F.when(F.col("bin").isNotNull(), F.col("size")).otherwise(0)).alias("words"),
    )
    everyone = Window.partitionBy("source")
    earlier = everyone.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("target") - F.sum("certain_words").over(everyone) - F.coalesce(F.sum("words").over(earlier), F.lit(0))
    reached = bins.select("source", "bin", "words", room.alias("room")).filter(
        F.col("bin").isNotNull() & (F.col("words") >= F.col("room"))
    )
    return reached.groupBy("source").agg(F.min("bin").alias("cut_bin"), F.min_by("room", "bin").alias("room"))


def repeat_taken(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus: every document as many times as the mix takes it, columns unchanged.

    Rows that repeat an id are repeated alike.
    """
    chosen = mix(docs, seed).filter("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    rows = docs.select(F.col("doc_id").alias("key"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    taken = rows.join(chosen, F.col("key").eqNullSafe(F.col("doc_id")))
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
