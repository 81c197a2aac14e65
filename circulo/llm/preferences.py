"""Format pairs of a chosen and a rejected conversation for preference training.

The turns that both conversations begin with are the prompt and are rendered
once. What follows is one completion each, with a mask of the characters to train
on: those of assistant turns, their end mark included.

Turns are compared by number, so the common prefix is a minimum per pair and
no conversation has to meet in one place for it. Text is joined in parts of
``PART_TURNS`` turn numbers; an ordinary conversation is one part, and parts of a
very long one are read in order.

Defined cases: a null text is empty and a null role is ``unknown``; turns without a
number come last; repeated rows count once, and different texts under one
number all stay, ordered by role and text; a null pair id is a pair of its
own; equal conversations are all prompt and have empty completions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_TURNS = 256
LAST = (1 << 62) - 1
SPANS = "array<struct<start:int,end:int>>"


def _side(turns: DataFrame, name: str) -> DataFrame:
    said = F.struct(F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    number = F.coalesce(F.col("turn").cast("long"), F.lit(LAST))
    return turns.select("pair_id", number.alias("turn"), said.alias("said"), F.lit(name).alias("side"))


def _opening(said: Column) -> Column:
    return F.concat(F.lit("<|"), said["role"], F.lit("|>\n"))


def _rendered(said: Column) -> Column:
    return F.concat(_opening(said), said["text"], F.lit("<|end|>\n"))


def _mask(said: Column) -> Column:
    """Spans of assistant text and end mark in the rendered turns, without the final line feed."""

    def add(state: Column, one: Column) -> Column:
        begin = state["at"] + F.length(_opening(one))
        end = state["at"] + F.length(_rendered(one))
        span = F.array(F.struct(begin.alias("start"), (end - 1).alias("end")))
        trained = F.when(one["role"] == "assistant", F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), trained.cast(SPANS).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(said, nothing, add, lambda state: state["spans"])


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """``pair_id``, ``part``, ``prompt``, and ``chosen`` and ``rejected`` with their masks.

    Both inputs hold turns: ``pair_id``, ``turn``, ``role`` and ``text``.
    """
    turns = _side(chosen, "chosen").unionByName(_side(rejected, "rejected"))
    said = [F.array_sort(F.collect_set(F.when(F.col("side") == s, F.col("said")))).alias(s) for s in ("chosen", "rejected")]
    aligned = turns.groupBy("pair_id", "turn").agg(*said)
    splits = aligned.groupBy(F.col("pair_id").alias("key")).agg(
        F.min(F.when(F.col("chosen") != F.col("rejected"), F.col("turn"))).alias("split")
    )
    placed = aligned.join(splits, F.col("pair_id").eqNullSafe(F.col("key")))
    common = F.col("turn") < F.coalesce("split", F.lit(LAST + 1))
    parts = placed.groupBy("pair_id", F.floor(F.col("turn") / PART_TURNS).alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("turn", common.alias("common"), "chosen", "rejected"))).alias("turns")
    )

    def side(shared: bool, name: str) -> Column:
        own = F.filter("turns", lambda t: t["common"] == F.lit(shared))
        return F.flatten(F.transform(own, lambda t: t[name]))

    listed = parts.select(
        "pair_id",
        "part",
        side(True, "chosen").alias("prompt"),
        side(False, "chosen").alias("chosen"),
        side(False, "rejected").alias("rejected"),
    )
    text = {c: F.array_join(F.transform(c, _rendered), "") for c in ("prompt", "chosen", "rejected")}
    return listed.select(
        "pair_id",
        "part",
        text["prompt"].alias("prompt"),
        text["chosen"].alias("chosen"),
        _mask(F.col("chosen")).alias("chosen_mask"),
        text["rejected"].alias("rejected"),
        _mask(F.col("rejected")).alias("rejected_mask"),
    )
