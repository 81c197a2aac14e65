"""Column expressions over text shared by the native operators.

A word is a run of characters other than space, tab and ``\\x0A-\\x0D``. Only
built-in functions are used, so everything stays inside Spark's own engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WORD_START = r"[^\x20\x09-\x0D]"


def words(text: Column) -> Column:
    """All words of a text in order; an empty list for null."""
    pieces = F.split(F.coalesce(text, F.lit("")), SPACES)
    return F.filter(pieces, lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    pieces = F.split(F.coalesce(text, F.lit("")), SPACES)
    edges = (F.get(pieces, F.lit(0)) == "").cast("int") + (
        (F.size(pieces) > 1) & (F.get(pieces, F.size(pieces) - 1) == "")
    ).cast("int")
    return (F.size(pieces) - edges).cast("long")
