"""Column expressions shared by all jobs: loan predicates, text rules, time and IDs.

Everything here is a plain ``pyspark.sql.functions`` expression, so it stays in
the JVM and inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from circulo.policy import DEFAULT_AS_OF

# Statuses under which a loan that is not yet returned still occupies the copy.
HELD_STATUSES = ("ISSUED", "OVERDUE")

# Leading and trailing Unicode white space (spaces, tabs, line breaks, no-break spaces, ...).
_UNICODE_EDGE_SPACE = r"(?U)^\s+|\s+$"


def timestamp(value: datetime | str | None = None) -> Column:
    """A timestamp literal; naive datetimes and strings are read as UTC."""
    value = DEFAULT_AS_OF if value is None else value
    if isinstance(value, str):
        return F.lit(value).cast("timestamp")
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    text = value.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp")


def is_held(prefix: str = "") -> Column:
    """The loan is active: not returned, status ISSUED or OVERDUE."""
    return F.col(f"{prefix}returned_at").isNull() & F.col(f"{prefix}transaction_status").isin(
        *HELD_STATUSES
    )


def is_unreturned_past_due(as_of: Column, prefix: str = "") -> Column:
    """Not returned and due strictly before ``as_of``, whatever the stored status."""
    return F.col(f"{prefix}returned_at").isNull() & (F.col(f"{prefix}due_at") < as_of)


def is_held_past_due(as_of: Column, prefix: str = "") -> Column:
    """Active and due strictly before ``as_of``."""
    return is_held(prefix) & (F.col(f"{prefix}due_at") < as_of)


def trim_unicode(col: Column | str) -> Column:
    """Strip leading and trailing Unicode white space, as request handlers do."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _UNICODE_EDGE_SPACE, "")


def is_blank(col: Column | str) -> Column:
    """Null, empty, or only Unicode white space."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (F.length(trim_unicode(c)) == 0)


def is_space_blank(col: Column | str) -> Column:
    """Empty after removing leading and trailing spaces only (a null is not blank)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.length(F.trim(c)) == 0


def blank_to_null(col: Column | str) -> Column:
    """Trimmed text, or null when nothing is left."""
    t = trim_unicode(col)
    return F.when(F.length(t) > 0, t)


def stable_id(kind: str, *parts: Column | str) -> Column:
    """A UUID-shaped id derived from ``kind`` and the given columns.

    The same request always gets the same id, so a retried or re-run job
    writes the same rows.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    h = F.sha2(F.concat_ws("|", F.lit(kind), *[c.cast("string") for c in cols]), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


DAY_MICROS = 86_400_000_000


def whole_days_late(due: Column, now: Column) -> Column:
    """Completed days from ``due`` to ``now``; 0 when not late."""
    days = F.floor(micros_between(due, now).cast("decimal(20,0)") / F.lit(DAY_MICROS))
    return F.greatest(F.lit(0), days).cast("long")


def started_days_late(due: Column, now: Column) -> Column:
    """Started days from ``due`` to ``now`` (one microsecond late is one day); 0 when on time."""
    days = F.ceil(micros_between(due, now).cast("decimal(20,0)") / F.lit(DAY_MICROS))
    return F.greatest(F.lit(0), days).cast("long")


def money(col: Column) -> Column:
    return col.cast("decimal(10,2)")


def total(col: Column) -> Column:
    return col.cast("decimal(20,2)")
