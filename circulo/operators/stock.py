"""How the stock is used over time and place: shortages, daily history, transfers, books lent together.

Loans are never joined to the days they span. A loan becomes two events, its start and its end,
and running totals of the events tell how many loans are open at any time.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from circulo.functions.common import is_held, timestamp
from circulo.functions.ranking import latest_before, rank_within, running_totals, top_k_per_group
from circulo.sources.storage import Scratch
from circulo.sources.tables import Tables

HOUR_MICROS = 3_600_000_000

# ---------------------------------------------------------------- shortages

USABLE = ("AVAILABLE", "ISSUED")


def _levels(events: DataFrame, group: str) -> DataFrame:
    """The running total of ``step`` per group just before and from each moment at which it changes."""
    steps = events.groupBy(group, "at").agg(F.sum("step").alias("step")).filter("step != 0")
    rows = running_totals(steps, [group], ["at"], F.date_trunc("month", "at"), {"before": "step"})
    return rows.select(group, "at", "before", (F.col("before") + F.col("step")).alias("after"))


def book_shortages(t: Tables, as_of: datetime | str | None = None) -> DataFrame:
    """Books whose usable copies were all on loan at once, with the number and length of such periods."""
    now = timestamp(as_of)
    copies = t.book_copies.filter(F.col("copy_status").isin(*USABLE)).select("copy_id", "book_id").distinct()
    end = F.when(F.col("returned_at").isNotNull(), F.least("returned_at", now)).when(is_held(), now)
    loans = t.loans.select("copy_id", "issued_at", end.alias("end")).filter(F.col("end") > F.col("issued_at"))
    loans = loans.join(copies.select("copy_id"), "copy_id", "left_semi")
    events = loans.select("copy_id", F.explode(F.array(
        F.struct(F.col("issued_at").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step"))
    )).alias("event")).select("copy_id", "event.*")
    # Overlapping loans of a copy take it out once.
    out = _levels(events, "copy_id").filter((F.col("before") > 0) != (F.col("after") > 0))
    out = out.join(copies, "copy_id").select("book_id", "at", F.when(F.col("after") > 0, 1).otherwise(-1).alias("step"))

    sizes = copies.groupBy("book_id").agg(F.count("*").alias("copies"))
    turns = _levels(out, "book_id").join(sizes, "book_id")
    turns = turns.filter((F.col("after") == F.col("copies")) | (F.col("before") == F.col("copies")))
    turns = turns.select("book_id", "copies", "at", (F.col("after") == F.col("copies")).alias("starts"))
    began = F.when(F.col("starts"), F.struct("at"))
    periods = latest_before(turns, ["book_id"], ["at"], F.date_trunc("month", "at"), began, "began").filter("not starts")
    length = F.unix_micros("at") - F.unix_micros("began.at")
    found = periods.groupBy("book_id", "copies").agg(
        F.count("*").alias("shortages"),
        (F.sum(length) / HOUR_MICROS).alias("hours_short"),
        (F.max(length) / HOUR_MICROS).alias("longest_hours"),
        (F.max("at") == now).alias("short_now"),
    )
    return t.books.select("book_id", "title").join(found, "book_id").select(
        "book_id", "title", "copies", "shortages", "hours_short", "longest_hours", "short_now"
    )


# ---------------------------------------------------------------- daily history

FIGURES = ["issued", "returned", "on_loan", "overdue"]


def circulation_history(t: Tables, as_of: datetime | str | None = None) -> DataFrame:
    """Per day and branch: loans issued and returned, and those open and overdue when the day ends."""
    first, last = t.loans.agg(F.min(F.to_date("issued_at")), F.date_sub(F.to_date(timestamp(as_of)), 1)).first()
    days = F.explode(F.sequence(F.lit(first), F.lit(last))) if first and first <= last else F.explode(F.lit(None).cast("array<date>"))
    grid = t.branches.select("branch_id", "branch_code", days.alias("day"))

    issued, due, back = (F.to_date(c) for c in ("issued_at", "due_at", "returned_at"))
    kept = F.col("returned_at").isNotNull() | is_held()
    late = F.greatest(issued, due)

    def event(day: F.Column, figure: str, step: int, when: F.Column = F.lit(True)) -> F.Column:
        return F.when(when, F.struct(day.alias("day"), *[F.lit(step if figure == f else 0).alias(f) for f in FIGURES]))

    events = F.array(
        event(issued, "issued", 1),
        event(back, "returned", 1),
        # A loan returned on the day it starts is never open at midnight.
        event(issued, "on_loan", 1, kept & F.coalesce(back > issued, F.lit(True))),
        event(back, "on_loan", -1, back > issued),
        event(late, "overdue", 1, kept & due.isNotNull() & F.coalesce(back > late, F.lit(True))),
        event(back, "overdue", -1, due.isNotNull() & (back > late)),
    )
    steps = t.loans.select("copy_id", F.explode(F.filter(events, lambda e: e["day"].isNotNull())).alias("event"))
    steps = steps.join(t.book_copies.select("copy_id", "branch_id"), "copy_id").groupBy("branch_id", "event.day")
    steps = steps.agg(*[F.sum(f"event.{f}").alias(f) for f in FIGURES])

    so_far = Window.partitionBy("branch_id", "branch_code").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    filled = grid.join(steps, ["branch_id", "day"], "left").fillna(0, FIGURES)
    return filled.select(
        "day", "branch_id", "branch_code", "issued", "returned", *[F.sum(f).over(so_far).alias(f) for f in ("on_loan", "overdue")]
    )


# ---------------------------------------------------------------- transfers


def branch_transfers(t: Tables, min_loans: int = 3) -> DataFrame:
    """Copies of which more than half of all loans were handed out at one branch other than their own."""
    branches = t.branches.select("branch_id").distinct()
    desks = t.loan_desks.join(branches, "branch_id", "left_semi").select("transaction_id", F.col("branch_id").alias("desk"))
    per_desk = desks.join(t.loans.select("transaction_id", "copy_id"), "transaction_id").groupBy("copy_id", "desk")
    counts = per_desk.agg(F.count("*").alias("n")).groupBy("copy_id").agg(
        F.sum("n").alias("loans_counted"), F.max(F.struct("n", "desk")).alias("top")
    )
    busy = counts.filter((F.col("loans_counted") >= min_loans) & (2 * F.col("top.n") > F.col("loans_counted")))
    copies = t.book_copies.join(branches, "branch_id", "left_semi").select("copy_id", "copy_status", "branch_id")
    moved = copies.join(busy, "copy_id").filter(F.col("top.desk") != F.col("branch_id"))
    return moved.select(
        "copy_id",
        "copy_status",
        F.col("branch_id").alias("from_branch_id"),
        F.col("top.desk").alias("to_branch_id"),
        "loans_counted",
        F.col("top.n").alias("loans_there"),
    )


# ---------------------------------------------------------------- books lent together

# Books are dealt to so many blocks, whatever their number: a student's books are sent once to each block that holds one of them.
BLOCKS = 32
# Mean number of a block's rows (student and book) that are counted at once.
BOOKS_AT_ONCE = 1_000_000


def _most_shared(k: int, slices: int) -> Callable[[pa.Table], pa.Table]:
    """For each book of a block, the ``k`` books of a slice that most of its borrowers share, with exact counts.

    A row holds one student's books in the block and in the slice.
    """

    def run(students: pa.Table) -> pa.Table:
        ones, others = (students.column(c).combine_chunks() for c in ("ones", "others"))
        books, starts = others.flatten().to_numpy(), np.concatenate([[0], np.cumsum(pc.list_value_length(others).to_numpy())])
        number, at = students.column("slice")[0].as_py(), books // slices
        one, row = ones.flatten().to_numpy(), pc.list_parent_indices(ones).to_numpy()
        order = np.argsort(one, kind="stable")
        one, row = one[order], row[order]
        first = np.flatnonzero(np.diff(one, prepend=-1))
        found = []
        for begin, end in zip(first, [*first[1:], len(one)], strict=True):
            lists = np.concatenate([at[starts[r] : starts[r + 1]] for r in row[begin:end]])
            # Counting by place is faster where most places occur, sorting where few do.
            if 8 * len(lists) > lists.max():
                counts = np.bincount(lists)
                places = np.flatnonzero(counts)
                counts = counts[places]
            else:
                places, counts = np.unique(lists, return_counts=True)
            places = places * slices + number
            places, counts = places[places != one[begin]], counts[places != one[begin]]
            if len(places) > k:
                best = np.argpartition(places - counts * (places.max() + 1), k)[:k]
                places, counts = places[best], counts[best]
            found.append((np.full(len(places), one[begin]), places, counts))
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*found, strict=True)]
        return pa.table(dict(zip(("one", "other", "shared_students"), columns, strict=True)))

    return run


def also_borrowed(t: Tables, k: int = 8) -> DataFrame:
    """For each book, the ``k`` books that most of its borrowers borrowed as well.

    Books are numbered by title, so that ties are settled without any text. Pairs of books are never
    shuffled, as a busy student has as many as the square of their books. Instead each group
    gets the students' lists of books for one block and one slice of all books, counts every pair between the
    two, and keeps the best ``k`` of each book. More loans make more slices, so groups keep their size.
    """
    scratch = Scratch(t.spark, "also-borrowed")
    titles = t.books.groupBy("book_id").agg(F.min("title").alias("title"))
    books = scratch.write(rank_within(titles, [], ["title", "book_id"], F.substring("title", 1, 8), name="place"), "books")
    lent = t.loans.select("student_id", "copy_id").join(t.students.select("student_id"), "student_id", "left_semi")
    lent = lent.join(t.book_copies.select("copy_id", "book_id"), "copy_id").join(books.select("book_id", "place"), "book_id")
    lent = scratch.write(lent.select("student_id", "place").distinct(), "lent")
    slices = -(-lent.count() // BOOKS_AT_ONCE) or 1

    def dealt(parts: int, part: str, name: str) -> DataFrame:
        return lent.groupBy("student_id", F.pmod("place", F.lit(parts)).alias(part)).agg(F.collect_list("place").alias(name))

    lists = dealt(BLOCKS, "block", "ones").join(dealt(slices, "slice", "others"), "student_id").drop("student_id")
    schema = "one long, other long, shared_students long"
    pairs = scratch.write(lists.groupBy("block", "slice").applyInArrow(_most_shared(int(k), slices), schema), "pairs")
    top = top_k_per_group(pairs, ["one"], [F.desc("shared_students"), "other"], k, "rank")
    named = top.join(books.select(F.col("place").alias("one"), "book_id"), "one")
    others = books.select(F.col("place").alias("other"), F.col("book_id").alias("other_book_id"), F.col("title").alias("other_title"))
    return named.join(others, "other").select("book_id", F.col("rank").cast("int").alias("rank"), "other_book_id", "other_title", "shared_students")
