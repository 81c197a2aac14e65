"""Standing reports over the loan ledger.

Each report is a small join-and-aggregate plan. Filters come first so they are
pushed into the Parquet scan, and aggregation happens before joining names so
only one row per group crosses the join.

The ``*_SQL`` constants state the same results in plain SQL over the tables;
the tests compare each report with its SQL on an independent engine.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulo.functions.common import (
    is_held,
    is_held_past_due,
    is_unreturned_past_due,
    started_days_late,
    timestamp,
    total,
)
from circulo.policy import DEFAULT_POLICY
from circulo.sources.tables import Tables


def overdue_books(t: Tables, as_of: datetime | str | None = None) -> DataFrame:
    """Every unreturned loan due before ``as_of``, whatever its stored status."""
    now = timestamp(as_of)
    late = t.loans.filter(is_unreturned_past_due(now)).select(
        "transaction_id", "student_id", "copy_id", "due_at"
    )
    return (
        late.join(t.students.select("student_id", "university_id", "full_name"), "student_id")
        .join(t.book_copies.select("copy_id", "book_id", "accession_no"), "copy_id")
        .join(t.books.select("book_id", "title"), "book_id")
        .select("transaction_id", "university_id", "full_name", "title", "accession_no", "due_at")
    )


OVERDUE_BOOKS_SQL = """
SELECT l.transaction_id, s.university_id, s.full_name, b.title, c.accession_no, l.due_at
FROM loans l
JOIN students s ON s.student_id = l.student_id
JOIN book_copies c ON c.copy_id = l.copy_id
JOIN books b ON b.book_id = c.book_id
WHERE l.returned_at IS NULL AND l.due_at < TIMESTAMPTZ '2025-03-01 00:00:00+00'
"""


def active_loan_counts(loans: DataFrame) -> DataFrame:
    """Active loans per student id."""
    return loans.filter(is_held()).groupBy("student_id").agg(F.count(F.lit(1)).alias("active_borrows"))


def active_borrowers(t: Tables) -> DataFrame:
    """Students holding at least one active loan, with the number held."""
    return active_loan_counts(t.loans).join(
        t.students.select("student_id", "university_id", "full_name"), "student_id"
    ).select("student_id", "university_id", "full_name", "active_borrows")


ACTIVE_BORROWERS_SQL = """
SELECT s.student_id, s.university_id, s.full_name, count(*)::BIGINT AS active_borrows
FROM loans l JOIN students s ON s.student_id = l.student_id
WHERE l.returned_at IS NULL AND l.transaction_status IN ('ISSUED', 'OVERDUE')
GROUP BY s.student_id, s.university_id, s.full_name
"""


def daily_transaction_counts(t: Tables) -> DataFrame:
    """Loans per UTC calendar date of creation; dates without loans are absent."""
    return (
        t.loans.groupBy(F.to_date("created_at").alias("transaction_date"))
        .agg(F.count(F.lit(1)).alias("transaction_count"))
    )


DAILY_TRANSACTION_COUNTS_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS transaction_date, count(*)::BIGINT AS transaction_count
FROM loans GROUP BY 1
"""


def branch_inventory(t: Tables) -> DataFrame:
    """Available copies per branch; a branch without any shows 0."""
    available = (
        t.book_copies.filter(F.col("copy_status") == "AVAILABLE")
        .filter(F.col("branch_id").isNotNull())
        .groupBy("branch_id")
        .agg(F.count(F.lit(1)).alias("available_copies"))
    )
    return (
        t.branches.select("branch_id", "branch_code", "branch_name")
        .join(available, "branch_id", "left")
        .select(
            "branch_code",
            "branch_name",
            F.coalesce("available_copies", F.lit(0).cast("long")).alias("available_copies"),
        )
    )


BRANCH_INVENTORY_SQL = """
SELECT br.branch_code, br.branch_name,
       (SELECT count(*) FROM book_copies c WHERE c.branch_id = br.branch_id AND c.copy_status = 'AVAILABLE')::BIGINT
         AS available_copies
FROM branches br
"""


def fines_by_status(t: Tables) -> DataFrame:
    """Count and exact total of fines per status present."""
    return t.fines.groupBy("fine_status").agg(
        F.count(F.lit(1)).alias("fine_count"), total(F.sum("amount")).alias("total_amount")
    )


FINES_BY_STATUS_SQL = """
SELECT fine_status, count(*)::BIGINT AS fine_count, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount
FROM fines GROUP BY fine_status
"""


def most_borrowed_books(t: Tables) -> DataFrame:
    """All loans ever made per (title, author); books sharing both are merged.

    Loans are counted per book first, so the join to titles carries one row
    per book instead of one per loan.
    """
    per_book = (
        t.loans.select("copy_id")
        .join(t.book_copies.select("copy_id", "book_id"), "copy_id")
        .groupBy("book_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_book.join(t.books.select("book_id", "title", "author"), "book_id")
        .groupBy("title", "author")
        .agg(F.sum("n").cast("long").alias("borrow_count"))
    )


MOST_BORROWED_BOOKS_SQL = """
SELECT b.title, b.author, count(*)::BIGINT AS borrow_count
FROM loans l JOIN book_copies c ON c.copy_id = l.copy_id JOIN books b ON b.book_id = c.book_id
GROUP BY b.title, b.author
"""


def overdue_aging(t: Tables, as_of: datetime | str | None = None, fine_per_day=None) -> DataFrame:
    """Each student's active past-due loans bucketed by days late, with the fine owed if returned now.

    Days late are started days (one microsecond late is one day), as a return
    would be charged. Buckets: 1-7, 8-30 and over 30 days. Students without a
    past-due active loan are absent.
    """
    now = timestamp(as_of)
    per_day = DEFAULT_POLICY.fine_per_day if fine_per_day is None else fine_per_day
    late = t.loans.filter(is_held_past_due(now)).select(
        "student_id", started_days_late(F.col("due_at"), now).alias("days")
    )
    per_student = late.groupBy("student_id").agg(
        F.count_if(F.col("days") <= 7).alias("late_1_7"),
        F.count_if(F.col("days").between(8, 30)).alias("late_8_30"),
        F.count_if(F.col("days") > 30).alias("late_over_30"),
        total(F.sum(F.col("days")) * F.lit(per_day)).alias("fines_if_returned_now"),
    )
    return per_student.join(t.students.select("student_id", "university_id"), "student_id").select(
        "student_id", "university_id", "late_1_7", "late_8_30", "late_over_30", "fines_if_returned_now"
    )


OVERDUE_AGING_SQL = """
WITH l AS (
  SELECT student_id,
         CAST(ceil((epoch_us(TIMESTAMPTZ '2025-03-01 00:00:00+00') - epoch_us(due_at)) / 86400000000.0) AS BIGINT) AS days
  FROM loans
  WHERE returned_at IS NULL AND transaction_status IN ('ISSUED','OVERDUE')
    AND due_at < TIMESTAMPTZ '2025-03-01 00:00:00+00')
SELECT s.student_id, s.university_id,
       count(*) FILTER (WHERE days <= 7)::BIGINT AS late_1_7,
       count(*) FILTER (WHERE days BETWEEN 8 AND 30)::BIGINT AS late_8_30,
       count(*) FILTER (WHERE days > 30)::BIGINT AS late_over_30,
       CAST(sum(days) * 20 AS DECIMAL(20,2)) AS fines_if_returned_now
FROM l JOIN students s ON s.student_id = l.student_id
GROUP BY s.student_id, s.university_id
"""


def copy_turnover(t: Tables, as_of: datetime | str | None = None) -> DataFrame:
    """Per copy: loans made, days spent on loan up to ``as_of``, and the latest issue.

    Copies that were never lent show 0 loans, so idle stock stands out. A loan
    still open counts until ``as_of``; time on loan is in fractional days.
    """
    now = timestamp(as_of)
    until = F.least(F.coalesce(F.col("returned_at"), now), now)
    micros = F.greatest(F.unix_micros(until) - F.unix_micros("issued_at"), F.lit(0))
    per_copy = t.loans.filter(F.col("issued_at") <= now).groupBy("copy_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.round(F.sum(micros) / F.lit(86_400_000_000), 3).alias("days_on_loan"),
        F.max("issued_at").alias("last_issued_at"),
    )
    return t.book_copies.select("copy_id", "book_id", "branch_id", "copy_status").join(
        per_copy, "copy_id", "left"
    ).select(
        "copy_id",
        "book_id",
        "branch_id",
        "copy_status",
        F.coalesce("loans", F.lit(0)).cast("long").alias("loans"),
        F.coalesce("days_on_loan", F.lit(0.0)).cast("double").alias("days_on_loan"),
        "last_issued_at",
    )


COPY_TURNOVER_SQL = """
WITH per_copy AS (
  SELECT copy_id, count(*)::BIGINT AS loans,
         round(sum(greatest(epoch_us(least(coalesce(returned_at, TIMESTAMPTZ '2025-03-01 00:00:00+00'),
                                          TIMESTAMPTZ '2025-03-01 00:00:00+00')) - epoch_us(issued_at), 0))
               / 86400000000.0, 3) AS days_on_loan,
         max(issued_at) AS last_issued_at
  FROM loans WHERE issued_at <= TIMESTAMPTZ '2025-03-01 00:00:00+00' GROUP BY copy_id)
SELECT c.copy_id, c.book_id, c.branch_id, c.copy_status, coalesce(p.loans, 0)::BIGINT AS loans,
       CAST(coalesce(p.days_on_loan, 0) AS DOUBLE) AS days_on_loan, p.last_issued_at
FROM book_copies c LEFT JOIN per_copy p ON p.copy_id = c.copy_id
"""
