"""Student account views, computed for every student at once.

Each view is the per-student screen of the circulation desk turned into a
table keyed by student. Positions in histories come from one window per student,
but students with more than ``LONG_HISTORY`` rows go through
:func:`~circulo.functions.ranking.rank_within`, which splits them
across tasks instead of sorting each in one. Rows are counted before they are
numbered, so they are joined and written once before, and titles are added after.

To look up one student, pass ``tables.for_student(university_id)``.

Views of the same loans or fines can share them: pass ``held`` from :func:`held_loans`, ``loans`` from
:func:`loans_of_students` or ``fines`` from :func:`fines_of_students`, written once with
:func:`~circulo.sources.storage.materialize`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from circulo.functions.common import is_held, money, timestamp, total, whole_days_late
from circulo.functions.ranking import rank_within, top_k_per_group
from circulo.policy import DEFAULT_POLICY, Policy
from circulo.sources.storage import materialize
from circulo.sources.tables import Tables


LONG_HISTORY = 100_000


def _newest_first(rows: DataFrame, time: str, key: str) -> DataFrame:
    """``rows`` with their position in their student's history; ``rows`` must be cheap to read more than once."""
    order = [F.desc(time), F.desc(key)]
    long = rows.groupBy("student_id").count().filter(F.col("count") > LONG_HISTORY).select("student_id")
    long = materialize(long, "long_histories")
    usual = rows.join(long, "student_id", "left_anti")
    usual = usual.withColumn("position", F.row_number().over(Window.partitionBy("student_id").orderBy(*order)))
    split = rank_within(rows.join(long, "student_id", "left_semi"), ["student_id"], order, F.date_trunc("day", time), descending=True)
    return usual.unionByName(split)


def _student_keys(t: Tables) -> DataFrame:
    return t.students.select("student_id", "university_id")


def _loan_books(t: Tables) -> DataFrame:
    copies = t.book_copies.select("copy_id", "book_id", "accession_no")
    books = t.books.select("book_id", "title", "author")
    return copies.join(books, "book_id").drop("book_id")


def _catalogued_copies(t: Tables) -> DataFrame:
    """Copies whose book is known, without its texts."""
    copies = t.book_copies.select("copy_id", "book_id", "accession_no")
    return copies.join(t.books.select("book_id"), "book_id", "left_semi")


def _held_loans(t: Tables, as_of: datetime | str | None, policy: Policy) -> DataFrame:
    now = timestamp(as_of)
    held = t.loans.filter(is_held()).select(
        "transaction_id", "student_id", "copy_id", "issued_at", "due_at", F.col("transaction_status").alias("status")
    )
    return held.join(_loan_books(t), "copy_id").select(
        "student_id",
        "transaction_id",
        "title",
        "author",
        "accession_no",
        "issued_at",
        "due_at",
        "status",
        (F.col("due_at") < now).alias("is_overdue"),
        money(whole_days_late(F.col("due_at"), now) * F.lit(policy.fine_per_day)).alias("estimated_fine"),
    )


def held_loans(t: Tables, as_of: datetime | str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Active loans of known students with their books, the overdue flag and the fine so far."""
    return _held_loans(t, as_of, policy).join(t.students.select("student_id"), "student_id", "left_semi")


def borrowed_books(
    t: Tables, as_of: datetime | str | None = None, policy: Policy = DEFAULT_POLICY, held: DataFrame | None = None
) -> DataFrame:
    """Every student's active loans, with the overdue flag and fine so far (whole days)."""
    held = _held_loans(t, as_of, policy) if held is None else held
    rows = held.join(_student_keys(t), "student_id")
    # The borrowing limit keeps a student's active loans few enough for one window.
    order = Window.partitionBy("student_id").orderBy(F.asc("due_at"), F.desc("issued_at"), F.asc("transaction_id"))
    return rows.withColumn("position", F.row_number().over(order)).select(
        "university_id",
        "student_id",
        "transaction_id",
        "title",
        "author",
        "accession_no",
        "issued_at",
        "due_at",
        "status",
        "is_overdue",
        "estimated_fine",
        "position",
    )


BOOK_FIELDS = [
    "transaction_id",
    "title",
    "author",
    "accession_no",
    "issued_at",
    "due_at",
    "status",
    "is_overdue",
    "estimated_fine",
]


def borrow_allowance(
    t: Tables, as_of: datetime | str | None = None, policy: Policy = DEFAULT_POLICY, held: DataFrame | None = None
) -> DataFrame:
    """Active loans held against the limit, with the list of them, for every student.

    The nested list holds only active loans, which the borrowing limit keeps short.
    Sorting uses a struct whose fields are the sort keys in order.
    """
    held = held_loans(t, as_of, policy) if held is None else held
    key = F.struct(
        F.col("due_at").alias("k1"),
        (-F.unix_micros("issued_at")).alias("k2"),
        F.col("transaction_id").alias("k3"),
        F.struct(*BOOK_FIELDS).alias("book"),
    )
    lists = held.groupBy("student_id").agg(F.sort_array(F.collect_list(key)).alias("sorted"))
    lists = lists.select("student_id", F.col("sorted.book").alias("books"))
    out = t.students.select("student_id", "university_id").join(lists, "student_id", "left")
    empty = F.array().cast(lists.schema["books"].dataType)
    books = F.coalesce(F.col("books"), empty)
    return out.select(
        "student_id",
        "university_id",
        F.size(books).cast("long").alias("active_borrow_count"),
        F.lit(int(policy.borrow_limit)).alias("borrow_limit"),
        books.alias("books"),
    )


def loans_of_students(t: Tables) -> DataFrame:
    """Every loan with its student, copy, the ID of its book and the sum of its fines, if any."""
    fine = t.fines.groupBy("transaction_id").agg(F.sum("amount").alias("fine_amount"))
    rows = t.loans.join(_student_keys(t), "student_id").join(_catalogued_copies(t), "copy_id")
    return rows.join(fine, "transaction_id", "left")


def loan_history(t: Tables, loans: DataFrame | None = None) -> DataFrame:
    """Every loan of every student, newest first, with the amount of its fine or 0."""
    loans = materialize(loans_of_students(t), "loan_history") if loans is None else loans
    ranked = _newest_first(loans, "created_at", "transaction_id")
    return ranked.join(t.books.select("book_id", "title", "author"), "book_id").select(
        "university_id",
        "student_id",
        "transaction_id",
        "title",
        "author",
        "accession_no",
        "transaction_type",
        F.col("transaction_status").alias("status"),
        "issued_at",
        "due_at",
        "returned_at",
        money(F.coalesce("fine_amount", F.lit(0))).alias("fine_amount"),
        "position",
    )


def fines_of_students(t: Tables, loans: DataFrame | None = None) -> DataFrame:
    """Every fine with its student, copy and the ID of its book."""
    if loans is not None:
        keys = ["transaction_id", "student_id", "copy_id", "university_id", "book_id", "accession_no"]
        return t.fines.join(loans.select(*keys), "transaction_id")
    loans = t.loans.select("transaction_id", "student_id", "copy_id").join(_student_keys(t), "student_id")
    return t.fines.join(loans, "transaction_id").join(_catalogued_copies(t), "copy_id")


def student_fines(t: Tables, fines: DataFrame | None = None) -> DataFrame:
    """Every fine with its loan, copy and book, newest first per student."""
    fines = materialize(fines_of_students(t), "student_fines") if fines is None else fines
    ranked = _newest_first(fines, "assessed_at", "fine_id")
    return ranked.join(t.books.select("book_id", "title"), "book_id").select(
        "university_id",
        "student_id",
        "fine_id",
        "transaction_id",
        "title",
        "accession_no",
        "amount",
        F.col("fine_status").alias("status"),
        "assessed_at",
        "paid_at",
        "position",
    )


def outstanding_balance(t: Tables, fines: DataFrame | None = None) -> DataFrame:
    """Each student's total of fines not yet paid; part payments are not subtracted."""
    owed = (
        (fines_of_students(t) if fines is None else fines)
        .filter(F.col("fine_status") != "PAID")
        .groupBy("student_id")
        .agg(F.sum("amount").alias("owed"), F.count(F.lit(1)).alias("n"))
    )
    return _student_keys(t).join(owed, "student_id", "left").select(
        "student_id",
        "university_id",
        total(F.coalesce("owed", F.lit(0))).alias("outstanding_total"),
        F.coalesce("n", F.lit(0)).cast("long").alias("fine_count"),
    )


def latest_notifications(t: Tables, k: int = DEFAULT_POLICY.notification_limit) -> DataFrame:
    """Each student's newest ``k`` notifications, read or unread."""
    rows = t.notifications.join(_student_keys(t), "student_id")
    ranked = top_k_per_group(rows, ["student_id"], [F.desc("created_at"), F.desc("notification_id")], k)
    return ranked.select(
        "university_id",
        "student_id",
        "notification_id",
        "notification_type",
        "title",
        "message",
        "is_read",
        "created_at",
        F.col("position").cast("int").alias("position"),
    )


BORROWED_BOOKS_SQL = """
SELECT s.university_id, s.student_id, l.transaction_id, b.title, b.author, c.accession_no, l.issued_at, l.due_at,
       l.transaction_status AS status, l.due_at < TIMESTAMPTZ '2025-03-01 00:00:00+00' AS is_overdue,
       CAST(20 * greatest(0, floor((epoch_us(TIMESTAMPTZ '2025-03-01 00:00:00+00') - epoch_us(l.due_at)) / 86400000000.0))
            AS DECIMAL(10,2)) AS estimated_fine,
       row_number() OVER (PARTITION BY s.student_id ORDER BY l.due_at, l.issued_at DESC, l.transaction_id)::INT AS position
FROM loans l JOIN students s ON s.student_id = l.student_id
JOIN book_copies c ON c.copy_id = l.copy_id JOIN books b ON b.book_id = c.book_id
WHERE l.returned_at IS NULL AND l.transaction_status IN ('ISSUED','OVERDUE')
"""

LOAN_HISTORY_SQL = """
SELECT s.university_id, s.student_id, l.transaction_id, b.title, b.author, c.accession_no, l.transaction_type,
       l.transaction_status AS status, l.issued_at, l.due_at, l.returned_at,
       CAST(coalesce((SELECT sum(f.amount) FROM fines f WHERE f.transaction_id = l.transaction_id), 0) AS DECIMAL(10,2))
         AS fine_amount,
       row_number() OVER (PARTITION BY s.student_id ORDER BY l.created_at DESC, l.transaction_id DESC)::INT AS position
FROM loans l JOIN students s ON s.student_id = l.student_id
JOIN book_copies c ON c.copy_id = l.copy_id JOIN books b ON b.book_id = c.book_id
"""

STUDENT_FINES_SQL = """
SELECT s.university_id, s.student_id, f.fine_id, f.transaction_id, b.title, c.accession_no, f.amount,
       f.fine_status AS status, f.assessed_at, f.paid_at,
       row_number() OVER (PARTITION BY s.student_id ORDER BY f.assessed_at DESC, f.fine_id DESC)::INT AS position
FROM fines f JOIN loans l ON l.transaction_id = f.transaction_id JOIN students s ON s.student_id = l.student_id
JOIN book_copies c ON c.copy_id = l.copy_id JOIN books b ON b.book_id = c.book_id
"""

OUTSTANDING_BALANCE_SQL = """
SELECT s.student_id, s.university_id,
       CAST(coalesce(sum(x.amount), 0) AS DECIMAL(20,2)) AS outstanding_total, count(x.amount)::BIGINT AS fine_count
FROM students s LEFT JOIN (
  SELECT l.student_id, f.amount FROM fines f JOIN loans l ON l.transaction_id = f.transaction_id
  JOIN book_copies c ON c.copy_id = l.copy_id JOIN books b ON b.book_id = c.book_id
  WHERE f.fine_status <> 'PAID') x ON x.student_id = s.student_id
GROUP BY s.student_id, s.university_id
"""

LATEST_NOTIFICATIONS_SQL = """
SELECT * FROM (
  SELECT s.university_id, s.student_id, n.notification_id, n.notification_type, n.title, n.message, n.is_read,
         n.created_at,
         row_number() OVER (PARTITION BY s.student_id ORDER BY n.created_at DESC, n.notification_id DESC)::INT AS position
  FROM notifications n JOIN students s ON s.student_id = n.student_id) x
WHERE position <= 25
"""
