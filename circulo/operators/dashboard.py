"""Administrator dashboard: headline figures and the ranked lists.

Every list aggregates loans per key first and joins names afterwards, so the
join carries one row per student, book or department rather than one per loan.
Ranked lists use :func:`~circulo.functions.ranking.top_k`, which Spark runs as
a distributed top-k (``TakeOrderedAndProject``), never a global sort.

Ties are broken by the grouping key, so every list has one right answer.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circulo.functions.common import (
    HELD_STATUSES,
    is_held,
    is_held_past_due,
    timestamp,
    total,
)
from circulo.functions.ranking import number_all, top_k, top_k_per_group
from circulo.operators.reports import active_loan_counts, fines_by_status
from circulo.policy import DEFAULT_POLICY, Policy
from circulo.sources.tables import Tables

LIST_COLUMNS = ["section", "position", "label", "detail", "value"]


def _branch_code(branch_code: str | None) -> str | None:
    """A blank or missing branch means the whole library; otherwise the trimmed code."""
    if branch_code is None:
        return None
    code = branch_code.strip()
    return code or None


def _copies_in_scope(t: Tables, branch_code: str | None) -> DataFrame:
    """All copies, or only those whose branch has the given code."""
    code = _branch_code(branch_code)
    copies = t.book_copies
    if code is None:
        return copies
    branch_ids = t.branches.filter(F.col("branch_code") == F.lit(code)).select("branch_id")
    return copies.join(branch_ids, "branch_id", "left_semi")


# ---------------------------------------------------------------- headline figures


def _fine_weights(t: Tables, dedupe_fines: bool = False) -> DataFrame:
    """Per loan: how many joined rows its fines and payments make, and their money.

    Joining copies -> loans -> fines -> payments repeats a loan once per payment
    of its fine. Instead of materialising that fan-out, each fine contributes a
    weight ``max(payments, 1)`` and its sums, aggregated per loan. With
    ``dedupe_fines`` every fine and loan counts once, however many payments it has.
    """
    payments = t.fine_payments.groupBy("fine_id").agg(
        F.count(F.lit(1)).alias("n_payments"), F.sum("amount_paid").alias("paid")
    )
    per_fine = t.fines.select("fine_id", "transaction_id", "amount", "fine_status").join(
        payments, "fine_id", "left"
    )
    weight = F.lit(1) if dedupe_fines else F.greatest(F.coalesce(F.col("n_payments"), F.lit(0)), F.lit(1))
    return per_fine.groupBy("transaction_id").agg(
        F.sum(weight).alias("rows"),
        F.sum(F.when(F.col("fine_status") != "PAID", F.col("amount") * weight)).alias("outstanding"),
        F.sum("paid").alias("collected"),
    )


def _summary_rows(t: Tables, copies: DataFrame, dedupe_fines: bool = False) -> DataFrame:
    loans = t.loans.select(
        "transaction_id", "student_id", "copy_id", "transaction_status", "due_at", "returned_at"
    ).join(_fine_weights(t, dedupe_fines), "transaction_id", "left")
    return copies.select("copy_id", "copy_status", "branch_id").join(loans, "copy_id", "left")


def _summary_measures(as_of: Column, approximate: bool = False, dedupe_fines: bool = False) -> list[Column]:
    weight = F.lit(1) if dedupe_fines else F.coalesce(F.col("rows"), F.lit(1))
    held_student = F.when(is_held(), F.col("student_id"))
    available_copy = F.when(F.col("copy_status") == "AVAILABLE", F.col("copy_id"))
    if approximate:
        borrowers = F.hll_sketch_estimate(F.hll_sketch_agg(held_student, 14))
        inventory = F.hll_sketch_estimate(F.hll_sketch_agg(available_copy, 14))
    else:
        borrowers = F.countDistinct(held_student)
        inventory = F.countDistinct(available_copy)
    has_loan = F.col("transaction_id").isNotNull()
    return [
        F.coalesce(
            F.sum(F.when(has_loan & F.col("transaction_status").isin(*HELD_STATUSES), weight)), F.lit(0)
        ).cast("long").alias("total_issued_books"),
        F.coalesce(
            F.sum(
                F.when(has_loan & F.col("returned_at").isNull() & (F.col("due_at") < as_of), weight)
            ),
            F.lit(0),
        ).cast("long").alias("overdue_books"),
        borrowers.cast("long").alias("active_borrowers"),
        inventory.cast("long").alias("active_inventory"),
        total(F.coalesce(F.sum("outstanding"), F.lit(0))).alias("outstanding_fines"),
        total(F.coalesce(F.sum("collected"), F.lit(0))).alias("fine_collection_total"),
    ]


SUMMARY_FIGURES = [
    "total_issued_books",
    "overdue_books",
    "active_borrowers",
    "active_inventory",
    "outstanding_fines",
    "fine_collection_total",
]


def circulation_summary(
    t: Tables,
    as_of: datetime | str | None = None,
    branch_code: str | None = None,
    dedupe_fines: bool = False,
) -> DataFrame:
    """The six headline figures for the library, or for one branch's copies.

    By default a loan whose fine has several payments counts once per payment
    (the figures come from one joined table); ``dedupe_fines`` counts it once.
    """
    rows = _summary_rows(t, _copies_in_scope(t, branch_code), dedupe_fines)
    return rows.agg(*_summary_measures(timestamp(as_of), dedupe_fines=dedupe_fines))


def approx_circulation_summary(
    t: Tables, as_of: datetime | str | None = None, branch_code: str | None = None
) -> DataFrame:
    """The headline figures with both distinct counts estimated by HLL sketches.

    Sums stay exact. The sketches are mergeable, so partial aggregation keeps
    a few kilobytes per task whatever the number of students or copies.
    """
    rows = _summary_rows(t, _copies_in_scope(t, branch_code))
    return rows.agg(*_summary_measures(timestamp(as_of), approximate=True))


def circulation_summary_by_branch(t: Tables, as_of: datetime | str | None = None) -> DataFrame:
    """The six headline figures for every branch at once; empty branches show zeros."""
    copies = t.book_copies.filter(F.col("branch_id").isNotNull())
    per_branch = _summary_rows(t, copies).groupBy("branch_id").agg(*_summary_measures(timestamp(as_of)))
    zero_long = F.lit(0).cast("long")
    zero_money = F.lit(0).cast("decimal(20,2)")
    return t.branches.select("branch_id", "branch_code").join(per_branch, "branch_id", "left").select(
        "branch_code",
        *[
            F.coalesce(F.col(c), zero_money if c in ("outstanding_fines", "fine_collection_total") else zero_long).alias(c)
            for c in SUMMARY_FIGURES
        ],
    )


# ---------------------------------------------------------------- ranked lists


def _loans_in_scope(t: Tables, branch_code: str | None) -> DataFrame:
    """Loans whose copy exists (and, with a branch, belongs to it)."""
    copies = _copies_in_scope(t, branch_code).select("copy_id", "book_id")
    return t.loans.select("transaction_id", "student_id", "copy_id").join(copies, "copy_id")


def most_active_students(
    t: Tables, branch_code: str | None = None, k: int = DEFAULT_POLICY.list_size
) -> DataFrame:
    """Students with the most loans ever made, grouped by name and university ID."""
    per_student = _loans_in_scope(t, branch_code).groupBy("student_id").agg(F.count(F.lit(1)).alias("n"))
    grouped = (
        per_student.join(t.students.select("student_id", "full_name", "university_id"), "student_id")
        .groupBy("full_name", "university_id")
        .agg(F.sum("n").cast("long").alias("loans"))
    )
    ranked = top_k(grouped, [F.desc("loans"), F.asc("full_name"), F.asc("university_id")], k)
    return ranked.select("position", "full_name", "university_id", "loans")


def popular_books(t: Tables, branch_code: str | None = None, k: int = DEFAULT_POLICY.list_size) -> DataFrame:
    """Titles with the most loans ever made; books sharing title and author merge."""
    per_book = _loans_in_scope(t, branch_code).groupBy("book_id").agg(F.count(F.lit(1)).alias("n"))
    grouped = (
        per_book.join(t.books.select("book_id", "title", "author"), "book_id")
        .groupBy("title", "author")
        .agg(F.sum("n").cast("long").alias("loans"))
    )
    ranked = top_k(grouped, [F.desc("loans"), F.asc("title"), F.asc("author")], k)
    return ranked.select("position", "title", "author", "loans")


def peak_issue_hours(t: Tables, k: int = DEFAULT_POLICY.list_size) -> DataFrame:
    """Calendar hours in which the most still-unreturned loans were issued."""
    hours = (
        t.loans.filter(F.col("transaction_type") == "ISSUE")
        .groupBy(F.date_trunc("hour", "issued_at").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("value"))
    )
    ranked = top_k(hours, [F.desc("value"), F.asc("hour_start")], k)
    return ranked.select(
        "hour_start",
        "position",
        F.date_format("hour_start", "HH:00").alias("label"),
        F.lit("Issue hour").alias("detail"),
        "value",
    )


def peak_issue_hours_of_day(t: Tables, k: int = DEFAULT_POLICY.list_size) -> DataFrame:
    """Hours of the day, across all dates, in which the most still-unreturned loans were issued."""
    hours = (
        t.loans.filter(F.col("transaction_type") == "ISSUE")
        .groupBy(F.hour("issued_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("value"))
    )
    ranked = top_k(hours, [F.desc("value"), F.asc("hour")], k)
    return ranked.select(
        F.col("hour").cast("int").alias("hour"),
        "position",
        F.format_string("%02d:00", F.col("hour")).alias("label"),
        F.lit("Issue hour").alias("detail"),
        "value",
    )


def fine_trends(t: Tables, k: int = DEFAULT_POLICY.list_size) -> DataFrame:
    """Exact fine totals per assessment day for the latest days that have any."""
    days = t.fines.groupBy(F.to_date("assessed_at").alias("day")).agg(total(F.sum("amount")).alias("value"))
    ranked = top_k(days, [F.desc("day")], k)
    return ranked.select(
        F.date_format("day", "yyyy-MM-dd").alias("label"),
        "position",
        F.lit("Daily assessed fines").alias("detail"),
        "value",
    )


def department_loans(t: Tables, k: int = DEFAULT_POLICY.list_size) -> DataFrame:
    """Departments whose students made the most loans."""
    per_student = t.loans.groupBy("student_id").agg(F.count(F.lit(1)).alias("n"))
    grouped = (
        per_student.join(t.students.select("student_id", "department_id"), "student_id")
        .groupBy("department_id")
        .agg(F.sum("n").alias("n"))
        .join(t.departments.select("department_id", "department_name", "department_code"), "department_id")
        .groupBy("department_name", "department_code")
        .agg(F.sum("n").cast("long").alias("loans"))
    )
    ranked = top_k(grouped, [F.desc("loans"), F.asc("department_name"), F.asc("department_code")], k)
    return ranked.select("position", "department_name", "department_code", "loans")


def defaulters(t: Tables, as_of: datetime | str | None = None, k: int = DEFAULT_POLICY.list_size) -> DataFrame:
    """Students holding the most active loans that are past due."""
    late = t.loans.filter(is_held_past_due(timestamp(as_of))).select("transaction_id", "student_id")
    grouped = (
        late.join(t.students.select("student_id", "full_name", "university_id"), "student_id")
        .groupBy("full_name", "university_id")
        .agg(F.countDistinct("transaction_id").cast("long").alias("loans"))
    )
    ranked = top_k(grouped, [F.desc("loans"), F.asc("full_name"), F.asc("university_id")], k)
    return ranked.select("position", "full_name", "university_id", "loans")


def recent_daily_activity(
    t: Tables,
    as_of: datetime | str | None = None,
    k: int = DEFAULT_POLICY.list_size,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Per issue day in the look-back window: loans, still-open ones and returns."""
    since = timestamp(as_of) - F.expr(f"INTERVAL {int(policy.recent_days)} DAYS")
    days = (
        t.loans.filter(F.col("issued_at") >= since)
        .groupBy(F.to_date("issued_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("value"),
            F.count_if(F.col("transaction_type") == "ISSUE").alias("issues"),
            F.count_if(F.col("returned_at").isNotNull()).alias("returns"),
        )
    )
    ranked = top_k(days, [F.desc("day")], k)
    return ranked.select(
        F.date_format("day", "yyyy-MM-dd").alias("label"),
        "position",
        F.format_string("Issues: %d  Returns: %d", F.col("issues"), F.col("returns")).alias("detail"),
        "value",
    )


def top_active_borrowers(t: Tables, k: int = DEFAULT_POLICY.list_size) -> DataFrame:
    """Students holding the most active loans right now."""
    grouped = (
        active_loan_counts(t.loans)
        .join(t.students.select("student_id", "full_name", "university_id"), "student_id")
        .groupBy("full_name", "university_id")
        .agg(F.sum("active_borrows").cast("long").alias("loans"))
    )
    ranked = top_k(grouped, [F.desc("loans"), F.asc("full_name"), F.asc("university_id")], k)
    return ranked.select("position", "full_name", "university_id", "loans")


def fine_report(t: Tables) -> DataFrame:
    """Every fine status with its total as display text and its count."""
    statuses = fines_by_status(t)
    ranked = number_all(statuses, [F.desc("total_amount"), F.asc("fine_status")])
    return ranked.select(
        F.col("fine_status").alias("label"),
        "position",
        F.concat(F.lit("Total Amount: Rs. "), F.col("total_amount").cast("string")).alias("detail"),
        F.col("fine_count").alias("value"),
    )


def _as_section(df: DataFrame, section: str, label: str, detail: str, value: str) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        F.col("position").cast("int").alias("position"),
        F.col(label).cast("string").alias("label"),
        F.col(detail).cast("string").alias("detail"),
        F.col(value).cast("decimal(20,2)").alias("value"),
    )


def analytics_dashboard(
    t: Tables, as_of: datetime | str | None = None, branch_code: str | None = None
) -> DataFrame:
    """All nine dashboard lists as one long table, planned and run as one job."""
    k = DEFAULT_POLICY.list_size
    parts = [
        _as_section(most_active_students(t, branch_code, k), "most_active_students", "full_name", "university_id", "loans"),
        _as_section(popular_books(t, branch_code, k), "popular_books", "title", "author", "loans"),
        _as_section(peak_issue_hours(t, k), "peak_issue_hours", "label", "detail", "value"),
        _as_section(fine_trends(t, k), "fine_trends", "label", "detail", "value"),
        _as_section(department_loans(t, k), "department_loans", "department_name", "department_code", "loans"),
        _as_section(defaulters(t, as_of, k), "defaulters", "full_name", "university_id", "loans"),
        _as_section(recent_daily_activity(t, as_of, k), "recent_daily_activity", "label", "detail", "value"),
        _as_section(top_active_borrowers(t, k), "top_active_borrowers", "full_name", "university_id", "loans"),
        _as_section(fine_report(t), "fine_report", "label", "detail", "value"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def summary_as_rows(summary: DataFrame) -> DataFrame:
    """The one-row headline figures as six (section, position, label, detail, value) rows."""
    pairs = ", ".join(f"'{name}', CAST({name} AS DECIMAL(20,2))" for name in SUMMARY_FIGURES)
    long = summary.select(F.expr(f"stack({len(SUMMARY_FIGURES)}, {pairs}) AS (label, value)"))
    position = F.array_position(F.array(*[F.lit(n) for n in SUMMARY_FIGURES]), F.col("label"))
    return long.select(
        F.lit("summary").alias("section"),
        position.cast("int").alias("position"),
        "label",
        F.lit(None).cast("string").alias("detail"),
        "value",
    )


def admin_dashboard(t: Tables, as_of: datetime | str | None = None, branch_code: str | None = None) -> DataFrame:
    """Headline figures as section 'summary', followed by the nine lists."""
    return summary_as_rows(circulation_summary(t, as_of, branch_code)).unionByName(
        analytics_dashboard(t, as_of, branch_code)
    )


def branch_analytics(t: Tables, k: int = DEFAULT_POLICY.list_size) -> DataFrame:
    """Top borrowers and top titles of every branch, in one pass over the loans."""
    branch_loans = (
        t.loans.select("student_id", "copy_id")
        .join(t.book_copies.select("copy_id", "book_id", "branch_id"), "copy_id")
        .join(t.branches.select("branch_id", "branch_code"), "branch_id")
    )
    students = (
        branch_loans.groupBy("branch_code", "student_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(t.students.select("student_id", "full_name", "university_id"), "student_id")
        .groupBy("branch_code", F.col("full_name").alias("label"), F.col("university_id").alias("detail"))
        .agg(F.sum("n").cast("long").alias("loans"))
    )
    books = (
        branch_loans.groupBy("branch_code", "book_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(t.books.select("book_id", "title", "author"), "book_id")
        .groupBy("branch_code", F.col("title").alias("label"), F.col("author").alias("detail"))
        .agg(F.sum("n").cast("long").alias("loans"))
    )
    order = [F.desc("loans"), F.asc("label"), F.asc("detail")]
    top_students = top_k_per_group(students, ["branch_code"], order, k).withColumn(
        "section", F.lit("most_active_students")
    )
    top_books = top_k_per_group(books, ["branch_code"], order, k).withColumn("section", F.lit("popular_books"))
    cols = ["branch_code", "section", F.col("position").cast("int").alias("position"), "label", "detail", "loans"]
    return top_students.select(*cols).unionByName(top_books.select(*cols))


def department_list(t: Tables) -> DataFrame:
    """Departments for selection, numbered by name."""
    return number_all(
        t.departments.select("department_code", "department_name"),
        [F.asc("department_name"), F.asc("department_code")],
    ).select("department_code", "department_name", F.col("position").cast("int").alias("position"))


def recent_activity(t: Tables, limit: int = 50) -> DataFrame:
    """Newest audit rows (limit clamped to 1-200), with the total number of log rows.

    Repeated deliveries of a log row count once. The total is one scalar
    aggregate, attached to the few output rows as a literal.
    """
    n = min(max(int(limit), 1), 200)
    logs = t.activity_logs.dropDuplicates(["activity_log_id"])
    total_count = t.activity_logs.agg(F.countDistinct("activity_log_id")).first()[0]
    newest = top_k(logs, [F.desc("created_at"), F.desc("activity_log_id")], n)
    return newest.select(
        F.col("position").cast("int").alias("position"),
        "activity_log_id",
        "actor_university_id",
        "actor_role",
        "action_type",
        "action_status",
        "endpoint",
        "failure_reason",
        "created_at",
        F.lit(int(total_count)).cast("long").alias("total_count"),
    )


_STUDENT_TOP_SQL = """
SELECT row_number() OVER (ORDER BY loans DESC, full_name, university_id)::INT AS position, full_name, university_id, loans
FROM ({inner}) g ORDER BY loans DESC, full_name, university_id LIMIT 8
"""

MOST_ACTIVE_STUDENTS_SQL = _STUDENT_TOP_SQL.format(
    inner="""SELECT s.full_name, s.university_id, count(*)::BIGINT AS loans
    FROM loans l JOIN students s ON s.student_id = l.student_id JOIN book_copies c ON c.copy_id = l.copy_id
    GROUP BY s.full_name, s.university_id"""
)

DEFAULTERS_SQL = _STUDENT_TOP_SQL.format(
    inner="""SELECT s.full_name, s.university_id, count(DISTINCT l.transaction_id)::BIGINT AS loans
    FROM loans l JOIN students s ON s.student_id = l.student_id
    WHERE l.returned_at IS NULL AND l.transaction_status IN ('ISSUED','OVERDUE')
      AND l.due_at < TIMESTAMPTZ '2025-03-01 00:00:00+00'
    GROUP BY s.full_name, s.university_id"""
)

TOP_ACTIVE_BORROWERS_SQL = _STUDENT_TOP_SQL.format(
    inner="""SELECT s.full_name, s.university_id, count(*)::BIGINT AS loans
    FROM loans l JOIN students s ON s.student_id = l.student_id
    WHERE l.returned_at IS NULL AND l.transaction_status IN ('ISSUED','OVERDUE')
    GROUP BY s.full_name, s.university_id"""
)

POPULAR_BOOKS_SQL = """
SELECT row_number() OVER (ORDER BY loans DESC, title, author)::INT AS position, title, author, loans
FROM (SELECT b.title, b.author, count(*)::BIGINT AS loans
      FROM loans l JOIN book_copies c ON c.copy_id = l.copy_id JOIN books b ON b.book_id = c.book_id
      GROUP BY b.title, b.author) g
ORDER BY loans DESC, title, author LIMIT 8
"""

PEAK_ISSUE_HOURS_SQL = """
SELECT hour_start, row_number() OVER (ORDER BY value DESC, hour_start)::INT AS position,
       strftime(hour_start AT TIME ZONE 'UTC', '%H:00') AS label, 'Issue hour' AS detail, value
FROM (SELECT date_trunc('hour', issued_at) AS hour_start, count(*)::BIGINT AS value
      FROM loans WHERE transaction_type = 'ISSUE' GROUP BY 1) h
ORDER BY value DESC, hour_start LIMIT 8
"""

PEAK_ISSUE_HOURS_OF_DAY_SQL = """
SELECT hour, row_number() OVER (ORDER BY value DESC, hour)::INT AS position,
       lpad(CAST(hour AS VARCHAR), 2, '0') || ':00' AS label, 'Issue hour' AS detail, value
FROM (SELECT CAST(extract(hour FROM issued_at AT TIME ZONE 'UTC') AS INT) AS hour, count(*)::BIGINT AS value
      FROM loans WHERE transaction_type = 'ISSUE' GROUP BY 1) h
ORDER BY value DESC, hour LIMIT 8
"""

FINE_TRENDS_SQL = """
SELECT strftime(day, '%Y-%m-%d') AS label, row_number() OVER (ORDER BY day DESC)::INT AS position,
       'Daily assessed fines' AS detail, value
FROM (SELECT CAST(assessed_at AT TIME ZONE 'UTC' AS DATE) AS day, CAST(sum(amount) AS DECIMAL(20,2)) AS value
      FROM fines GROUP BY 1) d
ORDER BY day DESC LIMIT 8
"""

DEPARTMENT_LOANS_SQL = """
SELECT row_number() OVER (ORDER BY loans DESC, department_name, department_code)::INT AS position,
       department_name, department_code, loans
FROM (SELECT d.department_name, d.department_code, count(*)::BIGINT AS loans
      FROM loans l JOIN students s ON s.student_id = l.student_id JOIN departments d ON d.department_id = s.department_id
      GROUP BY d.department_name, d.department_code) g
ORDER BY loans DESC, department_name, department_code LIMIT 8
"""

RECENT_DAILY_ACTIVITY_SQL = """
SELECT strftime(day, '%Y-%m-%d') AS label, row_number() OVER (ORDER BY day DESC)::INT AS position,
       'Issues: ' || issues || '  Returns: ' || returns AS detail, value
FROM (SELECT CAST(issued_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS value,
             count(*) FILTER (WHERE transaction_type = 'ISSUE') AS issues,
             count(*) FILTER (WHERE returned_at IS NOT NULL) AS returns
      FROM loans WHERE issued_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00' - INTERVAL 14 DAYS GROUP BY 1) d
ORDER BY day DESC LIMIT 8
"""

FINE_REPORT_SQL = """
SELECT fine_status AS label, row_number() OVER (ORDER BY total DESC, fine_status)::INT AS position,
       'Total Amount: Rs. ' || CAST(total AS VARCHAR) AS detail, n AS value
FROM (SELECT fine_status, CAST(sum(amount) AS DECIMAL(20,2)) AS total, count(*)::BIGINT AS n FROM fines GROUP BY 1) f
"""

DEPARTMENT_LIST_SQL = """
SELECT department_code, department_name,
       row_number() OVER (ORDER BY department_name COLLATE "C", department_code COLLATE "C")::INT AS position
FROM departments
"""

RECENT_ACTIVITY_SQL = """
WITH d AS (SELECT DISTINCT * FROM activity_logs)
SELECT row_number() OVER (ORDER BY created_at DESC, activity_log_id DESC)::INT AS position,
       activity_log_id, actor_university_id, actor_role, action_type, action_status, endpoint, failure_reason,
       created_at, (SELECT count(DISTINCT activity_log_id) FROM activity_logs)::BIGINT AS total_count
FROM d ORDER BY created_at DESC, activity_log_id DESC LIMIT 50
"""


def approx_daily_borrowers(t: Tables) -> DataFrame:
    """Loans per issue date with the number of distinct borrowers estimated.

    Each day's borrowers are an HLL sketch: partial aggregation keeps a few
    kilobytes per task and day, however many loans a day holds.
    """
    return t.loans.groupBy(F.to_date("issued_at").alias("issue_date")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.hll_sketch_estimate(F.hll_sketch_agg("student_id", 14)).cast("long").alias("borrowers"),
    )
