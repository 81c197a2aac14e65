"""Data-quality checks: the schema's rules, run as jobs that list violations.

Parquet enforces none of a relational schema's constraints, so each rule
becomes a query that returns the offending rows. Each table is read once per
check: all of its row rules are evaluated in one projection and exploded into
one row per broken rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circulo.functions.common import is_held, is_space_blank, total
from circulo.operators.requests import validate_requests
from circulo.policy import DEFAULT_POLICY
from circulo.sources.schemas import LEDGER_TABLES
from circulo.sources.tables import Tables


def _first_column(table: str) -> str:
    return LEDGER_TABLES[table].fieldNames()[0]


def _broken(checks: list[tuple[str, Column]]) -> Column:
    return F.explode(F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in checks])))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------- row rules

# Allowed values of the coded columns (case-sensitive).
COPY_STATUSES = ("AVAILABLE", "ISSUED", "LOST", "DAMAGED", "MAINTENANCE")
TRANSACTION_TYPES = ("ISSUE", "RETURN")
TRANSACTION_STATUSES = ("ISSUED", "RETURNED", "OVERDUE", "CANCELLED")
FINE_STATUSES = ("UNPAID", "PAID", "WAIVED")

# Text columns that may not be empty after trimming spaces, per table.
NOT_BLANK = {
    "branches": ("branch_code", "branch_name"),
    "departments": ("department_code", "department_name"),
    "students": ("university_id", "full_name"),
    "books": ("title", "author"),
    "book_copies": ("accession_no",),
}


def _outside(col: str, allowed: tuple[str, ...]) -> Column:
    return F.col(col).isNotNull() & ~F.col(col).isin(*allowed)


def _row_rules(table: str) -> list[tuple[str, Column]]:
    rules: list[tuple[str, Column]] = []
    if table == "book_copies":
        rules.append(("book_copies.copy_status_domain", _outside("copy_status", COPY_STATUSES)))
    if table == "loans":
        rules += [
            ("loans.transaction_type_domain", _outside("transaction_type", TRANSACTION_TYPES)),
            ("loans.transaction_status_domain", _outside("transaction_status", TRANSACTION_STATUSES)),
            ("loans.due_after_issue", ~(F.col("due_at") > F.col("issued_at"))),
            ("loans.return_after_issue", F.col("returned_at") < F.col("issued_at")),
        ]
    if table == "fines":
        rules += [
            ("fines.fine_status_domain", _outside("fine_status", FINE_STATUSES)),
            ("fines.amount_nonnegative", F.col("amount") < 0),
        ]
    if table == "fine_payments":
        rules.append(("fine_payments.amount_paid_positive", F.col("amount_paid") <= 0))
    if table == "students":
        rules.append(("students.semester_range", ~F.col("semester").between(1, 8)))
    for col in NOT_BLANK.get(table, ()):
        rules.append((f"{table}.{col}_not_blank", is_space_blank(col)))
    return [(name, F.coalesce(cond, F.lit(False))) for name, cond in rules]


ROW_RULE_TABLES = ("branches", "departments", "students", "books", "book_copies", "loans", "fines", "fine_payments")


def check_rows(t: Tables) -> DataFrame:
    """Every (table, row, rule) broken among the eighteen named row rules."""
    frames = [
        t.get(table).select(
            F.lit(table).alias("table_name"),
            F.col(_first_column(table)).alias("row_key"),
            _broken(_row_rules(table)).alias("rule"),
        )
        for table in ROW_RULE_TABLES
    ]
    return _union(frames).distinct()


# ---------------------------------------------------------------- nulls and lengths

# Columns that may hold nulls; every other column is required.
OPTIONAL_COLUMNS = frozenset(
    {
        "role",
        "isbn",
        "publisher",
        "edition",
        "category",
        "shelf_location",
        "branch_id",
        "returned_at",
        "paid_at",
        "payment_reference",
        "actor_university_id",
        "actor_role",
        "endpoint",
        "failure_reason",
    }
)

# Declared maximum lengths of text columns, in characters.
MAX_LENGTHS = {
    "department_code": 20,
    "role": 20,
    "copy_status": 20,
    "transaction_type": 20,
    "transaction_status": 20,
    "fine_status": 20,
    "action_status": 20,
    "branch_code": 30,
    "university_id": 30,
    "actor_university_id": 30,
    "accession_no": 40,
    "notification_type": 40,
    "action_type": 40,
    "edition": 50,
    "shelf_location": 80,
    "payment_reference": 80,
    "qr_code_id": 100,
    "category": 100,
    "branch_name": 150,
    "department_name": 150,
    "full_name": 150,
    "notifications.title": 150,
    "endpoint": 150,
    "author": 200,
    "publisher": 200,
    "books.title": 250,
    "email": 254,
    "password_hash": 255,
}


def _max_length(table: str, column: str) -> int | None:
    return MAX_LENGTHS.get(f"{table}.{column}", MAX_LENGTHS.get(column))


def check_columns(t: Tables) -> DataFrame:
    """Nulls in required columns and text longer than its declared length."""
    frames = []
    for table, schema in LEDGER_TABLES.items():
        checks = []
        for field in schema.fields:
            c = field.name
            if c not in OPTIONAL_COLUMNS:
                checks.append((F.col(c).isNull(), c, "not_null"))
            limit = _max_length(table, c)
            if limit is not None:
                checks.append((F.coalesce(F.length(c) > limit, F.lit(False)), c, "too_long"))
        broken = F.array_compact(
            F.array(*[F.when(bad, F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"))) for bad, c, r in checks])
        )
        frames.append(
            t.get(table)
            .select(
                F.lit(table).alias("table_name"),
                F.col(schema.fieldNames()[0]).alias("row_key"),
                F.explode(broken).alias("v"),
            )
            .select("table_name", "row_key", "v.column_name", "v.rule")
        )
    return _union(frames).distinct()


# ---------------------------------------------------------------- uniqueness

UNIQUE_COLUMNS = {
    "branches": ("branch_id", "branch_code"),
    "departments": ("department_id", "department_code", "department_name"),
    "students": ("student_id", "university_id", "email"),
    "books": ("book_id", "isbn"),
    "book_copies": ("copy_id", "accession_no", "qr_code_id"),
    "loans": ("transaction_id",),
    "fines": ("fine_id", "transaction_id"),
    "fine_payments": ("payment_id",),
    "notifications": ("notification_id",),
    "activity_logs": ("activity_log_id",),
}


def check_unique(t: Tables) -> DataFrame:
    """Values occurring more than once in key and unique columns; nulls never count."""
    frames = []
    for table, columns in UNIQUE_COLUMNS.items():
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        frames.append(
            t.get(table)
            .select(F.explode(pairs).alias("p"))
            .select("p.column_name", "p.value")
            .filter(F.col("value").isNotNull())
            .groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") >= 2)
            .select(F.lit(table).alias("table_name"), "column_name", "value", "row_count")
        )
    return _union(frames)


# ---------------------------------------------------------------- references

# (table, column, referenced table): every foreign key of the schema.
REFERENCES = (
    ("students", "department_id", "departments"),
    ("book_copies", "book_id", "books"),
    ("book_copies", "branch_id", "branches"),
    ("loans", "student_id", "students"),
    ("loans", "copy_id", "book_copies"),
    ("fines", "transaction_id", "loans"),
    ("fine_payments", "fine_id", "fines"),
    ("notifications", "student_id", "students"),
)


def check_references(t: Tables) -> DataFrame:
    """Rows whose non-null foreign key matches no row of the referenced table."""
    frames = []
    for table, column, target in REFERENCES:
        keys = t.get(target).select(F.col(_first_column(target)).alias(column))
        frames.append(
            t.get(table)
            .filter(F.col(column).isNotNull())
            .join(keys, column, "left_anti")
            .select(
                F.lit(table).alias("table_name"),
                F.col(_first_column(table)).alias("row_key"),
                F.lit(column).alias("column_name"),
                F.col(column).alias("value"),
            )
        )
    return _union(frames)


# ---------------------------------------------------------------- loans and copies


def check_active_loans(t: Tables, borrow_limit: int = DEFAULT_POLICY.borrow_limit) -> DataFrame:
    """Copies with two or more active loans; students with more than the limit."""
    held = t.loans.filter(is_held())
    copies = (
        held.groupBy("copy_id")
        .agg(F.count(F.lit(1)).alias("active_loans"))
        .filter(F.col("active_loans") >= 2)
        .select(F.lit("copy").alias("kind"), F.col("copy_id").alias("id"), "active_loans")
    )
    students = (
        held.groupBy("student_id")
        .agg(F.count(F.lit(1)).alias("active_loans"))
        .filter(F.col("active_loans") > borrow_limit)
        .select(F.lit("student").alias("kind"), F.col("student_id").alias("id"), "active_loans")
    )
    return copies.unionByName(students)


def check_ledger_permanence(old_loans: DataFrame, new_loans: DataFrame) -> DataFrame:
    """Loans of the earlier snapshot that are missing from the later one."""
    return old_loans.join(new_loans.select("transaction_id"), "transaction_id", "left_anti").select(
        "transaction_id", "student_id", "copy_id", "issued_at"
    )


def check_copy_status(t: Tables) -> DataFrame:
    """Copies whose stored status contradicts their active loans."""
    held = t.loans.filter(is_held()).groupBy("copy_id").agg(F.count(F.lit(1)).alias("active_loans"))
    joined = t.book_copies.select("copy_id", "copy_status").join(held, "copy_id", "left")
    n = F.coalesce("active_loans", F.lit(0)).cast("long")
    problem = (
        F.when((F.col("copy_status") == "ISSUED") & (n == 0), F.lit("issued_without_loan"))
        .when((n > 0) & ~F.coalesce(F.col("copy_status") == "ISSUED", F.lit(False)), F.lit("on_loan_not_issued"))
    )
    return joined.select("copy_id", "copy_status", n.alias("active_loans"), problem.alias("problem")).filter(
        F.col("problem").isNotNull()
    )


def reconcile_fine_payments(t: Tables) -> DataFrame:
    """Per fine: amount owed, payments received and the balance."""
    paid = t.fine_payments.groupBy("fine_id").agg(
        F.count(F.lit(1)).alias("payment_count"), F.sum("amount_paid").alias("paid")
    )
    joined = t.fines.select("fine_id", "fine_status", "amount").join(paid, "fine_id", "left")
    paid_total = total(F.coalesce("paid", F.lit(0)))
    return joined.select(
        "fine_id",
        "fine_status",
        "amount",
        F.coalesce("payment_count", F.lit(0)).cast("long").alias("payment_count"),
        paid_total.alias("paid_total"),
        total(F.col("amount") - paid_total).alias("balance"),
    )


# ---------------------------------------------------------------- all checks together


def quality_violations(t: Tables) -> DataFrame:
    """Every violation of every check in one long table (check, table_name, rule, detail)."""
    parts = [
        check_rows(t).select(
            F.lit("check_rows").alias("check"), "table_name", "rule", F.col("row_key").alias("detail")
        ),
        check_columns(t).select(
            F.lit("check_columns").alias("check"),
            "table_name",
            "rule",
            F.concat_ws(":", "row_key", "column_name").alias("detail"),
        ),
        check_unique(t).select(
            F.lit("check_unique").alias("check"), "table_name", F.col("column_name").alias("rule"), F.col("value").alias("detail")
        ),
        check_references(t).select(
            F.lit("check_references").alias("check"),
            "table_name",
            F.col("column_name").alias("rule"),
            F.col("row_key").alias("detail"),
        ),
        check_active_loans(t).select(
            F.lit("check_active_loans").alias("check"),
            F.lit("loans").alias("table_name"),
            F.col("kind").alias("rule"),
            F.col("id").alias("detail"),
        ),
        check_copy_status(t).select(
            F.lit("check_copy_status").alias("check"),
            F.lit("loans").alias("table_name"),
            F.col("problem").alias("rule"),
            F.col("copy_id").alias("detail"),
        ),
        validate_requests(t).select(
            F.lit("validate_requests").alias("check"),
            F.col("source").alias("table_name"),
            "rule",
            F.col("seq").cast("string").alias("detail"),
        ),
    ]
    return _union(parts)


def summarize_violations(violations: DataFrame) -> DataFrame:
    """Violations counted per (check, table_name, rule)."""
    return violations.groupBy("check", "table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))


CHECK_ACTIVE_LOANS_SQL = """
SELECT 'copy' AS kind, copy_id AS id, count(*)::BIGINT AS active_loans FROM loans
WHERE returned_at IS NULL AND transaction_status IN ('ISSUED','OVERDUE') GROUP BY copy_id HAVING count(*) >= 2
UNION ALL
SELECT 'student', student_id, count(*)::BIGINT FROM loans
WHERE returned_at IS NULL AND transaction_status IN ('ISSUED','OVERDUE') GROUP BY student_id HAVING count(*) > 3
"""

CHECK_COPY_STATUS_SQL = """
WITH h AS (SELECT copy_id, count(*) AS n FROM loans
           WHERE returned_at IS NULL AND transaction_status IN ('ISSUED','OVERDUE') GROUP BY copy_id)
SELECT c.copy_id, c.copy_status, coalesce(h.n, 0)::BIGINT AS active_loans,
       CASE WHEN c.copy_status = 'ISSUED' AND coalesce(h.n, 0) = 0 THEN 'issued_without_loan'
            ELSE 'on_loan_not_issued' END AS problem
FROM book_copies c LEFT JOIN h ON h.copy_id = c.copy_id
WHERE (c.copy_status = 'ISSUED' AND coalesce(h.n, 0) = 0)
   OR (coalesce(h.n, 0) > 0 AND c.copy_status IS DISTINCT FROM 'ISSUED')
"""

RECONCILE_FINE_PAYMENTS_SQL = """
SELECT f.fine_id, f.fine_status, f.amount, count(p.payment_id)::BIGINT AS payment_count,
       CAST(coalesce(sum(p.amount_paid), 0) AS DECIMAL(20,2)) AS paid_total,
       CAST(f.amount - coalesce(sum(p.amount_paid), 0) AS DECIMAL(20,2)) AS balance
FROM fines f LEFT JOIN fine_payments p ON p.fine_id = f.fine_id
GROUP BY f.fine_id, f.fine_status, f.amount
"""

CHECK_REFERENCES_SQL = """
SELECT 'students' AS table_name, student_id AS row_key, 'department_id' AS column_name, department_id AS value
FROM students WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments)
UNION ALL SELECT 'book_copies', copy_id, 'book_id', book_id FROM book_copies
WHERE book_id IS NOT NULL AND book_id NOT IN (SELECT book_id FROM books)
UNION ALL SELECT 'book_copies', copy_id, 'branch_id', branch_id FROM book_copies
WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branches)
UNION ALL SELECT 'loans', transaction_id, 'student_id', student_id FROM loans
WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM students)
UNION ALL SELECT 'loans', transaction_id, 'copy_id', copy_id FROM loans
WHERE copy_id IS NOT NULL AND copy_id NOT IN (SELECT copy_id FROM book_copies)
UNION ALL SELECT 'fines', fine_id, 'transaction_id', transaction_id FROM fines
WHERE transaction_id IS NOT NULL AND transaction_id NOT IN (SELECT transaction_id FROM loans)
UNION ALL SELECT 'fine_payments', payment_id, 'fine_id', fine_id FROM fine_payments
WHERE fine_id IS NOT NULL AND fine_id NOT IN (SELECT fine_id FROM fines)
UNION ALL SELECT 'notifications', notification_id, 'student_id', student_id FROM notifications
WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM students)
"""
