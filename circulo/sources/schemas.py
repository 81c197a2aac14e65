"""Declared schemas of the library tables.

Every table is read with exactly these column names and types. Timestamps are
UTC instants (``TimestampType``), money is ``decimal(10,2)``, and text keys are
opaque strings.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S = StringType()
TS = TimestampType()
MONEY = DecimalType(10, 2)
TOTAL = DecimalType(20, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BRANCHES = _schema(("branch_id", S), ("branch_code", S), ("branch_name", S), ("created_at", TS))

DEPARTMENTS = _schema(
    ("department_id", S), ("department_code", S), ("department_name", S), ("created_at", TS)
)

STUDENTS = _schema(
    ("student_id", S),
    ("university_id", S),
    ("full_name", S),
    ("email", S),
    ("password_hash", S),
    ("department_id", S),
    ("semester", ShortType()),
    ("is_active", BooleanType()),
    ("created_at", TS),
    ("updated_at", TS),
    ("role", S),
)

BOOKS = _schema(
    ("book_id", S),
    ("isbn", S),
    ("title", S),
    ("author", S),
    ("publisher", S),
    ("edition", S),
    ("category", S),
    ("created_at", TS),
)

BOOK_COPIES = _schema(
    ("copy_id", S),
    ("book_id", S),
    ("accession_no", S),
    ("qr_code_id", S),
    ("shelf_location", S),
    ("copy_status", S),
    ("created_at", TS),
    ("updated_at", TS),
    ("branch_id", S),
)

LOANS = _schema(
    ("transaction_id", S),
    ("student_id", S),
    ("copy_id", S),
    ("transaction_type", S),
    ("transaction_status", S),
    ("issued_at", TS),
    ("due_at", TS),
    ("returned_at", TS),
    ("created_at", TS),
)

FINES = _schema(
    ("fine_id", S),
    ("transaction_id", S),
    ("amount", MONEY),
    ("fine_status", S),
    ("assessed_at", TS),
    ("paid_at", TS),
)

FINE_PAYMENTS = _schema(
    ("payment_id", S),
    ("fine_id", S),
    ("amount_paid", MONEY),
    ("paid_at", TS),
    ("payment_reference", S),
)

NOTIFICATIONS = _schema(
    ("notification_id", S),
    ("student_id", S),
    ("notification_type", S),
    ("title", S),
    ("message", S),
    ("is_read", BooleanType()),
    ("created_at", TS),
)

ACTIVITY_LOGS = _schema(
    ("activity_log_id", S),
    ("actor_university_id", S),
    ("actor_role", S),
    ("action_type", S),
    ("action_status", S),
    ("endpoint", S),
    ("failure_reason", S),
    ("created_at", TS),
)

ACTIVITY_LOGS_ARCHIVE = _schema(
    ("log_id", S),
    ("actor_university_id", S),
    ("actor_role", S),
    ("action_type", S),
    ("action_status", S),
    ("endpoint", S),
    ("failure_reason", S),
    ("created_at", TS),
    ("archived_at", TS),
)

SCANS = _schema(
    ("seq", LongType()),
    ("ts", TS),
    ("action", S),
    ("university_id", S),
    ("qr_code_id", S),
    ("user_name", S),
    ("client_ip", S),
    ("received_at", TS),
)

API_REQUESTS = _schema(
    ("seq", LongType()),
    ("ts", TS),
    ("kind", S),
    ("endpoint", S),
    ("client_ip", S),
    ("user_name", S),
    ("university_id", S),
    ("full_name", S),
    ("email", S),
    ("password_hash", S),
    ("department_code", S),
    ("semester", IntegerType()),
    ("password_ok", BooleanType()),
    ("fine_id", S),
    ("new_role", S),
    ("received_at", TS),
)

# The ten stored tables of the library, in dependency order, then the two raw request feeds.
LEDGER_TABLES: dict[str, StructType] = {
    "branches": BRANCHES,
    "departments": DEPARTMENTS,
    "students": STUDENTS,
    "books": BOOKS,
    "book_copies": BOOK_COPIES,
    "loans": LOANS,
    "fines": FINES,
    "fine_payments": FINE_PAYMENTS,
    "notifications": NOTIFICATIONS,
    "activity_logs": ACTIVITY_LOGS,
}

FEEDS: dict[str, StructType] = {"scans": SCANS, "api_requests": API_REQUESTS}

ALL_TABLES: dict[str, StructType] = {**LEDGER_TABLES, **FEEDS}

LOAN_DESKS = StructType([StructField("transaction_id", StringType(), False), StructField("branch_id", StringType())])

KEY_CHANGES = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("table_name", StringType(), False),
        StructField("action", StringType(), False),
        StructField("old_key", StringType(), False),
        StructField("new_key", StringType()),
    ]
)

# Tables that some jobs read besides the library's own and the feeds.
SIDE_TABLES: dict[str, StructType] = {"loan_desks": LOAN_DESKS, "key_changes": KEY_CHANGES}
