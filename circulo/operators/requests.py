"""Raw request feeds: de-duplication, field rules and key resolution.

The scan and API feeds are delivered at least once; rows with the same ``seq``
are copies, so each feed is reduced to one row per ``seq`` first. Field rules
apply to the raw values, before trimming. Keys are then trimmed of Unicode
white space and matched exactly; a value matching several rows is unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circulo.functions.common import is_blank, trim_unicode
from circulo.sources.tables import Tables

INVALID = "INVALID_REQUEST"

# Where each request kind is sent; also the endpoint written to the audit log.
ISSUE_ENDPOINT = "/api/transactions/issue"
RETURN_ENDPOINT = "/api/transactions/return"
LOGIN_ENDPOINT = "/api/auth/login"
PAYMENT_ENDPOINT = "/api/students/me/fines/pay"
ROLE_ENDPOINT = "/api/admin/roles"


def once(feed: DataFrame) -> DataFrame:
    """One row per ``seq``: repeated deliveries are identical copies."""
    return feed.dropDuplicates(["seq"])


def _length_between(col: str, low: int | None, high: int | None) -> Column:
    n = F.length(F.col(col))
    ok = F.lit(True)
    if low is not None:
        ok = ok & (n >= low)
    if high is not None:
        ok = ok & (n <= high)
    return ok


def _email_ok(col: str) -> Column:
    """Exactly one ``@``, neither the first nor the last character."""
    c = F.col(col)
    return (
        (F.size(F.split(c, "@", -1)) == 2)
        & ~c.startswith("@")
        & ~c.endswith("@")
    )


def _rules(checks: list[tuple[str, Column]]) -> Column:
    """Names of the broken rules, as an array."""
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in checks]))


def scan_rule_breaks() -> Column:
    """Broken field rules of a raw scan."""
    issue = F.col("action") == "ISSUE"
    uid_missing = is_blank("university_id")
    qr_missing = is_blank("qr_code_id")
    return _rules(
        [
            ("required:university_id", uid_missing),
            ("required:qr_code_id", qr_missing),
            ("length:qr_code_id", ~qr_missing & ~_length_between("qr_code_id", None, 100)),
            ("length:university_id", issue & ~uid_missing & ~_length_between("university_id", 4, 30)),
        ]
    )


def api_rule_breaks() -> Column:
    """Broken field rules of a raw API request, by kind."""
    kind = F.col("kind")

    def required(field: str) -> Column:
        return is_blank(field) if field != "password_ok" and field != "semester" else F.col(field).isNull()

    login = [
        ("required:university_id", required("university_id")),
        ("required:password_ok", required("password_ok")),
    ]
    register = [
        ("required:university_id", required("university_id")),
        (
            "length:university_id",
            ~required("university_id") & ~_length_between("university_id", 4, 30),
        ),
        ("required:full_name", required("full_name")),
        ("length:full_name", ~required("full_name") & ~_length_between("full_name", None, 150)),
        ("required:email", required("email")),
        ("format:email", ~required("email") & ~_email_ok("email")),
        ("required:password_hash", required("password_hash")),
        ("required:department_code", required("department_code")),
        ("required:semester", required("semester")),
        ("range:semester", ~required("semester") & ~F.col("semester").between(1, 8)),
    ]
    pay = [("required:user_name", required("user_name")), ("required:fine_id", required("fine_id"))]
    role = [
        ("required:user_name", required("user_name")),
        ("required:university_id", required("university_id")),
        ("required:new_role", required("new_role")),
    ]
    return (
        F.when(kind == "LOGIN", _rules(login))
        .when(kind == "REGISTER", _rules(register))
        .when(kind == "PAY_FINE", _rules(pay))
        .when(kind == "ROLE_UPDATE", _rules(role))
        .otherwise(F.array().cast("array<string>"))
    )


def validate_requests(t: Tables) -> DataFrame:
    """Every broken field rule in both request feeds, one row per (source, seq, rule)."""
    scans = once(t.scans).select(
        F.lit("scans").alias("source"), "seq", F.explode(scan_rule_breaks()).alias("rule")
    )
    api = once(t.api_requests).select(
        F.lit("api_requests").alias("source"), "seq", F.explode(api_rule_breaks()).alias("rule")
    )
    return scans.unionByName(api)


def unique_students(t: Tables) -> DataFrame:
    """Students by university ID, only where the ID names exactly one row."""
    return (
        t.students.groupBy("university_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.first("student_id").alias("student_id"),
            F.first("is_active").alias("is_active"),
            F.first("role").alias("role"),
        )
        .filter(F.col("n") == 1)
        .drop("n")
    )


def unique_copies(t: Tables) -> DataFrame:
    """Copies by QR code, only where the code names exactly one copy."""
    return (
        t.book_copies.groupBy("qr_code_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.first("copy_id").alias("copy_id"),
            F.first("copy_status").alias("copy_status"),
        )
        .filter(F.col("n") == 1)
        .drop("n")
    )


def resolved_scans(
    t: Tables,
    actions: tuple[str, ...] = ("ISSUE", "RETURN"),
    students: DataFrame | None = None,
    copies: DataFrame | None = None,
) -> DataFrame:
    """Distinct scans with their field-rule result and resolved student and copy.

    Columns: seq, ts, action, uid (trimmed), qr (trimmed), invalid, student_id,
    is_active, role, copy_id, copy_status. Unknown keys resolve to null.
    ``students`` and ``copies``, one row per university ID and QR code, bring their own columns instead.
    """
    scans = once(t.scans).filter(F.col("action").isin(*actions))
    scans = scans.select(
        "seq",
        "ts",
        "action",
        trim_unicode("university_id").alias("uid"),
        trim_unicode("qr_code_id").alias("qr"),
        (F.size(scan_rule_breaks()) > 0).alias("invalid"),
    )
    students = (students or unique_students(t)).withColumnRenamed("university_id", "uid")
    copies = (copies or unique_copies(t)).withColumnRenamed("qr_code_id", "qr")
    return scans.join(students, "uid", "left").join(copies, "qr", "left")
