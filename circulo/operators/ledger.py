"""Ledger jobs: requests in, outcome rows and changed tables out.

A desk application applies one request at a time. Here each job takes a whole
table of requests: it decides every request with joins and aggregates, returns
one outcome row per request, and derives the changed tables from the outcomes.
New rows get ids derived from the request (``stable_id``), so re-running a
job writes the same rows.

``issue_loans`` and ``return_loans`` judge every scan against the snapshot
alone, which equals one-at-a-time processing whenever no two scans touch the
same student or copy. :mod:`circulo.operators.replay` gives the exact
in-order result for any batch.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circulo.functions.common import (
    is_blank,
    is_held,
    money,
    stable_id,
    started_days_late,
    timestamp,
    trim_unicode,
)
from circulo.operators.requests import (
    INVALID,
    ISSUE_ENDPOINT,
    LOGIN_ENDPOINT,
    PAYMENT_ENDPOINT,
    RETURN_ENDPOINT,
    ROLE_ENDPOINT,
    api_rule_breaks,
    once,
    resolved_scans,
    unique_students,
)
from circulo.policy import DEFAULT_POLICY, Policy
from circulo.sources.schemas import FINES, LOANS
from circulo.sources.storage import materialize
from circulo.sources.tables import Tables

# ---------------------------------------------------------------- overdue refresh


def refresh_overdue(t: Tables, as_of: datetime | str | None = None) -> DataFrame:
    """Loans with open ISSUED loans past due marked OVERDUE; ``changed`` flags them."""
    now = timestamp(as_of)
    change = (
        F.col("returned_at").isNull()
        & (F.col("transaction_status") == "ISSUED")
        & (F.col("due_at") < now)
    )
    return t.loans.select(
        *[
            F.when(change, F.lit("OVERDUE")).otherwise(F.col(c)).alias(c) if c == "transaction_status" else F.col(c)
            for c in LOANS.fieldNames()
        ],
        change.alias("changed"),
    )


# ---------------------------------------------------------------- issue and return against the snapshot


def held_counts(loans: DataFrame) -> DataFrame:
    return loans.filter(is_held()).groupBy("student_id").agg(F.count(F.lit(1)).alias("held"))


def issue_loans(t: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Judge every issue scan against the snapshot alone."""
    scans = resolved_scans(t, ("ISSUE",)).join(held_counts(t.loans), "student_id", "left")
    held = F.coalesce("held", F.lit(0))
    status = (
        F.when(F.col("invalid"), F.lit(INVALID))
        .when(F.col("student_id").isNull(), F.lit("STUDENT_NOT_FOUND"))
        .when(~F.col("is_active"), F.lit("STUDENT_INACTIVE"))
        .when(held >= policy.borrow_limit, F.lit("BORROW_LIMIT_REACHED"))
        .when(F.col("copy_id").isNull(), F.lit("QR_CODE_NOT_FOUND"))
        .when(F.col("copy_status") != "AVAILABLE", F.lit("COPY_NOT_AVAILABLE"))
        .otherwise(F.lit("ISSUED"))
    )
    decided = scans.withColumn("status_code", status).withColumn("success", F.col("status_code") == "ISSUED")
    ok = F.col("success")
    return decided.select(
        "seq",
        "status_code",
        "success",
        F.when(ok, stable_id("loan", "seq")).alias("transaction_id"),
        F.when(ok, F.col("ts")).alias("issued_at"),
        F.when(ok, F.col("ts") + F.expr(f"INTERVAL {int(policy.loan_days)} DAYS")).alias("due_at"),
        "student_id",
        "copy_id",
    )


def fine_for(due: Column, returned: Column, policy: Policy) -> Column:
    """The fine of a return: a fixed amount per started day after the due time."""
    return money(started_days_late(due, returned) * F.lit(policy.fine_per_day))


def return_loans(t: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Judge every return scan against the snapshot alone; fines per started day late."""
    scans = resolved_scans(t, ("RETURN",))
    latest = (
        t.loans.filter(is_held())
        .groupBy("student_id", "copy_id")
        .agg(F.max(F.struct("issued_at", "transaction_id", "due_at")).alias("loan"))
    )
    joined = scans.join(latest, ["student_id", "copy_id"], "left")
    status = (
        F.when(F.col("invalid"), F.lit(INVALID))
        .when(F.col("student_id").isNull(), F.lit("STUDENT_NOT_FOUND"))
        .when(F.col("copy_id").isNull(), F.lit("QR_CODE_NOT_FOUND"))
        .when(F.col("loan").isNull(), F.lit("NO_ACTIVE_ISSUE"))
        .otherwise(F.lit("RETURNED"))
    )
    decided = joined.withColumn("status_code", status).withColumn("success", F.col("status_code") == "RETURNED")
    ok = F.col("success")
    return decided.select(
        "seq",
        "status_code",
        "success",
        F.when(ok, F.col("loan.transaction_id")).alias("transaction_id"),
        F.when(ok, F.col("ts")).alias("returned_at"),
        F.when(ok, fine_for(F.col("loan.due_at"), F.col("ts"), policy)).otherwise(money(F.lit(0))).alias(
            "fine_amount"
        ),
        "ts",
        "student_id",
        "copy_id",
    )


def assess_fines(fines: DataFrame, returns: DataFrame) -> DataFrame:
    """Upsert late-return fines: one fine per loan, the latest return's amount wins.

    ``returns`` holds successful returns with ``transaction_id``, ``returned_at``,
    ``fine_amount``, ``ts`` and ``seq``. An existing fine keeps its id and
    ``paid_at``; a new one gets an id derived from the loan.
    """
    late = returns.filter(F.col("success") & (F.col("fine_amount") > 0))
    latest = late.groupBy("transaction_id").agg(
        F.max(F.struct("ts", "seq", "fine_amount", "returned_at")).alias("r")
    )
    new = latest.select(
        "transaction_id", F.col("r.fine_amount").alias("new_amount"), F.col("r.returned_at").alias("new_at")
    )
    merged = fines.join(new, "transaction_id", "full_outer")
    assessed = F.col("new_amount").isNotNull()
    return merged.select(
        "transaction_id",
        F.coalesce(F.col("fine_id"), stable_id("fine", "transaction_id")).alias("fine_id"),
        F.when(assessed, F.col("new_amount")).otherwise(F.col("amount")).alias("amount"),
        F.when(assessed, F.lit("UNPAID")).otherwise(F.col("fine_status")).alias("fine_status"),
        F.when(assessed, F.col("new_at")).otherwise(F.col("assessed_at")).alias("assessed_at"),
        "paid_at",
    )


def assess_fines_for_returns(t: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The fines table after the snapshot-judged returns assess their fines."""
    return assess_fines(t.fines, return_loans(t, policy))


# ---------------------------------------------------------------- logins


def classify_logins(t: Tables) -> DataFrame:
    """Label every login attempt with its outcome, reason and role."""
    logins = once(t.api_requests).filter(F.col("kind") == "LOGIN")
    invalid = is_blank("university_id") | F.col("password_ok").isNull()
    students = unique_students(t).select(
        F.col("university_id").alias("uid"), "student_id", "is_active", F.col("role").alias("stored_role")
    )
    joined = logins.select(
        "seq", "ts", trim_unicode("university_id").alias("uid"), "password_ok", invalid.alias("invalid")
    ).join(students, "uid", "left")
    known = F.col("student_id").isNotNull()
    status = (
        F.when(F.col("invalid"), F.lit(INVALID))
        .when(~known, F.lit("INVALID_CREDENTIALS"))
        .when(~F.col("password_ok"), F.lit("INVALID_CREDENTIALS"))
        .when(~F.col("is_active"), F.lit("STUDENT_INACTIVE"))
        .otherwise(F.lit("AUTHENTICATED"))
    )
    reason = (
        F.when(F.col("invalid"), F.lit(None))
        .when(~known, F.lit("Unknown university ID."))
        .when(~F.col("password_ok"), F.lit("Invalid password."))
        .when(~F.col("is_active"), F.lit("Inactive account."))
    )
    return joined.select(
        "seq",
        F.col("uid").alias("university_id"),
        status.alias("status_code"),
        (status == "AUTHENTICATED").alias("success"),
        reason.cast("string").alias("reason"),
        F.when(~F.col("invalid") & known, F.coalesce("stored_role", F.lit("Student"))).alias("role"),
        "ts",
    )


# ---------------------------------------------------------------- fine payments


PAYMENT_REFERENCE = "SYS-MOCK-PAY"


def settle_fines(t: Tables) -> DataFrame:
    """Decide fine payments in (ts, seq) order: a student pays their own unpaid fine once.

    A request is eligible when the fine exists, its loan belongs to the payer
    and its stored status is UNPAID. Only PAY_FINE requests change fines, and
    only from UNPAID to PAID, so the first eligible request per fine succeeds
    and every later one finds it paid.
    """
    pays = once(t.api_requests).filter(F.col("kind") == "PAY_FINE")
    pays = pays.select(
        "seq",
        "ts",
        "fine_id",
        trim_unicode("user_name").alias("payer"),
        (F.size(api_rule_breaks()) > 0).alias("invalid"),
    )
    payers = unique_students(t).select(F.col("university_id").alias("payer"), F.col("student_id").alias("payer_id"), "role")
    owners = t.fines.select("fine_id", "transaction_id", "amount", "fine_status").join(
        t.loans.select("transaction_id", F.col("student_id").alias("owner_id")), "transaction_id"
    )
    joined = pays.join(payers, "payer", "left").join(owners, "fine_id", "left")
    eligible = (
        ~F.col("invalid")
        & F.col("payer_id").isNotNull()
        & (F.col("owner_id") == F.col("payer_id"))
        & (F.col("fine_status") == "UNPAID")
    )
    marked = joined.withColumn("eligible", F.coalesce(eligible, F.lit(False)))
    first = (
        marked.filter("eligible")
        .groupBy("fine_id")
        .agg(F.min(F.struct("ts", "seq")).alias("first"))
    )
    decided = marked.join(first, "fine_id", "left").withColumn(
        "success",
        F.col("eligible") & (F.col("first.seq") == F.col("seq")) & (F.col("first.ts") == F.col("ts")),
    )
    return decided.select(
        "seq",
        "fine_id",
        F.coalesce("success", F.lit(False)).alias("success"),
        "invalid",
        "ts",
        "payer",
        "role",
        "amount",
    )


def paid_fines(fines: DataFrame, payments: DataFrame) -> DataFrame:
    """The fines table with successfully paid fines marked PAID at the request time."""
    paid = payments.filter("success").select("fine_id", F.col("ts").alias("paid_now"))
    return fines.join(paid, "fine_id", "left").select(
        *[
            F.when(F.col("paid_now").isNotNull(), F.lit("PAID")).otherwise(F.col(c)).alias(c)
            if c == "fine_status"
            else F.coalesce("paid_now", "paid_at").alias(c)
            if c == "paid_at"
            else F.col(c)
            for c in FINES.fieldNames()
        ]
    )


def payment_rows(payments: DataFrame) -> DataFrame:
    """One full payment row per successful payment request."""
    return payments.filter("success").select(
        stable_id("payment", "seq").alias("payment_id"),
        "fine_id",
        F.col("amount").alias("amount_paid"),
        F.col("ts").alias("paid_at"),
        F.lit(PAYMENT_REFERENCE).alias("payment_reference"),
    )


# ---------------------------------------------------------------- registrations


def _registration_requests(t: Tables) -> DataFrame:
    regs = once(t.api_requests).filter(F.col("kind") == "REGISTER")
    return regs.select(
        "seq",
        "ts",
        (F.size(api_rule_breaks()) > 0).alias("invalid"),
        trim_unicode("university_id").alias("uid"),
        trim_unicode("full_name").alias("full_name"),
        trim_unicode("email").alias("email"),
        trim_unicode("password_hash").alias("password_hash"),
        trim_unicode("department_code").alias("department_code"),
        "semester",
    )


def register_students(t: Tables) -> DataFrame:
    """Decide registrations in (ts, seq) order; IDs and e-mails must stay unique.

    A refused request reserves nothing, so uniqueness is decided in rounds:
    rows that clash with an accepted row are refused, and rows that come
    first on both keys among the undecided are accepted. Every round decides
    at least the earliest undecided row, so the rounds end by themselves.
    """
    spark = t.spark
    regs = _registration_requests(t)
    departments = t.departments.select(
        F.col("department_code"), "department_id"
    ).groupBy("department_code").agg(F.first("department_id").alias("department_id"))
    regs = regs.join(departments, "department_code", "left")
    existing_ids = t.students.select(F.col("university_id").alias("uid")).distinct()
    existing_emails = t.students.select(F.col("email")).distinct()
    pre = (
        F.when(F.col("invalid"), F.lit(INVALID))
        .when(F.col("department_id").isNull(), F.lit("DEPARTMENT_NOT_FOUND"))
    )
    regs = regs.withColumn("pre", pre)
    clash_existing = (
        regs.join(existing_ids, "uid", "left_semi").select("seq").unionByName(
            regs.join(existing_emails, "email", "left_semi").select("seq")
        ).distinct().withColumn("clash", F.lit(True))
    )
    regs = regs.join(clash_existing, "seq", "left").withColumn(
        "pre", F.coalesce("pre", F.when(F.col("clash"), F.lit("DUPLICATE")))
    ).drop("clash")
    regs = materialize(regs, "registrations")

    undecided = regs.filter(F.col("pre").isNull()).select("seq", "ts", "uid", "email")
    accepted = None
    while True:
        if accepted is not None:
            clash = undecided.join(accepted.select("uid"), "uid", "left_semi").select("seq").unionByName(
                undecided.join(accepted.select("email"), "email", "left_semi").select("seq")
            )
            undecided = undecided.join(clash, "seq", "left_anti")
        first_uid = undecided.groupBy("uid").agg(F.min(F.struct("ts", "seq")).alias("fu"))
        first_email = undecided.groupBy("email").agg(F.min(F.struct("ts", "seq")).alias("fe"))
        ranked = undecided.join(first_uid, "uid").join(first_email, "email")
        me = F.struct("ts", "seq")
        new = ranked.filter((F.col("fu") == me) & (F.col("fe") == me)).select("seq", "ts", "uid", "email")
        new = materialize(new, "registrations")
        if new.isEmpty():
            break
        accepted = new if accepted is None else materialize(accepted.unionByName(new), "registrations")
        undecided = materialize(undecided.join(new.select("seq"), "seq", "left_anti"), "registrations")
        if undecided.isEmpty():
            break

    if accepted is None:
        accepted = spark.createDataFrame([], "seq long")
    ok = accepted.select("seq", F.lit(True).alias("ok"))
    out = regs.join(ok, "seq", "left")
    status = F.coalesce(
        F.col("pre"), F.when(F.col("ok"), F.lit("REGISTERED")).otherwise(F.lit("DUPLICATE"))
    )
    return out.select(
        "seq",
        F.col("uid").alias("university_id"),
        status.alias("status_code"),
        (status == "REGISTERED").alias("success"),
        "ts",
        "full_name",
        "email",
        "password_hash",
        "department_id",
        "semester",
    )


def new_students(registrations: DataFrame) -> DataFrame:
    """Student rows for the accepted registrations."""
    return registrations.filter("success").select(
        stable_id("student", "seq").alias("student_id"),
        F.col("university_id"),
        "full_name",
        "email",
        "password_hash",
        "department_id",
        F.col("semester").cast("short").alias("semester"),
        F.lit(True).alias("is_active"),
        F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"),
        F.lit("Student").alias("role"),
    )


# ---------------------------------------------------------------- role changes

STAFF_ROLES = ("Admin", "Librarian")


def apply_role_changes(t: Tables) -> DataFrame:
    """Decide staff role changes; the actor's role is read before the batch."""
    reqs = once(t.api_requests).filter(F.col("kind") == "ROLE_UPDATE")
    reqs = reqs.select(
        "seq",
        "ts",
        trim_unicode("user_name").alias("actor"),
        trim_unicode("university_id").alias("target"),
        trim_unicode("new_role").alias("new_role"),
    )
    actors = unique_students(t).select(F.col("university_id").alias("actor"), F.col("role").alias("actor_role"))
    # An ID that several students have names none of them.
    targets = unique_students(t).select(F.col("university_id").alias("target"), F.lit(True).alias("found"))
    joined = reqs.join(actors, "actor", "left").join(targets, "target", "left")
    blank = F.coalesce(F.length("target") == 0, F.lit(True)) | F.coalesce(F.length("new_role") == 0, F.lit(True))
    status = (
        F.when(blank, F.lit(INVALID))
        .when(~F.coalesce(F.col("actor_role").isin(*STAFF_ROLES), F.lit(False)), F.lit("DENIED"))
        .when(F.col("found").isNull(), F.lit("NOT_FOUND"))
        .otherwise(F.lit("UPDATED"))
    )
    return joined.select(
        "seq",
        F.col("target").alias("university_id"),
        status.alias("status_code"),
        (status == "UPDATED").alias("success"),
        "ts",
        "actor",
        "actor_role",
        "new_role",
    )


def stamp_updates(t: Tables, changes: DataFrame | None = None) -> DataFrame:
    """Each student's role and update time after the last accepted role change."""
    changes = apply_role_changes(t) if changes is None else changes
    last = (
        changes.filter("success")
        .groupBy("university_id")
        .agg(F.max(F.struct("ts", "seq", "new_role")).alias("last"))
    )
    return t.students.join(last, "university_id", "left").select(
        "student_id",
        "university_id",
        F.when(F.col("last").isNotNull(), F.col("last.new_role")).otherwise(F.col("role")).alias("role"),
        F.when(F.col("last").isNotNull(), F.col("last.ts")).otherwise(F.col("updated_at")).alias("updated_at"),
    )


# ---------------------------------------------------------------- notifications and audit rows


def derive_notifications(outcomes: DataFrame) -> DataFrame:
    """One notification per successful issue or return outcome.

    ``outcomes`` holds scan outcomes with ``seq``, ``action``, ``success``,
    ``student_id``, ``ts``, ``due_at`` and ``fine_amount``.
    """
    ok = outcomes.filter("success")
    fined = (F.col("action") == "RETURN") & (F.col("fine_amount") > 0)
    issue = F.col("action") == "ISSUE"
    kind = F.when(issue, F.lit("ISSUE")).when(fined, F.lit("FINE")).otherwise(F.lit("RETURN"))
    title = (
        F.when(issue, F.lit("Book issued"))
        .when(fined, F.lit("Overdue fine assessed"))
        .otherwise(F.lit("Book returned"))
    )
    message = (
        F.when(
            issue,
            F.concat(
                F.lit("Your book was issued successfully. Due date: "),
                F.date_format("due_at", "yyyy-MM-dd HH:mm"),
            ),
        )
        .when(
            fined,
            F.concat(
                F.lit("A fine of Rs. "),
                F.col("fine_amount").cast("decimal(10,2)").cast("string"),
                F.lit(" was added for late return."),
            ),
        )
        .otherwise(F.lit("Your book was returned successfully with no fine."))
    )
    return ok.select(
        "seq",
        stable_id("notification", "seq").alias("notification_id"),
        "student_id",
        kind.alias("notification_type"),
        title.alias("title"),
        message.alias("message"),
        F.lit(False).alias("is_read"),
        F.col("ts").alias("created_at"),
    )


# Failure reasons written to the audit log for refused scans, by status code.
SCAN_FAILURE_REASONS = {
    "STUDENT_NOT_FOUND": "Student not found",
    "STUDENT_INACTIVE": "Inactive student",
    "BORROW_LIMIT_REACHED": "Borrow limit reached",
    "QR_CODE_NOT_FOUND": "QR code not found",
    "COPY_NOT_AVAILABLE": "Copy not available",
    "NO_ACTIVE_ISSUE": "No active issue for this student and copy",
}

AUDIT_COLUMNS = [
    "source",
    "seq",
    "actor_university_id",
    "actor_role",
    "action_type",
    "action_status",
    "endpoint",
    "failure_reason",
    "created_at",
]


def scan_audit(outcomes: DataFrame) -> DataFrame:
    """Audit rows for scan outcomes (``seq, action, status_code, success, uid, role, ts``)."""
    reason = F.lit(None).cast("string")
    for code, text in SCAN_FAILURE_REASONS.items():
        reason = F.when(F.col("status_code") == code, F.lit(text)).otherwise(reason)
    issue = F.col("action") == "ISSUE"
    return outcomes.filter(F.col("status_code") != INVALID).select(
        F.lit("scans").alias("source"),
        "seq",
        F.col("uid").alias("actor_university_id"),
        F.coalesce("role", F.lit("Student")).alias("actor_role"),
        F.when(issue, F.lit("BOOK_ISSUE")).otherwise(F.lit("BOOK_RETURN")).alias("action_type"),
        F.when(F.col("success"), F.lit("SUCCESS")).otherwise(F.lit("FAILED")).alias("action_status"),
        F.when(issue, F.lit(ISSUE_ENDPOINT)).otherwise(F.lit(RETURN_ENDPOINT)).alias("endpoint"),
        F.when(F.col("success"), F.lit(None).cast("string")).otherwise(reason).alias("failure_reason"),
        F.col("ts").alias("created_at"),
    )


def login_audit(logins: DataFrame) -> DataFrame:
    return logins.filter(F.col("status_code") != INVALID).select(
        F.lit("api_requests").alias("source"),
        "seq",
        F.when(F.col("role").isNotNull(), F.col("university_id")).alias("actor_university_id"),
        F.lit("Student").alias("actor_role"),
        F.lit("LOGIN").alias("action_type"),
        F.when(F.col("success"), F.lit("SUCCESS")).otherwise(F.lit("FAILED")).alias("action_status"),
        F.lit(LOGIN_ENDPOINT).alias("endpoint"),
        F.col("reason").alias("failure_reason"),
        F.col("ts").alias("created_at"),
    )


def payment_audit(payments: DataFrame) -> DataFrame:
    return payments.filter(~F.col("invalid")).select(
        F.lit("api_requests").alias("source"),
        "seq",
        F.col("payer").alias("actor_university_id"),
        F.when(F.col("success"), F.coalesce("role", F.lit("Student"))).otherwise(F.lit("Unknown")).alias(
            "actor_role"
        ),
        F.lit("FINE PAYMENT").alias("action_type"),
        F.when(F.col("success"), F.lit("SUCCESS")).otherwise(F.lit("FAILURE")).alias("action_status"),
        F.lit(PAYMENT_ENDPOINT).alias("endpoint"),
        F.when(F.col("success"), F.lit(None).cast("string"))
        .otherwise(F.lit("Fine not found or already paid"))
        .alias("failure_reason"),
        F.col("ts").alias("created_at"),
    )


def role_audit(changes: DataFrame) -> DataFrame:
    return changes.filter(F.col("status_code").isin("UPDATED", "NOT_FOUND")).select(
        F.lit("api_requests").alias("source"),
        "seq",
        F.col("actor").alias("actor_university_id"),
        F.col("actor_role"),
        F.lit("ROLE UPDATE").alias("action_type"),
        F.when(F.col("success"), F.lit("SUCCESS")).otherwise(F.lit("FAILURE")).alias("action_status"),
        F.lit(ROLE_ENDPOINT).alias("endpoint"),
        F.when(F.col("success"), F.lit(None).cast("string")).otherwise(F.lit("User not found")).alias(
            "failure_reason"
        ),
        F.col("ts").alias("created_at"),
    )


def audit_rows_to_log(audit: DataFrame) -> DataFrame:
    """Audit rows in the activity log's own layout, with ids derived from the request."""
    return audit.select(
        stable_id("audit", "source", "seq").alias("activity_log_id"),
        "actor_university_id",
        "actor_role",
        "action_type",
        "action_status",
        "endpoint",
        "failure_reason",
        "created_at",
    )



# ---------------------------------------------------------------- reference SQL

# Leading and trailing Unicode white space, for engines whose \s is ASCII only.
_TRIM = "regexp_replace({x}, '^[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]+|[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]+$', '', 'g')"


def _t(x: str) -> str:
    return _TRIM.format(x=x)


def _uuid_sql(kind: str, key: str) -> str:
    h = f"sha256(concat_ws('|', '{kind}', CAST({key} AS VARCHAR)))"
    return (
        f"substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' || "
        f"substr({h}, 17, 4) || '-' || substr({h}, 21, 12)"
    )


_LOOKUPS_SQL = f"""
st AS (SELECT university_id, any_value(student_id) AS student_id, any_value(is_active) AS is_active,
              any_value(role) AS role
       FROM students GROUP BY university_id HAVING count(*) = 1),
cp AS (SELECT qr_code_id, any_value(copy_id) AS copy_id, any_value(copy_status) AS copy_status
       FROM book_copies GROUP BY qr_code_id HAVING count(*) = 1)
"""

ISSUE_LOANS_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM scans WHERE action = 'ISSUE'),
{_LOOKUPS_SQL},
h AS (SELECT student_id, count(*) AS n FROM loans
      WHERE returned_at IS NULL AND transaction_status IN ('ISSUED','OVERDUE') GROUP BY student_id),
x AS (
  SELECT s.seq, s.ts,
    CASE WHEN s.university_id IS NULL OR {_t('s.university_id')} = '' OR s.qr_code_id IS NULL
              OR {_t('s.qr_code_id')} = '' OR length(s.qr_code_id) > 100
              OR length(s.university_id) NOT BETWEEN 4 AND 30 THEN 'INVALID_REQUEST'
         WHEN st.student_id IS NULL THEN 'STUDENT_NOT_FOUND'
         WHEN NOT st.is_active THEN 'STUDENT_INACTIVE'
         WHEN coalesce(h.n, 0) >= 3 THEN 'BORROW_LIMIT_REACHED'
         WHEN cp.copy_id IS NULL THEN 'QR_CODE_NOT_FOUND'
         WHEN cp.copy_status <> 'AVAILABLE' THEN 'COPY_NOT_AVAILABLE'
         ELSE 'ISSUED' END AS status_code
  FROM s LEFT JOIN st ON st.university_id = {_t('s.university_id')}
  LEFT JOIN cp ON cp.qr_code_id = {_t('s.qr_code_id')}
  LEFT JOIN h ON h.student_id = st.student_id)
SELECT seq, status_code, status_code = 'ISSUED' AS success,
       CASE WHEN status_code = 'ISSUED' THEN {_uuid_sql('loan', 'seq')} END AS transaction_id,
       CASE WHEN status_code = 'ISSUED' THEN ts END AS issued_at,
       CASE WHEN status_code = 'ISSUED' THEN ts + INTERVAL 14 DAYS END AS due_at
FROM x
"""

RETURN_LOANS_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM scans WHERE action = 'RETURN'),
{_LOOKUPS_SQL},
held AS (SELECT student_id, copy_id, transaction_id, due_at,
                row_number() OVER (PARTITION BY student_id, copy_id ORDER BY issued_at DESC, transaction_id DESC) AS r
         FROM loans WHERE returned_at IS NULL AND transaction_status IN ('ISSUED','OVERDUE')),
x AS (
  SELECT s.seq, s.ts, hl.transaction_id, hl.due_at,
    CASE WHEN s.university_id IS NULL OR {_t('s.university_id')} = '' OR s.qr_code_id IS NULL
              OR {_t('s.qr_code_id')} = '' OR length(s.qr_code_id) > 100 THEN 'INVALID_REQUEST'
         WHEN st.student_id IS NULL THEN 'STUDENT_NOT_FOUND'
         WHEN cp.copy_id IS NULL THEN 'QR_CODE_NOT_FOUND'
         WHEN hl.transaction_id IS NULL THEN 'NO_ACTIVE_ISSUE'
         ELSE 'RETURNED' END AS status_code
  FROM s LEFT JOIN st ON st.university_id = {_t('s.university_id')}
  LEFT JOIN cp ON cp.qr_code_id = {_t('s.qr_code_id')}
  LEFT JOIN held hl ON hl.student_id = st.student_id AND hl.copy_id = cp.copy_id AND hl.r = 1)
SELECT seq, status_code, status_code = 'RETURNED' AS success,
       CASE WHEN status_code = 'RETURNED' THEN transaction_id END AS transaction_id,
       CASE WHEN status_code = 'RETURNED' THEN ts END AS returned_at,
       CAST(CASE WHEN status_code = 'RETURNED' AND epoch_us(ts) > epoch_us(due_at)
                 THEN 20 * ceil((epoch_us(ts) - epoch_us(due_at)) / 86400000000.0) ELSE 0 END AS DECIMAL(10,2))
         AS fine_amount
FROM x
"""

CLASSIFY_LOGINS_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM api_requests WHERE kind = 'LOGIN'),
{_LOOKUPS_SQL},
x AS (
  SELECT s.seq, {_t('s.university_id')} AS university_id, st.student_id, st.role, st.is_active, s.password_ok,
         (s.university_id IS NULL OR {_t('s.university_id')} = '' OR s.password_ok IS NULL) AS invalid
  FROM s LEFT JOIN st ON st.university_id = {_t('s.university_id')})
SELECT seq, university_id,
  CASE WHEN invalid THEN 'INVALID_REQUEST' WHEN student_id IS NULL THEN 'INVALID_CREDENTIALS'
       WHEN NOT password_ok THEN 'INVALID_CREDENTIALS' WHEN NOT is_active THEN 'STUDENT_INACTIVE'
       ELSE 'AUTHENTICATED' END AS status_code,
  NOT invalid AND student_id IS NOT NULL AND password_ok AND is_active AS success,
  CASE WHEN invalid THEN NULL WHEN student_id IS NULL THEN 'Unknown university ID.'
       WHEN NOT password_ok THEN 'Invalid password.' WHEN NOT is_active THEN 'Inactive account.' END AS reason,
  CASE WHEN NOT invalid AND student_id IS NOT NULL THEN coalesce(role, 'Student') END AS role
FROM x
"""
