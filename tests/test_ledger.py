import datetime as dt

import pytest
from pyspark.sql import functions as F

from circulo.operators import ledger as L
from circulo.sources.tables import read_tables
from tests.oracle import assert_same
from tests.serial_model import blank, trim, unique_index


def _drop(df, *cols):
    return df.drop(*cols)


CASES = [
    ("issue", lambda t: L.issue_loans(t).drop("student_id", "copy_id"), L.ISSUE_LOANS_SQL),
    ("return", lambda t: L.return_loans(t).drop("ts", "student_id", "copy_id"), L.RETURN_LOANS_SQL),
    ("logins", lambda t: L.classify_logins(t).drop("ts"), L.CLASSIFY_LOGINS_SQL),
]


@pytest.mark.parametrize("fn,sql", [c[1:] for c in CASES], ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_snapshot_jobs_match_sql(spark, request, which, fn, sql):
    path = request.getfixturevalue(which)
    assert_same(fn(read_tables(spark, path)), path, sql)


def rows(df):
    return [r.asDict() for r in df.collect()]


def _once(feed, kind):
    seen = {}
    for r in feed:
        if r["kind"] == kind:
            seen.setdefault(r["seq"], r)
    return sorted(seen.values(), key=lambda r: (r["ts"], r["seq"]))


@pytest.mark.parametrize("which", ["sf0001", "odd", "sf001"])
def test_payments_equal_serial_model(spark, request, which):
    path = request.getfixturevalue(which)
    t = read_tables(spark, path)
    got = {r["seq"]: r["success"] for r in L.settle_fines(t).collect()}
    studs = unique_index(rows(t.students), "university_id")
    owner = {l["transaction_id"]: l["student_id"] for l in rows(t.loans)}
    fines = {f["fine_id"]: dict(f) for f in rows(t.fines)}
    want = {}
    for r in _once(rows(t.api_requests), "PAY_FINE"):
        ok = False
        if not blank(r["user_name"]) and not blank(r["fine_id"]):
            payer = studs.get(trim(r["user_name"]))
            f = fines.get(r["fine_id"])
            if payer and f and owner.get(f["transaction_id"]) == payer["student_id"] and f["fine_status"] == "UNPAID":
                f["fine_status"] = "PAID"
                ok = True
        want[r["seq"]] = ok
    assert got == want


@pytest.mark.parametrize("which", ["sf0001", "odd", "sf001"])
def test_registrations_equal_serial_model(spark, request, which):
    path = request.getfixturevalue(which)
    t = read_tables(spark, path)
    got = {r["seq"]: r["status_code"] for r in L.register_students(t).collect()}
    ids = {s["university_id"] for s in rows(t.students)}
    emails = {s["email"] for s in rows(t.students)}
    codes = {d["department_code"] for d in rows(t.departments)}
    want = {}
    for r in _once(rows(t.api_requests), "REGISTER"):
        email = r["email"]
        ok_email = email is not None and email.count("@") == 1 and not email.startswith("@") and not email.endswith("@")
        invalid = (
            any(blank(r[c]) for c in ("university_id", "full_name", "email", "password_hash", "department_code"))
            or r["semester"] is None
            or not (4 <= len(r["university_id"] or "") <= 30)
            or len(r["full_name"] or "") > 150
            or not ok_email
            or not (1 <= r["semester"] <= 8)
        )
        if invalid:
            want[r["seq"]] = "INVALID_REQUEST"
        elif trim(r["department_code"]) not in codes:
            want[r["seq"]] = "DEPARTMENT_NOT_FOUND"
        elif trim(r["university_id"]) in ids or trim(email) in emails:
            want[r["seq"]] = "DUPLICATE"
        else:
            want[r["seq"]] = "REGISTERED"
            ids.add(trim(r["university_id"]))
            emails.add(trim(email))
    assert got == want


def test_role_changes_and_stamps(spark, odd):
    t = read_tables(spark, odd)
    changes = L.apply_role_changes(t)
    codes = {r["status_code"] for r in changes.collect()}
    assert codes <= {"UPDATED", "DENIED", "NOT_FOUND", "INVALID_REQUEST"}
    stamped = L.stamp_updates(t, changes)
    assert stamped.count() == t.students.count()
    last = {}
    for r in changes.filter("success").orderBy("ts", "seq").collect():
        last[r["university_id"]] = (r["new_role"], r["ts"])
    for r in stamped.collect():
        if r["university_id"] in last:
            assert (r["role"], r["updated_at"]) == last[r["university_id"]]


def test_refresh_overdue_is_idempotent(spark, sf001):
    t = read_tables(spark, sf001)
    once = L.refresh_overdue(t)
    assert once.count() == t.loans.count()
    again = L.refresh_overdue(t.with_table("loans", once.drop("changed")))
    assert again.filter("changed").count() == 0
    assert once.filter("changed").count() > 0


def test_fine_boundaries(spark):
    day = dt.timedelta(days=1)
    due = dt.datetime(2025, 3, 1)
    df = spark.createDataFrame(
        [(due, due), (due, due + dt.timedelta(microseconds=1)), (due, due + day), (due, due + day + dt.timedelta(hours=1)), (due, due - day)],
        "due timestamp, ts timestamp",
    )
    fines = [r[0] for r in df.select(L.fine_for(F.col("due"), F.col("ts"), L.DEFAULT_POLICY)).collect()]
    assert [str(f) for f in fines] == ["0.00", "20.00", "20.00", "40.00", "0.00"]


def test_request_audit_rows(spark, odd):
    t = read_tables(spark, odd)
    logins = {r["seq"]: r for r in L.classify_logins(t).collect()}
    for a in L.login_audit(L.classify_logins(t)).collect():
        o = logins[a["seq"]]
        assert o["status_code"] != "INVALID_REQUEST"
        assert a["actor_role"] == "Student" and a["endpoint"] == "/api/auth/login"
        assert a["action_status"] == ("SUCCESS" if o["success"] else "FAILED")
        assert a["failure_reason"] == o["reason"]
        assert (a["actor_university_id"] is None) == (o["reason"] == "Unknown university ID.")
    assert len([o for o in logins.values() if o["status_code"] != "INVALID_REQUEST"]) == L.login_audit(
        L.classify_logins(t)
    ).count()

    payments = L.settle_fines(t)
    for a in L.payment_audit(payments).collect():
        if a["action_status"] == "SUCCESS":
            assert a["failure_reason"] is None and a["actor_role"] != "Unknown"
        else:
            assert a["action_status"] == "FAILURE" and a["actor_role"] == "Unknown"
            assert a["failure_reason"] == "Fine not found or already paid"
    assert L.payment_audit(payments).count() == payments.filter(~F.col("invalid")).count()

    changes = L.apply_role_changes(t)
    codes = {r["seq"]: r["status_code"] for r in changes.collect()}
    for a in L.role_audit(changes).collect():
        assert codes[a["seq"]] in ("UPDATED", "NOT_FOUND")
        assert a["action_status"] == ("SUCCESS" if codes[a["seq"]] == "UPDATED" else "FAILURE")
        assert a["failure_reason"] == (None if codes[a["seq"]] == "UPDATED" else "User not found")
        assert a["endpoint"] == "/api/admin/roles"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_request_quota_matches_sql(spark, request, which):
    from circulo.operators import quota

    path = request.getfixturevalue(which)
    assert_same(quota.request_quota(read_tables(spark, path)), path, quota.REQUEST_QUOTA_SQL)


def test_an_id_of_two_students_is_no_target(spark, sf001):
    t = read_tables(spark, sf001)
    before = L.apply_role_changes(t)
    target = before.filter("success").first()["university_id"]
    twin = t.students.filter(F.col("university_id") == target).withColumn("student_id", F.lit("twin"))
    shared = t.with_table("students", t.students.unionByName(twin))
    after = L.apply_role_changes(shared).filter((F.col("university_id") == target) & (F.col("status_code") != "DENIED"))
    assert {r.status_code for r in after.collect()} <= {"NOT_FOUND", "INVALID_REQUEST"}
    roles = {r.role for r in L.stamp_updates(shared).filter(F.col("university_id") == target).collect()}
    assert roles == {twin.first()["role"]}
