import json
import tempfile

import pytest
from pyspark.sql import functions as F

from circulo.operators import ledger
from circulo.plans import jobs
from circulo.sources.tables import read_tables
from tests.oracle import rows_of_spark


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_nightly_rerun_is_a_no_op(spark, sf0001):
    t = read_tables(spark, sf0001)
    out = fresh()
    first = jobs.nightly_maintenance(t, out).first()
    assert first["tables_exported"] == 10
    distinct_logs = t.activity_logs.select("activity_log_id").distinct().count()
    assert first["logs_archived"] + first["logs_live"] == distinct_logs
    again = t.with_table("loans", spark.read.parquet(f"{out}/tables/loans")).with_table(
        "activity_logs", spark.read.parquet(f"{out}/tables/activity_logs")
    )
    second = jobs.nightly_maintenance(again, out).first()
    assert second["loans_marked_overdue"] == 0 and second["logs_archived"] == 0
    assert second["logs_live"] == first["logs_live"]
    archive = spark.read.parquet(f"{out}/archive/activity_logs_archive")
    assert archive.count() == first["logs_archived"]


def test_ingest_accounts_for_every_row(spark, odd):
    t = read_tables(spark, odd)
    out = fresh()
    report = jobs.ingest_library_snapshot(t, out).collect()
    assert len(report) == 10
    for r in report:
        assert r["rows_read"] == r["repeats_dropped"] + r["rows_quarantined"] + r["rows_written"]
    logs = [r for r in report if r["table_name"] == "activity_logs"][0]
    assert logs["repeats_dropped"] > 0


def test_registrations_keep_keys_unique(spark, odd):
    t = read_tables(spark, odd)
    out = fresh()
    outcomes = jobs.process_registrations(t, out)
    students = spark.read.parquet(f"{out}/tables/students")
    added = outcomes.filter("success").count()
    assert students.count() == t.students.count() + added
    new = students.join(t.students.select("student_id"), "student_id", "left_anti")
    for col in ("university_id", "email"):
        dup = students.groupBy(col).count().filter("count > 1").join(new.select(col), col, "left_semi")
        assert dup.count() == 0


def test_payments_change_only_unpaid_fines(spark, odd):
    t = read_tables(spark, odd)
    out = fresh()
    outcomes = jobs.process_fine_payments(t, out)
    fines = spark.read.parquet(f"{out}/tables/fines")
    before = {r["fine_id"]: r["fine_status"] for r in t.fines.collect()}
    paid = {r["fine_id"] for r in outcomes.filter("success").collect()}
    for r in fines.collect():
        if r["fine_id"] in paid:
            assert before[r["fine_id"]] == "UNPAID" and r["fine_status"] == "PAID"
        else:
            assert r["fine_status"] == before[r["fine_id"]]
    assert spark.read.parquet(f"{out}/tables/fine_payments").count() == t.fine_payments.count() + len(paid)


def test_role_changes_only_touch_targets(spark, odd):
    t = read_tables(spark, odd)
    out = fresh()
    outcomes = jobs.process_role_changes(t, out)
    students = spark.read.parquet(f"{out}/tables/students")
    targets = {r["university_id"] for r in outcomes.filter("success").collect()}
    cols = [c for c in t.students.columns if c not in ("role", "updated_at")]
    assert rows_of_spark(students.select(*cols)) == rows_of_spark(t.students.select(*cols))
    before = {r["student_id"]: r for r in t.students.collect()}
    changed = {r["university_id"] for r in students.collect() if tuple(r) != tuple(before[r["student_id"]])}
    assert changed <= targets


def test_admin_dashboard_starts_with_summary(spark, sf001):
    t = read_tables(spark, sf001)
    rows = jobs.build_admin_dashboard(t, fresh()).filter(F.col("section") == "summary").orderBy("position").collect()
    assert [r["label"] for r in rows] == [
        "total_issued_books",
        "overdue_books",
        "active_borrowers",
        "active_inventory",
        "outstanding_fines",
        "fine_collection_total",
    ]


def test_second_ingest_only_quarantines_broken_references(spark, odd):
    first_out, second_out = fresh(), fresh()
    jobs.ingest_library_snapshot(read_tables(spark, odd), first_out)
    clean = read_tables(spark, f"{first_out}/tables")
    report = jobs.ingest_library_snapshot(clean, second_out).collect()
    for r in report:
        assert r["repeats_dropped"] == 0
        assert r["rows_read"] == r["rows_quarantined"] + r["rows_written"]
        if r["rows_quarantined"]:
            rules = spark.read.parquet(f"{second_out}/quarantine/{r['table_name']}").select(F.explode("rules")).collect()
            assert all(x[0].endswith("_reference") for x in rules), r["table_name"]


def test_snapshot_issues_add_loans_and_mark_copies(spark, odd, tmp_path):
    t, out = read_tables(spark, odd), str(tmp_path / "issues")
    issued = {r.transaction_id: r for r in jobs.issue_scanned_loans(t, out).filter("success").collect()}
    loans = spark.read.parquet(f"{out}/tables/loans")
    new = {r.transaction_id: r for r in loans.filter("transaction_id in ({})".format(",".join(map(repr, issued)))).collect()}
    assert issued and loans.count() == t.loans.count() + len(issued)
    assert all((new[i].issued_at, new[i].due_at) == (r.issued_at, r.due_at) for i, r in issued.items())
    status = {r.copy_id: r.copy_status for r in spark.read.parquet(f"{out}/tables/book_copies").collect()}
    before = {r.copy_id: r.copy_status for r in t.book_copies.collect()}
    lent = {r.copy_id for r in new.values()}
    assert status == {c: "ISSUED" if c in lent else s for c, s in before.items()}


def test_snapshot_returns_close_loans_and_free_copies(spark, odd, tmp_path):
    t, out = read_tables(spark, odd), str(tmp_path / "returns")
    returned: dict = {}
    for r in jobs.return_scanned_loans(t, out).filter("success").collect():
        returned[r.transaction_id] = max(r.returned_at, returned.get(r.transaction_id, r.returned_at))
    loans = spark.read.parquet(f"{out}/tables/loans").collect()
    assert returned and len(loans) == t.loans.count()
    closed = [r for r in loans if r.transaction_id in returned]
    assert all((r.transaction_status, r.returned_at) == ("RETURNED", returned[r.transaction_id]) for r in closed)
    status = {r.copy_id: r.copy_status for r in spark.read.parquet(f"{out}/tables/book_copies").collect()}
    assert all(status.get(r.copy_id, "AVAILABLE") == "AVAILABLE" for r in closed)


def test_late_returns_update_fines_but_keep_their_id_and_payment_time(spark):
    day = F.to_timestamp(F.lit("2025-01-02"))
    fines = spark.sql(
        """SELECT 'f1' AS fine_id, 'l1' AS transaction_id, CAST(20 AS DECIMAL(10,2)) AS amount, 'PAID' AS fine_status,
        TIMESTAMP '2024-12-01' AS assessed_at, TIMESTAMP '2024-12-05' AS paid_at"""
    )
    returns = spark.createDataFrame([(1, "l1", 40), (2, "l2", 60), (3, "l3", 0)], "seq long, transaction_id string, fine int")
    returns = returns.select("*", F.lit(True).alias("success"), F.col("fine").cast("decimal(10,2)").alias("fine_amount"), day.alias("ts"))
    found = {r.transaction_id: r for r in ledger.assess_fines(fines, returns.withColumn("returned_at", day)).collect()}
    assert set(found) == {"l1", "l2"} and all(r.fine_status == "UNPAID" for r in found.values())
    assert (found["l1"].fine_id, int(found["l1"].amount), found["l1"].paid_at.day) == ("f1", 40, 5)
    assert found["l2"].fine_id and found["l2"].paid_at is None
