"""End-to-end jobs: decide, write the changed tables, and report.

Every job reads the current tables, writes what it changes under ``out_dir``
as new folders (inputs are never rewritten), and returns its outcome rows read
back from what it wrote. Rows it creates carry ids derived from the request,
so a retried job writes identical files.

Layout under ``out_dir``: ``outcomes/`` holds the job's result; ``tables/NAME``
holds full new versions of tables the job changed; ``appended/NAME`` holds the
rows a job adds to an append-only table (notifications, audit log).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from circulo.functions.common import is_held, timestamp
from circulo.operators import dashboard, key_changes, ledger, maintenance, quality, recommend, research, stock
from circulo.operators.replay import OUTCOME_COLUMNS, replay_outcomes
from circulo.plans import backup
from circulo.policy import DEFAULT_POLICY, Policy
from circulo.sources.schemas import BOOK_COPIES, FINE_PAYMENTS, FINES, LEDGER_TABLES, LOANS, STUDENTS
from circulo.sources.storage import Scratch, materialize
from circulo.sources.tables import Tables


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- scans


def _loans_after(t: Tables, issues: DataFrame | None = None, returns: DataFrame | None = None) -> DataFrame:
    """The loans plus one per successful issue, with returned ones closed.

    ``issues`` holds ``transaction_id``, ``student_id``, ``copy_id``, ``issued_at`` and
    ``due_at``; ``returns`` holds ``transaction_id`` and ``returned_at``. A return may
    close a loan issued in the same batch; of several returns of a loan the latest counts.
    """
    loans = t.loans.select(*LOANS.fieldNames())
    if issues is not None:
        new = issues.select(
            "transaction_id",
            "student_id",
            "copy_id",
            F.lit("ISSUE").alias("transaction_type"),
            F.lit("ISSUED").alias("transaction_status"),
            "issued_at",
            "due_at",
            F.lit(None).cast("timestamp").alias("returned_at"),
            F.col("issued_at").alias("created_at"),
        )
        loans = loans.unionByName(new)
    if returns is None:
        return loans
    closed = returns.groupBy("transaction_id").agg(F.max("returned_at").alias("closed_at"))
    is_closed = F.col("closed_at").isNotNull()
    new_values = {
        "transaction_type": F.when(is_closed, F.lit("RETURN")).otherwise(F.col("transaction_type")),
        "transaction_status": F.when(is_closed, F.lit("RETURNED")).otherwise(F.col("transaction_status")),
        "returned_at": F.coalesce("closed_at", "returned_at"),
    }
    joined = loans.join(closed, "transaction_id", "left")
    return joined.withColumns(new_values).select(*LOANS.fieldNames())


def _copies_after(t: Tables, events: DataFrame) -> DataFrame:
    """The copies with the status that their last successful scan gives them.

    ``events`` holds ``copy_id``, ``ts``, ``seq`` and ``action`` of successful scans.
    """
    last = events.groupBy("copy_id").agg(F.max(F.struct("ts", "seq", "action")).alias("last"))
    status = F.when(F.col("last.action") == "ISSUE", F.lit("ISSUED")).otherwise(F.lit("AVAILABLE"))
    new_values = {
        "copy_status": F.when(F.col("last").isNotNull(), status).otherwise(F.col("copy_status")),
        "updated_at": F.coalesce("last.ts", "updated_at"),
    }
    return t.book_copies.join(last, "copy_id", "left").withColumns(new_values).select(*BOOK_COPIES.fieldNames())


def issue_scanned_loans(t: Tables, out_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Judge issue scans against the snapshot alone; append the loans and mark the copies ISSUED.

    Every accepted scan adds its loan, even where two accepted scans name one copy;
    ``check_active_loans`` lists such copies. ``process_scan_batch`` decides scans in order instead.
    """
    outcomes = _write(ledger.issue_loans(t, policy), f"{out_dir}/outcomes")
    issued = outcomes.filter("success")
    _write(_loans_after(t, issues=issued), f"{out_dir}/tables/loans")
    events = issued.select("copy_id", F.col("issued_at").alias("ts"), "seq", F.lit("ISSUE").alias("action"))
    _write(_copies_after(t, events), f"{out_dir}/tables/book_copies")
    return outcomes.drop("student_id", "copy_id")


def return_scanned_loans(t: Tables, out_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Judge return scans against the snapshot alone; close the loans and free the copies."""
    outcomes = _write(ledger.return_loans(t, policy), f"{out_dir}/outcomes")
    returned = outcomes.filter("success")
    _write(_loans_after(t, returns=returned), f"{out_dir}/tables/loans")
    events = returned.select("copy_id", "ts", "seq", F.lit("RETURN").alias("action"))
    _write(_copies_after(t, events), f"{out_dir}/tables/book_copies")
    return outcomes.drop("ts", "student_id", "copy_id")


def apply_scan_outcomes(t: Tables, outcomes: DataFrame, policy: Policy = DEFAULT_POLICY) -> dict[str, DataFrame]:
    """The tables after applying decided scan outcomes in order.

    New loans come from successful issues; successful returns close their
    loan (which may itself be new); each copy takes the status of its last
    successful scan; late returns upsert fines; open ISSUED loans past due at
    the last valid scan's time become OVERDUE. Notifications and audit rows
    are returned as appended rows.
    """
    ok = F.col("success")
    issues = outcomes.filter(ok & (F.col("action") == "ISSUE")).withColumn("issued_at", F.col("ts"))
    returns = outcomes.filter(ok & (F.col("action") == "RETURN")).withColumn("returned_at", F.col("ts"))
    loans = _loans_after(t, issues, returns)
    last_ts = outcomes.filter(F.col("status_code") != "INVALID_REQUEST").agg(F.max("ts")).first()[0]
    if last_ts is not None:
        overdue = F.col("returned_at").isNull() & (F.col("transaction_status") == "ISSUED") & (
            F.col("due_at") < F.lit(last_ts)
        )
        loans = loans.withColumn(
            "transaction_status", F.when(overdue, F.lit("OVERDUE")).otherwise(F.col("transaction_status"))
        )

    copies = _copies_after(t, outcomes.filter(ok))
    fines = ledger.assess_fines(t.fines, outcomes.filter(F.col("action") == "RETURN")).select(*FINES.fieldNames())
    notifications = ledger.derive_notifications(outcomes).drop("seq")
    audit = ledger.audit_rows_to_log(ledger.scan_audit(outcomes))
    return {
        "loans": loans,
        "book_copies": copies,
        "fines": fines,
        "notifications": notifications,
        "activity_logs": audit,
    }


def process_scan_batch(t: Tables, out_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Validate, decide in order and apply a batch of scans; write every changed table."""
    outcomes, rounds = replay_outcomes(t, policy)
    outcomes = _write(outcomes.withColumn("rounds", F.lit(rounds)), f"{out_dir}/outcomes")
    changed = apply_scan_outcomes(t, outcomes, policy)
    for name in ("loans", "book_copies", "fines"):
        _write(changed[name], f"{out_dir}/tables/{name}")
    for name in ("notifications", "activity_logs"):
        _write(changed[name], f"{out_dir}/appended/{name}")
    return outcomes.select(*OUTCOME_COLUMNS)


# ---------------------------------------------------------------- API requests


def process_registrations(t: Tables, out_dir: str) -> DataFrame:
    """Decide registrations and append the accepted students."""
    outcomes = _write(ledger.register_students(t), f"{out_dir}/outcomes")
    students = t.students.select(*STUDENTS.fieldNames()).unionByName(ledger.new_students(outcomes))
    _write(students, f"{out_dir}/tables/students")
    return outcomes.select("seq", "university_id", "status_code", "success")


def process_logins(t: Tables, out_dir: str) -> DataFrame:
    """Classify login attempts and append their audit rows."""
    outcomes = _write(ledger.classify_logins(t), f"{out_dir}/outcomes")
    _write(ledger.audit_rows_to_log(ledger.login_audit(outcomes)), f"{out_dir}/appended/activity_logs")
    return outcomes.select("seq", "university_id", "status_code", "success", "reason", "role")


def process_fine_payments(t: Tables, out_dir: str) -> DataFrame:
    """Settle fine payments, record the payments and log every valid attempt."""
    payments = _write(ledger.settle_fines(t), f"{out_dir}/outcomes")
    _write(ledger.paid_fines(t.fines, payments), f"{out_dir}/tables/fines")
    made = t.fine_payments.select(*FINE_PAYMENTS.fieldNames()).unionByName(ledger.payment_rows(payments))
    _write(made, f"{out_dir}/tables/fine_payments")
    _write(ledger.audit_rows_to_log(ledger.payment_audit(payments)), f"{out_dir}/appended/activity_logs")
    return payments.select("seq", "fine_id", "success")


def process_role_changes(t: Tables, out_dir: str) -> DataFrame:
    """Apply staff role changes, stamp update times and log them."""
    changes = _write(ledger.apply_role_changes(t), f"{out_dir}/outcomes")
    stamped = ledger.stamp_updates(t, changes).select("student_id", F.col("role").alias("new_role"), F.col("updated_at").alias("new_updated_at"))
    students = t.students.join(stamped, "student_id", "left").select(
        *[
            F.col("new_role").alias(c) if c == "role" else F.col("new_updated_at").alias(c) if c == "updated_at" else F.col(c)
            for c in STUDENTS.fieldNames()
        ]
    )
    _write(students, f"{out_dir}/tables/students")
    _write(ledger.audit_rows_to_log(ledger.role_audit(changes)), f"{out_dir}/appended/activity_logs")
    return changes.select("seq", "university_id", "status_code", "success")


# ---------------------------------------------------------------- maintenance


class ExportFailed(RuntimeError):
    """A table read back from an export did not match what was written."""


def export_snapshot(
    t: Tables,
    out_dir: str,
    run_time: datetime | str | None = None,
    archive_after: bool = True,
) -> DataFrame:
    """Export every table to ``out_dir/snapshots/yyyyMMdd_HHmmss``, verify, then archive old logs."""
    folder = f"{out_dir}/snapshots/{maintenance.snapshot_folder_name(run_time)}"
    spark = t.spark
    rows = []
    for name in LEDGER_TABLES:
        df = t.get(name)
        # Counted while it is written, so that the table is read once.
        seen = Observation()
        df.observe(seen, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(f"{folder}/{name}")
        written = seen.get["n"]
        read_back = spark.read.parquet(f"{folder}/{name}").count()
        rows.append((name, folder, written, read_back))
    report = spark.createDataFrame(rows, "table_name string, folder string, rows_written long, rows_read_back long")
    if any(w != r for _, _, w, r in rows):
        raise ExportFailed(f"export to {folder} did not verify: {rows}")
    if archive_after:
        archive_old_logs(t, out_dir, run_time)
    return report


def _existing_archive(t: Tables, out_dir: str) -> DataFrame | None:
    path = f"{out_dir}/archive/activity_logs_archive"
    try:
        return t.spark.read.parquet(path)
    except AnalysisException:
        return None


def archive_old_logs(t: Tables, out_dir: str, run_time: datetime | str | None = None) -> tuple[int, int]:
    """Append year-old logs to the archive and write the live log; returns (archived, live)."""
    archive = _existing_archive(t, out_dir)
    _, new, live = maintenance.archive_logs(t, run_time, archive)
    new = materialize(new, "archive")
    archived = new.count()
    new.write.mode("append").parquet(f"{out_dir}/archive/activity_logs_archive")
    live = materialize(live, "live_logs")
    live.write.mode("overwrite").parquet(f"{out_dir}/tables/activity_logs")
    return archived, live.count()


def archive_logs(t: Tables, out_dir: str, run_time: datetime | str | None = None) -> DataFrame:
    """Move year-old logs to the archive, write the live log without them, and return the archive."""
    archive_old_logs(t, out_dir, run_time)
    return t.spark.read.parquet(f"{out_dir}/archive/activity_logs_archive")


def backfill_columns(t: Tables, out_dir: str) -> DataFrame:
    """Write students and copies with the schema's defaults filled in; return the changed values."""
    changes = _write(maintenance.backfill_columns(t), f"{out_dir}/outcomes")
    for name, table in zip(("students", "book_copies"), maintenance.backfilled_tables(t), strict=True):
        _write(table, f"{out_dir}/tables/{name}")
    return changes


def cascade_changes(t: Tables, out_dir: str) -> DataFrame:
    """Write every keyed table after the list of key changes; return the outcome of each change."""
    scratch = Scratch(t.spark, "key-changes")
    decided = key_changes.decide_changes(t, t.key_changes, scratch)
    for name, table in key_changes.changed_tables(t, decided).items():
        _write(table, f"{out_dir}/tables/{name}")
    return _write(decided.select("seq", "table_name", "action", "old_key", "new_key", "outcome"), f"{out_dir}/outcomes")


def incremental_backup(t: Tables, out_dir: str) -> DataFrame:
    """Back up all tables, apply the list of key changes, back up what that changed, and verify both backups."""
    folder = f"{out_dir}/backups"
    before = {name: t.get(name) for name in LEDGER_TABLES}
    log = t.activity_logs.dropDuplicates(["activity_log_id"])  # deliveries may repeat
    before["activity_logs"] = materialize(log, "backup")
    report = backup.back_up(before, folder, 1)
    cascade_changes(t, out_dir)
    after = {name: t.spark.read.parquet(f"{out_dir}/tables/{name}") for name in key_changes.KEYED_TABLES}
    after["activity_logs"] = before["activity_logs"]
    report += backup.back_up(after, folder, 2)
    for number, tables in enumerate((before, after), 1):
        backup.verify(tables, folder, number)
    return t.spark.createDataFrame(report, backup.REPORT)


def publish_research_loans(t: Tables, out_dir: str, k: int = 5, secret: str | None = None) -> DataFrame:
    """Write the loan history without personal data, once every group in it is known to hold ``k`` borrowers."""
    rows = materialize(research.anonymous_loans(t, k, secret), "research_loans")
    research.check_groups(rows, k)
    return _write(rows, f"{out_dir}/published/research_loans")


def build_circulation_history(t: Tables, out_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Compute and store what every branch issued, got back and had open on each day."""
    return _write(stock.circulation_history(t, as_of), f"{out_dir}/tables/circulation_history")


def nightly_maintenance(t: Tables, out_dir: str, run_time: datetime | str | None = None) -> DataFrame:
    """Refresh overdue loans, export a verified snapshot, then archive year-old logs.

    ``out_dir/tables`` receives the refreshed loans and the live log; running
    again on those tables with the same ``run_time`` marks and archives nothing.
    """
    refreshed = materialize(ledger.refresh_overdue(t, run_time), "refresh")
    marked = refreshed.filter("changed").count()
    loans = refreshed.drop("changed")
    current = t.with_table("loans", loans)
    export_snapshot(current, out_dir, run_time, archive_after=False)
    loans.write.mode("overwrite").parquet(f"{out_dir}/tables/loans")
    archived, live = archive_old_logs(current, out_dir, run_time)
    return t.spark.createDataFrame(
        [(marked, len(LEDGER_TABLES), archived, live)],
        "loans_marked_overdue long, tables_exported long, logs_archived long, logs_live long",
    )


def ingest_library_snapshot(t: Tables, out_dir: str) -> DataFrame:
    """Drop identical repeats, quarantine rule-breaking rows, write clean tables.

    Rows are quarantined by key, with every rule that ``check_rows``,
    ``check_columns`` and ``check_references`` report for them. Repeated
    values in unique columns are written as a report; their rows are kept.
    """
    spark = t.spark
    deduped = {name: materialize(t.get(name).dropDuplicates(), "ingest") for name in LEDGER_TABLES}
    clean_input = t
    for name, df in deduped.items():
        clean_input = clean_input.with_table(name, df)
    problems = (
        quality.check_rows(clean_input).select("table_name", "row_key", "rule")
        .unionByName(
            quality.check_columns(clean_input).select(
                "table_name", "row_key", F.concat_ws(".", "column_name", "rule").alias("rule")
            )
        )
        .unionByName(
            quality.check_references(clean_input).select(
                "table_name", "row_key", F.concat(F.col("column_name"), F.lit("_reference")).alias("rule")
            )
        )
        .groupBy("table_name", "row_key")
        .agg(F.sort_array(F.collect_set("rule")).alias("rules"))
    )
    problems = materialize(problems, "ingest")
    _write(quality.check_unique(clean_input), f"{out_dir}/reports/unique_repeats")
    rows = []
    for name, df in deduped.items():
        key = LEDGER_TABLES[name].fieldNames()[0]
        mine = problems.filter(F.col("table_name") == name).select(F.col("row_key").alias("__key"), "rules")
        flagged = df.join(mine, df[key].eqNullSafe(mine["__key"]), "left")
        quarantined = flagged.filter(F.col("rules").isNotNull()).drop("__key")
        clean = flagged.filter(F.col("rules").isNull()).select(*df.columns)
        q = _write(quarantined, f"{out_dir}/quarantine/{name}")
        c = _write(clean, f"{out_dir}/tables/{name}")
        read = t.get(name).count()
        rows.append((name, read, read - df.count(), q.count(), c.count()))
    return spark.createDataFrame(
        rows, "table_name string, rows_read long, repeats_dropped long, rows_quarantined long, rows_written long"
    )


# ---------------------------------------------------------------- stored reports


def build_admin_dashboard(
    t: Tables, out_dir: str, as_of: datetime | str | None = None, branch_code: str | None = None
) -> DataFrame:
    """Compute the whole dashboard from one snapshot and store it keyed by as_of and branch."""
    rows = dashboard.admin_dashboard(t, as_of, branch_code)
    stored = rows.select(
        "*",
        timestamp(as_of).alias("as_of"),
        F.lit((branch_code or "").strip() or None).cast("string").alias("branch_code"),
    )
    written = _write(stored, f"{out_dir}/admin_dashboard")
    return written.select("section", "position", "label", "detail", "value")


def build_recommendations(t: Tables, out_dir: str, k: int = DEFAULT_POLICY.list_size) -> DataFrame:
    """Compute and store recommendations for every student."""
    return _write(recommend.recommendations(t, k), f"{out_dir}/recommendations")


def data_quality_audit(t: Tables, out_dir: str) -> DataFrame:
    """Run every check, store all violation rows, and summarise them."""
    violations = _write(quality.quality_violations(t), f"{out_dir}/violations")
    return quality.summarize_violations(violations)


def export_json(t: Tables, out_dir: str) -> DataFrame:
    """Write one fines statement JSON document per student as JSON lines."""
    docs = materialize(maintenance.fines_statements(t), "statements")
    docs.select(F.col("document").alias("value")).write.text(f"{out_dir}/fines_statements")
    return docs


def check_scan_batch_state(t: Tables, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """After :func:`process_scan_batch`: new loans breaking the one-loan-per-copy or
    borrowing-limit rules, and loans that vanished from the written table."""
    written = t.spark.read.parquet(f"{out_dir}/tables/loans")
    new = written.join(t.loans.select("transaction_id"), "transaction_id", "left_anti").filter(is_held())
    after = t.with_table("loans", written)
    broken = quality.check_active_loans(after).join(
        new.select(F.col("copy_id").alias("id")).unionByName(new.select(F.col("student_id").alias("id"))).distinct(),
        "id",
        "left_semi",
    )
    return broken, quality.check_ledger_permanence(t.loans, written)
