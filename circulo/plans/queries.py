"""Every job as a function of ``(spark, path)``: read the tables under ``path``
and return the job's result DataFrame with its default parameters.

These are the entry points a scheduler or notebook calls; the operators they
wrap take a :class:`~circulo.sources.tables.Tables` bundle and parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from circulo.operators import (
    accounts,
    dashboard,
    evaluation,
    ledger,
    quality,
    quota,
    recommend,
    reports,
    requests,
    statements,
    stock,
)
from circulo.plans import jobs
from circulo.sources.storage import run_folder
from circulo.sources.tables import read_tables


def overdue_books(spark: SparkSession, path: str) -> DataFrame:
    """Every unreturned loan due before ``as_of``, whatever its stored status."""
    return reports.overdue_books(read_tables(spark, path))


def active_borrowers(spark: SparkSession, path: str) -> DataFrame:
    """Students holding at least one active loan, with the number held."""
    return reports.active_borrowers(read_tables(spark, path))


def daily_transaction_counts(spark: SparkSession, path: str) -> DataFrame:
    """Loans per UTC calendar date of creation; dates without loans are absent."""
    return reports.daily_transaction_counts(read_tables(spark, path))


def branch_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Available copies per branch; a branch without any shows 0."""
    return reports.branch_inventory(read_tables(spark, path))


def fines_by_status(spark: SparkSession, path: str) -> DataFrame:
    """Count and exact total of fines per status present."""
    return reports.fines_by_status(read_tables(spark, path))


def most_borrowed_books(spark: SparkSession, path: str) -> DataFrame:
    """All loans ever made per (title, author); books sharing both are merged."""
    return reports.most_borrowed_books(read_tables(spark, path))


# ---------------------------------------------------------------- dashboard


def circulation_summary(spark: SparkSession, path: str) -> DataFrame:
    """The six headline figures for the library, or for one branch's copies."""
    return dashboard.circulation_summary(read_tables(spark, path))


def circulation_summary_by_branch(spark: SparkSession, path: str) -> DataFrame:
    """The six headline figures for every branch at once; empty branches show zeros."""
    return dashboard.circulation_summary_by_branch(read_tables(spark, path))


def approx_circulation_summary(spark: SparkSession, path: str) -> DataFrame:
    """The headline figures with both distinct counts estimated by HLL sketches."""
    return dashboard.approx_circulation_summary(read_tables(spark, path))


def most_active_students(spark: SparkSession, path: str) -> DataFrame:
    """Students with the most loans ever made, grouped by name and university ID."""
    return dashboard.most_active_students(read_tables(spark, path))


def popular_books(spark: SparkSession, path: str) -> DataFrame:
    """Titles with the most loans ever made; books sharing title and author merge."""
    return dashboard.popular_books(read_tables(spark, path))


def peak_issue_hours(spark: SparkSession, path: str) -> DataFrame:
    """Calendar hours in which the most still-unreturned loans were issued."""
    return dashboard.peak_issue_hours(read_tables(spark, path))


def peak_issue_hours_of_day(spark: SparkSession, path: str) -> DataFrame:
    """Hours of the day, across all dates, in which the most still-unreturned loans were issued."""
    return dashboard.peak_issue_hours_of_day(read_tables(spark, path))


def fine_trends(spark: SparkSession, path: str) -> DataFrame:
    """Exact fine totals per assessment day for the latest days that have any."""
    return dashboard.fine_trends(read_tables(spark, path))


def department_loans(spark: SparkSession, path: str) -> DataFrame:
    """Departments whose students made the most loans."""
    return dashboard.department_loans(read_tables(spark, path))


def defaulters(spark: SparkSession, path: str) -> DataFrame:
    """Students holding the most active loans that are past due."""
    return dashboard.defaulters(read_tables(spark, path))


def recent_daily_activity(spark: SparkSession, path: str) -> DataFrame:
    """Per issue day in the look-back window: loans, still-open ones and returns."""
    return dashboard.recent_daily_activity(read_tables(spark, path))


def top_active_borrowers(spark: SparkSession, path: str) -> DataFrame:
    """Students holding the most active loans right now."""
    return dashboard.top_active_borrowers(read_tables(spark, path))


def fine_report(spark: SparkSession, path: str) -> DataFrame:
    """Every fine status with its total as display text and its count."""
    return dashboard.fine_report(read_tables(spark, path))


def analytics_dashboard(spark: SparkSession, path: str) -> DataFrame:
    """All nine dashboard lists as one long table, planned and run as one job."""
    return dashboard.analytics_dashboard(read_tables(spark, path))


def branch_analytics(spark: SparkSession, path: str) -> DataFrame:
    """Top borrowers and top titles of every branch, in one pass over the loans."""
    return dashboard.branch_analytics(read_tables(spark, path))


def department_list(spark: SparkSession, path: str) -> DataFrame:
    """Departments for selection, numbered by name."""
    return dashboard.department_list(read_tables(spark, path))


def recent_activity(spark: SparkSession, path: str) -> DataFrame:
    """Newest audit rows (limit clamped to 1-200), with the total number of log rows."""
    return dashboard.recent_activity(read_tables(spark, path))


# ---------------------------------------------------------------- accounts and recommendations


def borrowed_books(spark: SparkSession, path: str) -> DataFrame:
    """Every student's active loans, with the overdue flag and fine so far (whole days)."""
    return accounts.borrowed_books(read_tables(spark, path))


def borrow_allowance(spark: SparkSession, path: str) -> DataFrame:
    """Active loans held against the limit, with the list of them, for every student."""
    return accounts.borrow_allowance(read_tables(spark, path))


def loan_history(spark: SparkSession, path: str) -> DataFrame:
    """Every loan of every student, newest first, with the amount of its fine or 0."""
    return accounts.loan_history(read_tables(spark, path))


def student_fines(spark: SparkSession, path: str) -> DataFrame:
    """Every fine with its loan, copy and book, newest first per student."""
    return accounts.student_fines(read_tables(spark, path))


def outstanding_balance(spark: SparkSession, path: str) -> DataFrame:
    """Each student's total of fines not yet paid; part payments are not subtracted."""
    return accounts.outstanding_balance(read_tables(spark, path))


def latest_notifications(spark: SparkSession, path: str) -> DataFrame:
    """Each student's newest ``k`` notifications, read or unread."""
    return accounts.latest_notifications(read_tables(spark, path))


def category_affinity(spark: SparkSession, path: str) -> DataFrame:
    """How often each student borrowed from each (non-null) category."""
    return recommend.category_affinity(read_tables(spark, path))


def book_availability(spark: SparkSession, path: str) -> DataFrame:
    """Available copies per book across all branches (0 when none)."""
    return recommend.book_availability(read_tables(spark, path))


def book_popularity(spark: SparkSession, path: str) -> DataFrame:
    """All-time loans per book, cancelled ones included."""
    return recommend.book_popularity(read_tables(spark, path))


def recommendations(spark: SparkSession, path: str) -> DataFrame:
    """Top ``k`` available books per student by rule score, excluding books they hold."""
    return recommend.recommendations(read_tables(spark, path))


# ---------------------------------------------------------------- ledger jobs


def refresh_overdue(spark: SparkSession, path: str) -> DataFrame:
    """Loans with open ISSUED loans past due marked OVERDUE; ``changed`` flags them."""
    return ledger.refresh_overdue(read_tables(spark, path))


def issue_loans(spark: SparkSession, path: str) -> DataFrame:
    """Judge every issue scan against the snapshot alone, add the loans and mark their copies."""
    return jobs.issue_scanned_loans(read_tables(spark, path), run_folder(spark, "issue_loans"))


def return_loans(spark: SparkSession, path: str) -> DataFrame:
    """Judge every return scan against the snapshot alone, close the loans and free their copies."""
    return jobs.return_scanned_loans(read_tables(spark, path), run_folder(spark, "return_loans"))


def assess_fines(spark: SparkSession, path: str) -> DataFrame:
    """The fines table after the snapshot-judged returns assess their fines."""
    return ledger.assess_fines_for_returns(read_tables(spark, path))


def settle_fines(spark: SparkSession, path: str) -> DataFrame:
    """Decide fine payments in (ts, seq) order: a student pays their own unpaid fine once."""
    return jobs.process_fine_payments(read_tables(spark, path), run_folder(spark, "settle_fines"))


def register_students(spark: SparkSession, path: str) -> DataFrame:
    """Decide registrations in (ts, seq) order; IDs and e-mails must stay unique."""
    return jobs.process_registrations(read_tables(spark, path), run_folder(spark, "register_students"))


def apply_role_changes(spark: SparkSession, path: str) -> DataFrame:
    """Decide staff role changes; the actor's role is read before the batch."""
    return jobs.process_role_changes(read_tables(spark, path), run_folder(spark, "apply_role_changes"))


def classify_logins(spark: SparkSession, path: str) -> DataFrame:
    """Label every login attempt with its outcome, reason and role."""
    return ledger.classify_logins(read_tables(spark, path)).drop("ts")


def stamp_updates(spark: SparkSession, path: str) -> DataFrame:
    """Each student's role and update time after the last accepted role change."""
    return ledger.stamp_updates(read_tables(spark, path))


def request_quota(spark: SparkSession, path: str) -> DataFrame:
    """Admit or throttle every limited request."""
    return quota.request_quota(read_tables(spark, path))


def validate_requests(spark: SparkSession, path: str) -> DataFrame:
    """Every broken field rule in both request feeds, one row per (source, seq, rule)."""
    return requests.validate_requests(read_tables(spark, path))


# ---------------------------------------------------------------- end-to-end jobs


def process_scan_batch(spark: SparkSession, path: str) -> DataFrame:
    """Validate, decide in order and apply a batch of scans; write every changed table."""
    return jobs.process_scan_batch(read_tables(spark, path), run_folder(spark, "process_scan_batch"))


def process_registrations(spark: SparkSession, path: str) -> DataFrame:
    """Decide registrations and append the accepted students."""
    return jobs.process_registrations(read_tables(spark, path), run_folder(spark, "process_registrations"))


def process_logins(spark: SparkSession, path: str) -> DataFrame:
    """Classify login attempts and append their audit rows."""
    return jobs.process_logins(read_tables(spark, path), run_folder(spark, "process_logins"))


def process_fine_payments(spark: SparkSession, path: str) -> DataFrame:
    """Settle fine payments, record the payments and log every valid attempt."""
    return jobs.process_fine_payments(read_tables(spark, path), run_folder(spark, "process_fine_payments"))


def process_role_changes(spark: SparkSession, path: str) -> DataFrame:
    """Apply staff role changes, stamp update times and log them."""
    return jobs.process_role_changes(read_tables(spark, path), run_folder(spark, "process_role_changes"))


def nightly_maintenance(spark: SparkSession, path: str) -> DataFrame:
    """Refresh overdue loans, export a verified snapshot, then archive year-old logs."""
    return jobs.nightly_maintenance(read_tables(spark, path), run_folder(spark, "nightly_maintenance"))


def export_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Export every table to ``out_dir/snapshots/yyyyMMdd_HHmmss``, verify, then archive old logs."""
    return jobs.export_snapshot(read_tables(spark, path), run_folder(spark, "export_snapshot"))


def ingest_library_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Drop identical repeats, quarantine rule-breaking rows, write clean tables."""
    return jobs.ingest_library_snapshot(read_tables(spark, path, strict=True), run_folder(spark, "ingest_library_snapshot"))


def build_admin_dashboard(spark: SparkSession, path: str) -> DataFrame:
    """Compute the whole dashboard from one snapshot and store it keyed by as_of and branch."""
    return jobs.build_admin_dashboard(read_tables(spark, path), run_folder(spark, "build_admin_dashboard"))


def build_recommendations(spark: SparkSession, path: str) -> DataFrame:
    """Compute and store recommendations for every student."""
    return jobs.build_recommendations(read_tables(spark, path), run_folder(spark, "build_recommendations"))


def data_quality_audit(spark: SparkSession, path: str) -> DataFrame:
    """Run every check, store all violation rows, and summarise them."""
    return jobs.data_quality_audit(read_tables(spark, path), run_folder(spark, "data_quality_audit"))


def export_json(spark: SparkSession, path: str) -> DataFrame:
    """Write one fines statement JSON document per student as JSON lines."""
    return jobs.export_json(read_tables(spark, path), run_folder(spark, "export_json"))


# ---------------------------------------------------------------- quality and maintenance


def check_rows(spark: SparkSession, path: str) -> DataFrame:
    """Every (table, row, rule) broken among the eighteen named row rules."""
    return quality.check_rows(read_tables(spark, path))


def check_columns(spark: SparkSession, path: str) -> DataFrame:
    """Nulls in required columns and text longer than its declared length."""
    return quality.check_columns(read_tables(spark, path))


def check_unique(spark: SparkSession, path: str) -> DataFrame:
    """Values occurring more than once in key and unique columns; nulls never count."""
    return quality.check_unique(read_tables(spark, path))


def check_references(spark: SparkSession, path: str) -> DataFrame:
    """Rows whose non-null foreign key matches no row of the referenced table."""
    return quality.check_references(read_tables(spark, path))


def check_active_loans(spark: SparkSession, path: str) -> DataFrame:
    """Copies with two or more active loans; students with more than the limit."""
    return quality.check_active_loans(read_tables(spark, path))


def check_copy_status(spark: SparkSession, path: str) -> DataFrame:
    """Copies whose stored status contradicts their active loans."""
    return quality.check_copy_status(read_tables(spark, path))


def reconcile_fine_payments(spark: SparkSession, path: str) -> DataFrame:
    """Per fine: amount owed, payments received and the balance."""
    return quality.reconcile_fine_payments(read_tables(spark, path))


def check_ledger_permanence(spark: SparkSession, path: str) -> DataFrame:
    """The loans as given against the loans after the overdue refresh writes them."""
    t = read_tables(spark, path)
    return quality.check_ledger_permanence(t.loans, ledger.refresh_overdue(t).drop("changed"))


def archive_logs(spark: SparkSession, path: str) -> DataFrame:
    """Move log rows older than the retention period to the archive."""
    return jobs.archive_logs(read_tables(spark, path), run_folder(spark, "archive_logs"))


def backfill_columns(spark: SparkSession, path: str) -> DataFrame:
    """Values the current schema's defaults fill in: role 'Student', branch MAIN."""
    return jobs.backfill_columns(read_tables(spark, path), run_folder(spark, "backfill_columns"))


def cascade_changes(spark: SparkSession, path: str) -> DataFrame:
    """Apply the list of key renames and deletions in order and report what became of each."""
    return jobs.cascade_changes(read_tables(spark, path), run_folder(spark, "cascade_changes"))


def approx_daily_borrowers(spark: SparkSession, path: str) -> DataFrame:
    """Loans per issue date with the number of distinct borrowers estimated."""
    return dashboard.approx_daily_borrowers(read_tables(spark, path))


# ---------------------------------------------------------------- continuous jobs, run to the end of their feeds


def overdue_aging(spark: SparkSession, path: str) -> DataFrame:
    """Each student's active past-due loans bucketed by days late, with the fine owed if returned now."""
    return reports.overdue_aging(read_tables(spark, path))


def copy_turnover(spark: SparkSession, path: str) -> DataFrame:
    """Per copy: loans made, days spent on loan up to ``as_of``, and the latest issue."""
    return reports.copy_turnover(read_tables(spark, path))


def book_shortages(spark: SparkSession, path: str) -> DataFrame:
    """Books whose usable copies were all on loan at once: how often, how long, and whether still so."""
    return stock.book_shortages(read_tables(spark, path))


def branch_transfers(spark: SparkSession, path: str) -> DataFrame:
    """Copies handed out mostly at a branch other than their own, to suggest moving them there."""
    return stock.branch_transfers(read_tables(spark, path))


def also_borrowed(spark: SparkSession, path: str) -> DataFrame:
    """For every book, the books that most of its borrowers borrowed as well."""
    return stock.also_borrowed(read_tables(spark, path))


def build_circulation_history(spark: SparkSession, path: str) -> DataFrame:
    """Write each branch's daily history of loans issued, returned, open and overdue."""
    return jobs.build_circulation_history(read_tables(spark, path), run_folder(spark, "circulation_history"))


def publish_student_accounts(spark: SparkSession, path: str, university_id: str | None = None) -> DataFrame:
    """Write all that the account screens show as JSON items; with a university ID, only compute that student's."""
    t = read_tables(spark, path)
    if university_id is not None:
        return statements.account_items(t.for_student(university_id))
    return statements.publish_accounts(t, run_folder(spark, "student_accounts"))


def incremental_backup(spark: SparkSession, path: str) -> DataFrame:
    """Back up every table before and after the list of key changes, the second time only what changed; restore and verify both."""
    return jobs.incremental_backup(read_tables(spark, path), run_folder(spark, "incremental_backup"))


def publish_research_loans(spark: SparkSession, path: str) -> DataFrame:
    """Write the loan history without personal data, every borrower in a group of at least five."""
    return jobs.publish_research_loans(read_tables(spark, path), run_folder(spark, "research_loans"))


def evaluate_recommendations(spark: SparkSession, path: str) -> DataFrame:
    """How many of the books that students went on to borrow were on their list before, and on a list of popular books."""
    return evaluation.evaluate_recommendations(read_tables(spark, path))
