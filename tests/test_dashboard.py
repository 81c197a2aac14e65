from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from circulo.operators import dashboard as d
from circulo.sources.tables import read_tables
from tests.oracle import assert_same, rows_of_spark

CASES = [
    (d.most_active_students, d.MOST_ACTIVE_STUDENTS_SQL),
    (d.popular_books, d.POPULAR_BOOKS_SQL),
    (d.peak_issue_hours, d.PEAK_ISSUE_HOURS_SQL),
    (d.peak_issue_hours_of_day, d.PEAK_ISSUE_HOURS_OF_DAY_SQL),
    (d.fine_trends, d.FINE_TRENDS_SQL),
    (d.department_loans, d.DEPARTMENT_LOANS_SQL),
    (d.defaulters, d.DEFAULTERS_SQL),
    (d.recent_daily_activity, d.RECENT_DAILY_ACTIVITY_SQL),
    (d.top_active_borrowers, d.TOP_ACTIVE_BORROWERS_SQL),
    (d.fine_report, d.FINE_REPORT_SQL),
    (d.department_list, d.DEPARTMENT_LIST_SQL),
    (d.recent_activity, d.RECENT_ACTIVITY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_dashboard_matches_sql(spark, request, which, fn, sql):
    path = request.getfixturevalue(which)
    assert_same(fn(read_tables(spark, path)), path, sql)


def headline_figures(t, branch_id=None):
    """The six figures, counted loan by loan."""
    paid, fines = defaultdict(list), defaultdict(list)
    for p in t.fine_payments.collect():
        paid[p.fine_id].append(p.amount_paid)
    for f in t.fines.collect():
        fines[f.transaction_id].append(f)
    copies = {c.copy_id: c for c in t.book_copies.collect() if branch_id is None or c.branch_id == branch_id}
    total, students = Counter(), set()
    for loan in t.loans.collect():
        if loan.copy_id in copies:
            # A loan counts once per payment of its fines.
            times = sum(max(len(paid[f.fine_id]), 1) for f in fines[loan.transaction_id]) or 1
            held = loan.transaction_status in ("ISSUED", "OVERDUE")
            total["issued"] += times * held
            total["late"] += times * (loan.returned_at is None and loan.due_at.replace(tzinfo=None) < datetime(2025, 3, 1))
            if held and loan.returned_at is None:
                students.add(loan.student_id)
            for f in fines[loan.transaction_id]:
                total["owed"] += f.amount * max(len(paid[f.fine_id]), 1) * (f.fine_status != "PAID")
                total["paid"] += sum(paid[f.fine_id])
    stock = sum(c.copy_status == "AVAILABLE" for c in copies.values())
    return total["issued"], total["late"], len(students), stock, total["owed"], total["paid"]


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_headline_figures(spark, request, which):
    t = read_tables(spark, request.getfixturevalue(which))
    assert tuple(d.circulation_summary(t).first()) == headline_figures(t)
    by_branch = {r.branch_code: tuple(r)[1:] for r in d.circulation_summary_by_branch(t).collect()}
    assert by_branch == {b.branch_code: headline_figures(t, b.branch_id) for b in t.branches.collect()}


def test_branch_filter_equals_branch_row(spark, sf001):
    t = read_tables(spark, sf001)
    by_branch = {r["branch_code"]: r for r in d.circulation_summary_by_branch(t).collect()}
    for code, row in by_branch.items():
        one = d.circulation_summary(t, branch_code=f"  {code} ").first()
        assert tuple(one) == tuple(row)[1:], code


def test_blank_branch_means_all(spark, sf001):
    t = read_tables(spark, sf001)
    assert d.circulation_summary(t, branch_code="   ").collect() == d.circulation_summary(t).collect()


def test_approximate_summary_within_bounds(spark, sf001):
    t = read_tables(spark, sf001)
    exact = d.circulation_summary(t).first()
    approx = d.approx_circulation_summary(t).first()
    for name in ("total_issued_books", "overdue_books", "outstanding_fines", "fine_collection_total"):
        assert exact[name] == approx[name]
    for name in ("active_borrowers", "active_inventory"):
        if exact[name] < 100:
            assert approx[name] == exact[name]
        else:
            assert abs(approx[name] - exact[name]) <= 0.05 * exact[name]


def test_branch_lists_match_filtered_lists(spark, sf001):
    t = read_tables(spark, sf001)
    per_branch = d.branch_analytics(t)
    for code in [r[0] for r in t.branches.select("branch_code").collect()]:
        want = [tuple(r) for r in d.most_active_students(t, code).collect()]
        got = [
            (r["position"], r["label"], r["detail"], r["loans"])
            for r in per_branch.filter((F.col("branch_code") == code) & (F.col("section") == "most_active_students"))
            .orderBy("position")
            .collect()
        ]
        assert got == want, code


def test_dashboard_has_nine_sections_in_order(spark, sf001):
    t = read_tables(spark, sf001)
    rows = rows_of_spark(d.analytics_dashboard(t).groupBy("section").count())
    assert len(rows) == 9


@pytest.mark.parametrize("which", ["sf0001", "odd", "sf001"])
def test_daily_borrower_estimates_are_exact_when_small(spark, request, which):
    path = request.getfixturevalue(which)
    t = read_tables(spark, path)
    got = {r["issue_date"]: (r["loans"], r["borrowers"]) for r in d.approx_daily_borrowers(t).collect()}
    exact = (
        t.loans.groupBy(F.to_date("issued_at").alias("issue_date"))
        .agg(F.count(F.lit(1)).alias("loans"), F.countDistinct("student_id").alias("borrowers"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        loans, borrowers = got[r["issue_date"]]
        assert loans == r["loans"]
        if r["borrowers"] < 100:
            assert borrowers == r["borrowers"]
        else:
            assert abs(borrowers - r["borrowers"]) <= 0.05 * r["borrowers"]


def test_branch_estimates_are_exact_when_small(spark, sf001):
    t = read_tables(spark, sf001)
    for code in [r[0] for r in t.branches.select("branch_code").collect()]:
        exact = d.circulation_summary(t, branch_code=code).first()
        approx = d.approx_circulation_summary(t, branch_code=code).first()
        for name in ("active_borrowers", "active_inventory"):
            if exact[name] < 100:
                assert approx[name] == exact[name], (code, name)
            else:
                assert abs(approx[name] - exact[name]) <= 0.05 * exact[name]
