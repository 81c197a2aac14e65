import pytest

from circulo.operators import reports
from circulo.sources.tables import read_tables
from tests.oracle import assert_same

CASES = [
    (reports.overdue_books, reports.OVERDUE_BOOKS_SQL),
    (reports.active_borrowers, reports.ACTIVE_BORROWERS_SQL),
    (reports.daily_transaction_counts, reports.DAILY_TRANSACTION_COUNTS_SQL),
    (reports.branch_inventory, reports.BRANCH_INVENTORY_SQL),
    (reports.fines_by_status, reports.FINES_BY_STATUS_SQL),
    (reports.most_borrowed_books, reports.MOST_BORROWED_BOOKS_SQL),
    (reports.overdue_aging, reports.OVERDUE_AGING_SQL),
    (reports.copy_turnover, reports.COPY_TURNOVER_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which, fn, sql):
    path = request.getfixturevalue(which)
    assert_same(fn(read_tables(spark, path)), path, sql)
