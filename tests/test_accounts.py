import re

import pytest
from pyspark.sql import functions as F

from circulo.operators import accounts as a
from circulo.operators import recommend as r
from circulo.sources.tables import read_tables
from tests.oracle import assert_same

CASES = [
    (a.borrowed_books, a.BORROWED_BOOKS_SQL),
    (a.loan_history, a.LOAN_HISTORY_SQL),
    (a.student_fines, a.STUDENT_FINES_SQL),
    (a.outstanding_balance, a.OUTSTANDING_BALANCE_SQL),
    (a.latest_notifications, a.LATEST_NOTIFICATIONS_SQL),
    (r.category_affinity, r.CATEGORY_AFFINITY_SQL),
    (r.book_availability, r.BOOK_AVAILABILITY_SQL),
    (r.book_popularity, r.BOOK_POPULARITY_SQL),
    (r.recommendations, r.RECOMMENDATIONS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_account_view_matches_sql(spark, request, which, fn, sql):
    path = request.getfixturevalue(which)
    assert_same(fn(read_tables(spark, path)), path, sql)


def test_allowance_lists_equal_borrowed_books(spark, sf001):
    t = read_tables(spark, sf001)
    borrowed = {}
    for row in a.borrowed_books(t).orderBy("student_id", "position").collect():
        borrowed.setdefault(row["student_id"], []).append(row["transaction_id"])
    n_students = t.students.count()
    rows = a.borrow_allowance(t).collect()
    assert len(rows) == n_students
    for row in rows:
        ids = [b["transaction_id"] for b in row["books"]]
        assert ids == borrowed.get(row["student_id"], [])
        assert row["active_borrow_count"] == len(ids)
        assert row["borrow_limit"] == 3


@pytest.mark.parametrize("fn", [*[c[0] for c in CASES[:5]], a.borrow_allowance, r.recommendations], ids=lambda fn: fn.__name__)
def test_one_student_equals_their_part_of_the_full_result(spark, sf001, fn):
    t = read_tables(spark, sf001)
    busiest = t.loans.join(t.students, "student_id").groupBy("university_id").count().orderBy(F.desc("count")).first()[0]
    alone = fn(t.for_student(f" {busiest} "))
    rows = fn(t).filter(F.col("university_id") == busiest)
    assert sorted(map(str, alone.collect())) == sorted(map(str, rows.collect()))


def test_many_open_loans_lengthen_only_their_own_list(spark, sf0001):
    t = read_tables(spark, sf0001)
    student = t.loans.join(t.students, "student_id").groupBy("student_id").count().orderBy(F.desc("count"), "student_id").first()[0]
    own = F.col("student_id") == student
    reopened = t.loans.withColumns({
        "returned_at": F.when(~own, F.col("returned_at")),
        "transaction_status": F.when(own, "ISSUED").otherwise(F.col("transaction_status")),
    })
    held = {r[0] for r in reopened.filter(own).join(t.book_copies, "copy_id").select("book_id").distinct().collect()}
    longer = r.recommendations(t, k=8 + len(held)).filter(own).orderBy("rank").collect()
    after = r.recommendations(t.with_table("loans", reopened)).cache()
    found = [row["book_id"] for row in after.filter(own).orderBy("rank").collect()]
    assert len(held) > 3 and found == [row["book_id"] for row in longer if row["book_id"] not in held][:8]
    before = r.recommendations(t)
    assert sorted(map(str, after.filter(~own).collect())) == sorted(map(str, before.filter(~own).collect()))


def test_candidates_are_grouped_without_their_texts(spark, sf0001):
    plan = r.recommendations(read_tables(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString()
    grouped = re.findall(r"Aggregate \[student_id[^\]]*\]", plan)
    assert grouped and not any("title" in keys for keys in grouped)


@pytest.mark.parametrize("fn,sql", CASES[1:3], ids=["loan_history", "student_fines"])
def test_histories_split_across_tasks_have_the_same_positions(spark, sf0001, monkeypatch, fn, sql):
    monkeypatch.setattr(a, "LONG_HISTORY", 20)
    assert_same(fn(read_tables(spark, sf0001)), sf0001, sql)
