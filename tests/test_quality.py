import pytest
from pyspark.sql import functions as F

from circulo.operators import quality as q
from circulo.sources.tables import read_tables
from tests.oracle import assert_same

CASES = [
    (q.check_active_loans, q.CHECK_ACTIVE_LOANS_SQL),
    (q.check_copy_status, q.CHECK_COPY_STATUS_SQL),
    (q.reconcile_fine_payments, q.RECONCILE_FINE_PAYMENTS_SQL),
    (q.check_references, q.CHECK_REFERENCES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_check_matches_sql(spark, request, which, fn, sql):
    path = request.getfixturevalue(which)
    assert_same(fn(read_tables(spark, path)), path, sql)


def _first(df, col):
    return df.select(col).first()[0]


def _poison(df, key_col, key, **changes):
    out = df
    for col, value in changes.items():
        out = out.withColumn(col, F.when(F.col(key_col) == key, F.lit(value).cast(df.schema[col].dataType)).otherwise(F.col(col)))
    return out


def test_each_row_rule_catches_an_injected_fault(spark, sf0001):
    t = read_tables(spark, sf0001)
    copy = _first(t.book_copies, "copy_id")
    loan = _first(t.loans, "transaction_id")
    fine = _first(t.fines, "fine_id")
    pay = _first(t.fine_payments, "payment_id")
    student = _first(t.students, "student_id")
    book = _first(t.books, "book_id")
    branch = _first(t.branches, "branch_id")
    dept = _first(t.departments, "department_id")
    bad = (
        t.with_table("book_copies", _poison(t.book_copies, "copy_id", copy, copy_status="available", accession_no="  "))
        .with_table(
            "loans",
            _poison(
                t.loans,
                "transaction_id",
                loan,
                transaction_type="LEND",
                transaction_status="LOST",
                due_at="2020-01-01 00:00:00",
                issued_at="2020-01-02 00:00:00",
                returned_at="2020-01-01 12:00:00",
            ),
        )
        .with_table("fines", _poison(t.fines, "fine_id", fine, fine_status="paid", amount=-1))
        .with_table("fine_payments", _poison(t.fine_payments, "payment_id", pay, amount_paid=0))
        .with_table("students", _poison(t.students, "student_id", student, semester=9, university_id=" ", full_name=""))
        .with_table("books", _poison(t.books, "book_id", book, title="   ", author=" "))
        .with_table("branches", _poison(t.branches, "branch_id", branch, branch_code=" ", branch_name=""))
        .with_table("departments", _poison(t.departments, "department_id", dept, department_code="", department_name=" "))
    )
    found = {(r["table_name"], r["row_key"], r["rule"]) for r in q.check_rows(bad).collect()}
    expected = {
        ("book_copies", copy, "book_copies.copy_status_domain"),
        ("book_copies", copy, "book_copies.accession_no_not_blank"),
        ("loans", loan, "loans.transaction_type_domain"),
        ("loans", loan, "loans.transaction_status_domain"),
        ("loans", loan, "loans.due_after_issue"),
        ("loans", loan, "loans.return_after_issue"),
        ("fines", fine, "fines.fine_status_domain"),
        ("fines", fine, "fines.amount_nonnegative"),
        ("fine_payments", pay, "fine_payments.amount_paid_positive"),
        ("students", student, "students.semester_range"),
        ("students", student, "students.university_id_not_blank"),
        ("students", student, "students.full_name_not_blank"),
        ("books", book, "books.title_not_blank"),
        ("books", book, "books.author_not_blank"),
        ("branches", branch, "branches.branch_code_not_blank"),
        ("branches", branch, "branches.branch_name_not_blank"),
        ("departments", dept, "departments.department_code_not_blank"),
        ("departments", dept, "departments.department_name_not_blank"),
    }
    assert expected <= found
    assert len({r for _, _, r in expected}) == 18


def test_tab_is_not_blank_and_null_passes(spark, sf0001):
    t = read_tables(spark, sf0001)
    book = _first(t.books, "book_id")
    bad = t.with_table("books", _poison(t.books, "book_id", book, title="\t"))
    rules = {r["rule"] for r in q.check_rows(bad).filter(F.col("row_key") == book).collect()}
    assert "books.title_not_blank" not in rules


def test_columns_and_unique_catch_faults(spark, sf0001):
    t = read_tables(spark, sf0001)
    student = _first(t.students, "student_id")
    other_email = t.students.select("email").collect()[1][0]
    bad = t.with_table(
        "students", _poison(t.students, "student_id", student, full_name="x" * 151, email=other_email, password_hash=None)
    )
    cols = {(r["column_name"], r["rule"]) for r in q.check_columns(bad).filter(F.col("row_key") == student).collect()}
    assert ("full_name", "too_long") in cols and ("password_hash", "not_null") in cols
    dup = q.check_unique(bad).filter((F.col("table_name") == "students") & (F.col("column_name") == "email")).collect()
    assert any(r["value"] == other_email and r["row_count"] >= 2 for r in dup)


def test_ledger_permanence_finds_missing_loans(spark, sf0001):
    t = read_tables(spark, sf0001)
    loan = _first(t.loans, "transaction_id")
    missing = q.check_ledger_permanence(t.loans, t.loans.filter(F.col("transaction_id") != loan)).collect()
    assert [r["transaction_id"] for r in missing] == [loan]
    assert q.check_ledger_permanence(t.loans, t.loans).count() == 0


def test_audit_summarizes_every_check(spark, odd):
    t = read_tables(spark, odd)
    summary = q.summarize_violations(q.quality_violations(t))
    total = summary.agg(F.sum("violations")).first()[0]
    parts = (
        q.check_rows(t).count()
        + q.check_columns(t).count()
        + q.check_unique(t).count()
        + q.check_references(t).count()
        + q.check_active_loans(t).count()
        + q.check_copy_status(t).count()
    )
    from circulo.operators.requests import validate_requests

    assert total == parts + validate_requests(t).count()
