import hashlib
import hmac
from collections import Counter

import pytest
from pyspark.sql import functions as F

from circulo.operators import research
from circulo.plans import jobs
from circulo.sources.storage import run_folder
from circulo.sources.tables import read_tables


def expected(t, k, secret):
    copies = {r.copy_id: r.book_id for r in t.book_copies.collect()}
    books = {r.book_id for r in t.books.collect()}
    codes = {r.department_id: r.department_code for r in t.departments.collect()}
    students = {r.student_id: (codes.get(r.department_id), r.semester) for r in t.students.collect()}
    loans = [r for r in t.loans.collect() if r.student_id in students and copies.get(r.copy_id) in books]
    borrowers = {r.student_id: students[r.student_id] for r in loans}
    pairs = Counter(borrowers.values())
    both = {s for s, p in borrowers.items() if p[0] is not None and pairs[p] >= k}
    codes = Counter(p[0] for s, p in borrowers.items() if s not in both)
    shown = {s: p if s in both else (p[0], None) if p[0] is not None and codes[p[0]] >= k else (None, None) for s, p in borrowers.items()}
    rest = {s for s, p in borrowers.items() if s not in both and shown[s] == (None, None)}
    gone = rest if len(rest) < k else set()
    return Counter(
        (hmac.new(secret.encode(), r.student_id.encode(), hashlib.sha256).hexdigest(), *shown[r.student_id], copies[r.copy_id], r.issued_at.date())
        for r in loans
        if r.student_id not in gone
    )


@pytest.mark.parametrize("k", [2, 5, 9])
def test_published_loans_equal_plain_grouping(spark, odd, k):
    t = read_tables(spark, odd)
    rows = jobs.publish_research_loans(t, run_folder(spark, "research-test"), k, "made up for this test")
    assert Counter(map(tuple, rows.collect())) == expected(t, k, "made up for this test")


def test_small_groups_are_refused(spark, sf0001):
    rows = research.anonymous_loans(read_tables(spark, sf0001), 3)
    research.check_groups(rows, 3)
    with pytest.raises(research.GroupTooSmall):
        research.check_groups(rows.withColumn("semester", F.crc32(F.encode("borrower", "UTF-8"))), 3)
