import pytest

from circulo.operators.evaluation import SINCE, evaluate_recommendations
from circulo.operators.recommend import RECOMMENDATIONS_SQL
from circulo.sources.tables import read_tables
from tests.oracle import duck

PAST = f"""
CREATE TABLE past_loans AS SELECT * REPLACE (
  CASE WHEN returned_at >= TIMESTAMPTZ '{SINCE}+00' THEN 'ISSUED' ELSE transaction_status END AS transaction_status,
  CASE WHEN returned_at < TIMESTAMPTZ '{SINCE}+00' THEN returned_at END AS returned_at)
FROM loans WHERE issued_at < TIMESTAMPTZ '{SINCE}+00';
CREATE TABLE past_copies AS SELECT * REPLACE (
  CASE WHEN created_at < TIMESTAMPTZ '{SINCE}+00' AND copy_status IN ('AVAILABLE', 'ISSUED') AND copy_id NOT IN (
    SELECT copy_id FROM past_loans WHERE returned_at IS NULL AND transaction_status IN ('ISSUED', 'OVERDUE') AND copy_id IS NOT NULL)
  THEN 'AVAILABLE' ELSE 'LOST' END AS copy_status)
FROM book_copies;
CREATE TABLE later AS SELECT DISTINCT l.student_id, b.book_id FROM loans l JOIN book_copies USING (copy_id) JOIN books b USING (book_id)
JOIN students USING (student_id) JOIN departments USING (department_id) WHERE issued_at >= TIMESTAMPTZ '{SINCE}+00';
"""


@pytest.mark.parametrize("which", ["odd", "sf0001"])
def test_hits_equal_scoring_every_book_for_every_student(spark, request, which):
    path = request.getfixturevalue(which)
    con = duck(path)
    con.execute(PAST)
    later = con.execute("SELECT * FROM later").fetchall()
    con.execute("DROP VIEW loans; DROP VIEW book_copies; ALTER TABLE past_loans RENAME TO loans; ALTER TABLE past_copies RENAME TO book_copies")
    listed = {(r[0], r[3]) for r in con.execute(RECOMMENDATIONS_SQL).fetchall()}
    popular = con.execute("""
        SELECT b.book_id FROM books b LEFT JOIN (SELECT book_id, count(*) n FROM loans JOIN book_copies USING (copy_id) GROUP BY 1) p USING (book_id)
        WHERE b.book_id IN (SELECT book_id FROM book_copies WHERE copy_status = 'AVAILABLE')
        ORDER BY coalesce(n, 0) DESC, title, b.book_id""").fetchall()
    held = set(con.execute("""SELECT student_id, book_id FROM loans JOIN book_copies USING (copy_id)
        WHERE returned_at IS NULL AND transaction_status IN ('ISSUED', 'OVERDUE')""").fetchall())
    want = {}
    for student, book in later:
        best = [b for (b,) in popular if (student, b) not in held][:8]
        n, hits, popular_hits = want.get(student, (0, 0, 0))
        want[student] = (n + 1, hits + ((student, book) in listed), popular_hits + (book in best))
    assert want
    got = evaluate_recommendations(read_tables(spark, path)).collect()
    assert len(got) == len(want) and {r[0]: tuple(r)[1:] for r in got} == want
