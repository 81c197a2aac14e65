"""Stock jobs against plain loops over the same rows, on whole tables and on a few made-up ones."""

import datetime as dt
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest

from circulo.operators import stock
from circulo.sources.schemas import ALL_TABLES, SIDE_TABLES
from circulo.sources.tables import read_tables, tables_from_frames

AS_OF = dt.datetime(2025, 3, 1)
HOUR = dt.timedelta(hours=1)
FOLDERS = pytest.mark.parametrize("folder", ["sf0001", "odd"])


def naive(value):
    return value.replace(tzinfo=None) if value else value


def rows(t, name, *columns):
    return [tuple(naive(v) if isinstance(v, dt.datetime) else v for v in r) for r in t.get(name).select(*columns).collect()]


def made_up(spark, **tables):
    """A library of a few invented rows; columns not given are null."""
    frames = {}
    for name, given in tables.items():
        schema = (ALL_TABLES | SIDE_TABLES)[name]
        for f in schema.fields:
            f.nullable = True
        frames[name] = spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in given], schema)
    return tables_from_frames(spark, frames)


def shortages(t):
    usable = {c: b for c, b, s in rows(t, "book_copies", "copy_id", "book_id", "copy_status") if s in ("AVAILABLE", "ISSUED")}
    spans = defaultdict(list)
    for copy, issued, returned, status in rows(t, "loans", "copy_id", "issued_at", "returned_at", "transaction_status"):
        end = min(returned, AS_OF) if returned else AS_OF if status in ("ISSUED", "OVERDUE") else None
        if copy in usable and end and end > issued:
            spans[usable[copy]].append((copy, issued, end))
    sizes = Counter(usable.values())
    found = {}
    for book, loans in spans.items():
        times = sorted({x for _, a, b in loans for x in (a, b)})
        periods = []
        for a, b in zip(times, times[1:]):
            if len({c for c, start, end in loans if start <= a and end >= b}) == sizes[book]:
                if periods and periods[-1][1] == a:
                    periods[-1][1] = b
                else:
                    periods.append([a, b])
        if periods:
            lengths = [(b - a) / HOUR for a, b in periods]
            found[book] = (sizes[book], len(periods), pytest.approx(sum(lengths)), pytest.approx(max(lengths)), periods[-1][1] == AS_OF)
    return found


@FOLDERS
def test_shortages(spark, folder, request):
    t = read_tables(spark, request.getfixturevalue(folder))
    got = {r.book_id: tuple(r)[2:] for r in stock.book_shortages(t).collect()}
    want = shortages(t)
    assert got == want and got


def test_touching_and_overlapping_loans_are_one_shortage(spark):
    day = [dt.datetime(2025, 2, d) for d in range(1, 20)]
    lent = [("a", day[0], day[3]), ("a", day[3], day[5]), ("a", day[4], day[7]), ("b", day[1], day[2]), ("b", day[2], day[6]), ("b", day[9], None)]
    t = made_up(
        spark,
        books=[{"book_id": "x", "title": "One"}, {"book_id": "y", "title": "No copies"}],
        book_copies=[{"copy_id": c, "book_id": "x", "copy_status": s} for c, s in (("a", "AVAILABLE"), ("b", "ISSUED"), ("c", "LOST"))],
        loans=[{"copy_id": c, "issued_at": a, "returned_at": b, "transaction_status": "RETURNED" if b else "OVERDUE"} for c, a, b in lent],
    )
    assert [tuple(r) for r in stock.book_shortages(t).collect()] == [("x", "One", 2, 1, 120.0, 120.0, False)]


@FOLDERS
def test_history(spark, folder, request):
    t = read_tables(spark, request.getfixturevalue(folder))
    place = {c: b for c, b in rows(t, "book_copies", "copy_id", "branch_id")}
    loans = rows(t, "loans", "copy_id", "issued_at", "due_at", "returned_at", "transaction_status")
    first = min(issued for _, issued, *_ in loans).date()
    got = {(r.day, r.branch_id): tuple(r)[3:] for r in stock.circulation_history(t).collect()}
    branches = {b for (b,) in rows(t, "branches", "branch_id")}
    days = [first + dt.timedelta(days=i) for i in range((AS_OF.date() - first).days)]
    assert set(got) == {(d, b) for d in days for b in branches}
    for day in days[:: max(len(days) // 40, 1)] + days[-1:]:
        night = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)
        want = {b: [0, 0, 0, 0] for b in branches}
        for copy, issued, due, returned, status in loans:
            if place.get(copy) in branches:
                on_loan = issued < night and (returned >= night if returned else status in ("ISSUED", "OVERDUE"))
                hits = (issued.date() == day, bool(returned) and returned.date() == day, on_loan, on_loan and due < night)
                for i, hit in enumerate(hits):
                    want[place[copy]][i] += hit
        assert {b: got[day, b] for b in branches} == {b: tuple(v) for b, v in want.items()}


@FOLDERS
def test_transfers(spark, folder, request):
    t = read_tables(spark, request.getfixturevalue(folder))
    branches = {b for (b,) in rows(t, "branches", "branch_id")}
    copy_of = dict(rows(t, "loans", "transaction_id", "copy_id"))
    desks = defaultdict(Counter)
    for loan, desk in rows(t, "loan_desks", "transaction_id", "branch_id"):
        if loan in copy_of and desk in branches:
            desks[copy_of[loan]][desk] += 1
    want = set()
    for copy, status, own in rows(t, "book_copies", "copy_id", "copy_status", "branch_id"):
        for desk, n in desks[copy].items():
            total = sum(desks[copy].values())
            if own in branches and desk != own and total >= 3 and 2 * n > total:
                want.add((copy, status, own, desk, total, n))
    assert {tuple(r) for r in stock.branch_transfers(t).collect()} == want


@pytest.mark.parametrize("folder,block", [("sf0001", 512), ("sf0001", 3), ("odd", 512)])
def test_also_borrowed(spark, folder, block, request, monkeypatch):
    monkeypatch.setattr(stock, "BOOKS_AT_ONCE", block)
    t = read_tables(spark, request.getfixturevalue(folder))
    titles, book_of = dict(rows(t, "books", "book_id", "title")), dict(rows(t, "book_copies", "copy_id", "book_id"))
    students, read = {s for (s,) in rows(t, "students", "student_id")}, defaultdict(set)
    for student, copy in rows(t, "loans", "student_id", "copy_id"):
        if student in students and book_of.get(copy) in titles:
            read[student].add(book_of[copy])
    shared = defaultdict(Counter)
    for books in read.values():
        for one in books:
            shared[one].update(books - {one})
    want = set()
    for book, others in shared.items():
        best = sorted(others, key=lambda o: (-others[o], titles[o], o))[:8]
        want |= {(book, rank, o, titles[o], others[o]) for rank, o in enumerate(best, 1)}
    assert {tuple(r) for r in stock.also_borrowed(t).collect()} == want and want


def test_books_of_a_busy_student_are_not_paired_one_by_one(spark, monkeypatch):
    books = [(f"b{i:03}", f"Title {i % 7}") for i in range(300)]
    lent = {"busy": range(300), "other": range(0, 300, 50)}
    tables = {
        "books": spark.createDataFrame(books, "book_id string, title string"),
        "book_copies": spark.createDataFrame([(f"c{b}", b) for b, _ in books], "copy_id string, book_id string"),
        "students": spark.createDataFrame([(s,) for s in lent], "student_id string"),
        "loans": spark.createDataFrame([(s, f"cb{i:03}") for s, of in lent.items() for i in of], "student_id string, copy_id string"),
    }
    written, write = {}, stock.Scratch.write

    def counted(self, df, name, *args):
        out = write(self, df, name, *args)
        written[name] = out.count()
        return out

    monkeypatch.setattr(stock.Scratch, "write", counted)
    found = stock.also_borrowed(SimpleNamespace(spark=spark, **tables), k=5).collect()
    assert written["pairs"] == len(found) == 300 * 5
    assert {r.other_book_id for r in found if r.book_id == "b000" and r.shared_students == 2} == {f"b{i:03}" for i in range(50, 300, 50)}
