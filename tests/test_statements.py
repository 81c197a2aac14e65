"""Published account items against the rows of the views that they come from."""

import json
from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from circulo.operators import accounts, recommend, statements
from circulo.sources.tables import read_tables


def plain(value):
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return f"{value:.2f}" if isinstance(value, Decimal) else value


def camel(name):
    return name[0] + name.title().replace("_", "")[1:]


def fields(row):
    return [(camel(c), plain(v)) for c, v in row.asDict().items() if c not in ("university_id", "student_id", "position", "paid_at")]


def test_items_and_look_up(spark, sf0001, tmp_path):
    t = read_tables(spark, sf0001)
    folder = str(tmp_path / "accounts")
    published = statements.publish_accounts(t, folder)
    assert published.columns == ["student_id", "university_id", "section", "position", "item"]
    items = {(r.student_id, r.section, r.position): r for r in published.collect()}
    assert len(items) == published.count()
    views = {
        "borrowed_books": accounts.borrowed_books(t),
        "loan_history": accounts.loan_history(t),
        "student_fines": accounts.student_fines(t),
        "latest_notifications": accounts.latest_notifications(t),
        "recommendations": recommend.recommendations(t),
    }
    seen = 0
    for section, view in views.items():
        for row in view.collect():
            place = row["rank" if section == "recommendations" else "position"]
            item = items[row.student_id, section, place].item
            assert json.loads(item, object_pairs_hook=list, parse_float=str) == fields(row)
            seen += 1
    owed = {r.student_id: f"{r.outstanding_total:.2f}" for r in accounts.outstanding_balance(t).collect()}
    held = {r.student_id: len(r.books) for r in accounts.borrow_allowance(t).collect()}
    for s in t.students.collect():
        summary = items[s.student_id, "summary", 1].item
        want = f'{{"universityId":{json.dumps(s.university_id)},"activeBorrowCount":{held[s.student_id]},"borrowLimit":3,"outstandingTotal":{owed[s.student_id]}}}'
        assert summary == want
    assert len(items) == seen + t.students.count()

    busy = published.groupBy("university_id").count().orderBy(F.desc("count"), "university_id").first()[0]
    want = sorted(tuple(r) for r in items.values() if r.university_id == busy)
    found = statements.published_account(spark, folder, f" {busy}\t")
    assert sorted(map(tuple, found.collect())) == want
    assert "EqualTo(university_id" in found._jdf.queryExecution().toString()
    assert sorted(map(tuple, statements.account_items(t.for_student(f" {busy} ")).collect())) == want
    assert statements.account_items(t.for_student("nobody")).count() == 0


def test_only_what_json_forbids_is_escaped(spark):
    odd = 'a "b" \\ /é\n\t\x01 </'
    rows = spark.createDataFrame([("s", "u", 1, odd, None)], "student_id string, university_id string, position int, some_title string, due_at timestamp")
    item = statements._items(rows, "x").first().item
    assert item == '{"someTitle":"a \\"b\\" \\\\ /é\\n\\t\\u0001 </","dueAt":null}'


def test_loans_and_fines_are_not_read_again_for_each_section(spark, sf0001):
    items = statements.account_items(read_tables(spark, sf0001))
    assert not [file for file in items.inputFiles() if "/loans.parquet" in file or "/fines.parquet" in file]
