"""Apply an ordered list of key renames and deletions, as if run one at a time.

Changes build on each other: a key renamed twice, two keys swapped, a freed key
used again, a parent deleted after its children. So each change needs to know which row
holds a key just before it. That follows from the latest earlier change of
this key that succeeded, and whether that one succeeded follows from those before it.

All changes are decided at once, and again from the decisions of the last round,
until a round changes nothing. The first change is right after one round, and each
round settles at least the next one; as most changes depend on few others,
a handful of rounds is enough. Rows are followed by the key they had at the start,
so the large tables are read once for their counts of children and once to be written.

Rules: a rename needs a new key that no row holds, and to which no row referred at the start without
finding a parent; it takes all children along. A row cannot be deleted while rows that restrict it refer to it;
a student's notifications go with the student. Rows that share a key change together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circulo.functions.ranking import latest_before, rank_within
from circulo.sources.schemas import LEDGER_TABLES
from circulo.sources.storage import Scratch
from circulo.sources.tables import Tables

# (child table, its column, parent table, whether children keep the parent from being deleted)
REFERENCES = [
    ("students", "department_id", "departments", True),
    ("book_copies", "book_id", "books", True),
    ("book_copies", "branch_id", "branches", True),
    ("loans", "student_id", "students", True),
    ("notifications", "student_id", "students", False),
    ("loans", "copy_id", "book_copies", True),
    ("fines", "transaction_id", "loans", True),
    ("fine_payments", "fine_id", "fines", True),
]
KEYED_TABLES = [name for name in LEDGER_TABLES if name != "activity_logs"]
RENAMED, DELETED, BLOCKED, UNKNOWN, TAKEN, INVALID = "RENAMED", "DELETED", "BLOCKED", "UNKNOWN_KEY", "KEY_TAKEN", "INVALID_CHANGE"

TURNS_AT_ONCE = 1 << 16


def _key(table: str) -> str:
    return LEDGER_TABLES[table].fieldNames()[0]


def _all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _in_order(changes: DataFrame) -> DataFrame:
    """Distinct changes numbered by ``seq``; different ones with one ``seq`` go by their values."""
    columns = ["seq", "table_name", "action", "old_key", "new_key"]
    bucket = F.floor(F.col("seq") / TURNS_AT_ONCE)
    return rank_within(changes.select(*columns).distinct(), [], columns, bucket, name="turn")


def _starting_keys(t: Tables, named: DataFrame) -> DataFrame:
    """Of the (table_name, key) that changes name, those that rows have at the start."""
    parts = []
    for table in KEYED_TABLES:
        mine = named.filter(F.col("table_name") == table)
        parts.append(mine.join(t.get(table).select(F.col(_key(table)).alias("key")), "key", "left_semi"))
    return _all(parts)


def _references(t: Tables, named: DataFrame) -> DataFrame:
    """Rows that refer to the named keys: (parent, parent_key, child, child_key, restrict, n).

    ``child_key`` is null for children that no change names: only their number matters.
    """
    parts = []
    for child, column, parent, restrict in REFERENCES:
        parents = named.filter(F.col("table_name") == parent).select(F.col("key").alias("parent_key"))
        children = named.filter(F.col("table_name") == child).select(F.col("key").alias("own"), F.col("key").alias("child_key"))
        rows = t.get(child).select(F.col(column).alias("parent_key"), F.col(_key(child)).alias("own"))
        rows = rows.join(parents, "parent_key", "left_semi").join(children, "own", "left")
        rows = rows.groupBy("parent_key", "child_key").agg(F.count("*").alias("n"))
        parts.append(rows.select(F.lit(parent).alias("parent"), "parent_key", F.lit(child).alias("child"), "child_key", F.lit(restrict).alias("restrict"), "n"))
    return _all(parts)


def _holders(decided: DataFrame, starting: DataFrame) -> DataFrame:
    """Each change with the row (by its first key) that holds its old and its new key just before it."""
    done = decided.filter("done")
    gone = F.lit(None).cast("string")
    # A key's holder changes when a row leaves it and when one arrives.
    at = [
        starting.select("table_name", "key", F.lit(0).alias("turn"), F.col("key").alias("row")),
        done.select("table_name", F.col("old_key").alias("key"), "turn", gone.alias("row")),
        done.filter("new_key is not null").select("table_name", F.col("new_key").alias("key"), "turn", "row"),
    ]
    asked = [
        decided.select("table_name", F.col(f"{side}_key").alias("key"), "turn", F.lit(side).alias("side")) for side in ("old", "new")
    ]
    moves = _all(at).withColumn("side", F.lit(None).cast("string"))
    rows = moves.unionByName(_all(asked).filter("key is not null").withColumn("row", gone))
    # Questions of a turn come before its moves.
    seen = latest_before(
        rows,
        ["table_name", "key"],
        ["turn", F.desc_nulls_last("side")],
        F.floor(F.col("turn") / TURNS_AT_ONCE),
        F.when(F.col("side").isNull(), F.struct("turn", "row")),
        "latest",
    )
    seen = seen.filter("side is not null").groupBy("turn").agg(
        *[F.max(F.when(F.col("side") == side, F.col("latest.row"))).alias(f"{side}_row") for side in ("old", "new")]
    )
    return decided.select("turn", "seq", "table_name", "action", "old_key", "new_key").join(seen, "turn", "left")


def _decide(decided: DataFrame, starting: DataFrame, references: DataFrame) -> DataFrame:
    """Decide every change again, given what the last round decided about all earlier ones."""
    holders = _holders(decided, starting)
    deaths = decided.filter((F.col("action") == "DELETE") & F.col("done") & F.col("row").isNotNull())
    deaths = deaths.groupBy("table_name", "row").agg(F.min("turn").alias("died"))

    # Notifications end with their student, on whatever key they are then.
    ends = references.filter("not restrict and child_key is not null").join(
        deaths.select(F.col("table_name").alias("parent"), F.col("row").alias("parent_key"), "died"), ["parent", "parent_key"]
    )
    ends = ends.groupBy("child", "child_key").agg(F.min("died").alias("ended"))
    for side in ("old", "new"):
        own = ends.select(F.col("child").alias("table_name"), F.col("child_key").alias(f"{side}_row"), F.col("ended").alias(f"{side}_ended"))
        holders = holders.join(own, ["table_name", f"{side}_row"], "left")

    # A row is free to go once the last of all rows that restrict it has gone.
    children = references.filter("restrict").join(
        deaths.select(F.col("table_name").alias("child"), F.col("row").alias("child_key"), "died"), ["child", "child_key"], "left"
    )
    free = children.groupBy(F.col("parent").alias("table_name"), F.col("parent_key").alias("old_row")).agg(
        F.when(F.count_if(F.col("died").isNull()) == 0, F.max("died")).alias("free_from"), F.lit(True).alias("had_children")
    )
    orphans = references.select(F.col("parent").alias("table_name"), F.col("parent_key").alias("key")).distinct()
    orphans = orphans.join(starting, ["table_name", "key"], "left_anti")
    wanted = orphans.select("table_name", F.col("key").alias("new_key"), F.lit(True).alias("wanted"))
    rows = holders.join(free, ["table_name", "old_row"], "left").join(wanted, ["table_name", "new_key"], "left")

    def held(side: str) -> Column:
        ended = F.coalesce(F.col(f"{side}_ended") < F.col("turn"), F.lit(False))
        return F.col(f"{side}_row").isNotNull() & ~ended

    rename, delete = F.col("action") == "RENAME", F.col("action") == "DELETE"
    blocked = F.col("had_children") & F.coalesce(F.col("free_from") >= F.col("turn"), F.lit(True))
    outcome = (
        F.when(~F.coalesce(rename | delete, F.lit(False)) | (rename & F.col("new_key").isNull()), INVALID)
        .when(~held("old"), UNKNOWN)
        .when(delete & blocked, BLOCKED)
        .when(delete, DELETED)
        .when(held("new") | F.col("wanted"), TAKEN)
        .otherwise(RENAMED)
    )
    rows = rows.withColumn("outcome", outcome)
    return rows.select(
        "turn", "seq", "table_name", "action", "old_key", F.when(rename, F.col("new_key")).alias("new_key"),
        F.col("old_row").alias("row"), "outcome", F.col("outcome").isin(RENAMED, DELETED).alias("done"),
    )


def decide_changes(t: Tables, changes: DataFrame, scratch: Scratch) -> DataFrame:
    """Every distinct change with its ``outcome`` and the ``row`` it meant, by the key that row had at the start."""
    ordered = scratch.write(_in_order(changes), "ordered")
    named = ordered.select("table_name", F.explode(F.array("old_key", "new_key")).alias("key")).filter("key is not null").distinct()
    named = scratch.write(named, "named")
    starting = scratch.write(_starting_keys(t, named), "starting")
    references = scratch.write(_references(t, named), "references")
    decided = ordered.select("*", F.col("old_key").alias("row"), F.lit("").alias("outcome"), (F.col("action").isin("RENAME", "DELETE")).alias("done"))
    turn, seen = 0, None
    while True:
        decided = scratch.write(_decide(decided, starting, references), f"round-{turn}")
        state = decided.agg(F.sum(F.xxhash64("turn", "row", "outcome").cast("decimal(38,0)"))).first()[0]
        if turn:
            scratch.drop(f"round-{turn - 1}")
        if state == seen:
            return decided
        turn, seen = turn + 1, state


def changed_tables(t: Tables, decided: DataFrame) -> dict[str, DataFrame]:
    """Every table with the decided changes applied to its keys and its references."""
    last = decided.filter("done").groupBy("table_name", "row").agg(F.max_by(F.struct("new_key"), "turn").alias("fate"))
    last = last.select("table_name", F.col("row").alias("was"), F.col("fate.new_key").alias("now"), F.lit(True).alias("changed"))

    def follow(df: DataFrame, column: str, table: str) -> DataFrame:
        """Replace keys of ``table`` in ``column``; rows whose key is deleted go."""
        fates = last.filter(F.col("table_name") == table).drop("table_name")
        joined = df.join(fates, F.col(column) == F.col("was"), "left").filter("changed is null or now is not null")
        return joined.withColumn(column, F.coalesce("now", column)).select(*df.columns)

    out = {}
    for table in KEYED_TABLES:
        df = follow(t.get(table), _key(table), table)
        for child, column, parent, _ in REFERENCES:
            if child == table:
                df = follow(df, column, parent)
        out[table] = df
    return out
