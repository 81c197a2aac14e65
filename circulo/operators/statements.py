"""Everything the account screens of a student show, as JSON items of one table.

The table is written sorted by university ID, so that a look-up reads the few
row groups that hold this student and skips the rest by their statistics.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circulo.functions.common import money
from circulo.operators.accounts import (
    borrow_allowance,
    borrowed_books,
    fines_of_students,
    held_loans,
    latest_notifications,
    loan_history,
    loans_of_students,
    outstanding_balance,
    student_fines,
)
from circulo.operators.recommend import recommendations
from circulo.policy import DEFAULT_POLICY, Policy
from circulo.sources.storage import materialize
from circulo.sources.tables import Tables

OWN_COLUMNS = ("student_id", "university_id", "position", "paid_at")
JSON_FORMAT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'", "ignoreNullFields": "false"}
ORDER = ["university_id", "student_id", "section", "position"]


def _camel(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(part.capitalize() for part in rest)


def _items(rows: DataFrame, section: str, position: str = "position") -> DataFrame:
    fields = [F.col(c).alias(_camel(c)) for c in rows.columns if c not in OWN_COLUMNS]
    return rows.select(
        "student_id",
        "university_id",
        F.lit(section).alias("section"),
        F.col(position).cast("int").alias("position"),
        F.to_json(F.struct(*fields), JSON_FORMAT).alias("item"),
    )


def account_items(t: Tables, as_of: datetime | str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per item on any account screen: (student_id, university_id, section, position, item).

    Sections are ``summary`` (one item per student), ``borrowed_books``, ``loan_history``, ``student_fines``,
    ``latest_notifications`` and ``recommendations``. With ``t.for_student(...)``, only that student's.
    """
    held = materialize(held_loans(t, as_of, policy), "held_loans")
    loans = materialize(loans_of_students(t), "loan_history")
    fines = materialize(fines_of_students(t, loans), "student_fines")
    owed = outstanding_balance(t, fines).select("student_id", money(F.col("outstanding_total")).alias("outstanding_total"))
    summary = borrow_allowance(t, as_of, policy, held).join(owed.dropDuplicates(["student_id"]), "student_id")
    item = F.struct(
        F.col("university_id").alias("universityId"),
        F.col("active_borrow_count").alias("activeBorrowCount"),
        F.col("borrow_limit").alias("borrowLimit"),
        F.col("outstanding_total").alias("outstandingTotal"),
    )
    items = summary.select(
        "student_id", "university_id", F.lit("summary").alias("section"), F.lit(1).alias("position"), F.to_json(item, JSON_FORMAT).alias("item")
    )
    for section, rows in {
        "borrowed_books": borrowed_books(t, as_of, policy, held),
        "loan_history": loan_history(t, loans),
        "student_fines": student_fines(t, fines),
        "latest_notifications": latest_notifications(t),
    }.items():
        items = items.unionByName(_items(rows, section))
    return items.unionByName(_items(recommendations(t), "recommendations", "rank"))


def publish_accounts(t: Tables, folder: str, as_of: datetime | str | None = None) -> DataFrame:
    """Write the items of all students to ``folder``, in order, and return them."""
    items = account_items(t, as_of)
    items.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).write.parquet(folder)
    return t.spark.read.parquet(folder)


def published_account(spark: SparkSession, folder: str, university_id: str) -> DataFrame:
    """One student's items from a published folder."""
    return spark.read.parquet(folder).filter(F.col("university_id") == university_id.strip())
