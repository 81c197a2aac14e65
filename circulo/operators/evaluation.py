"""Would past recommendations have named the books that students went on to borrow?

The tables are set back to an earlier moment, the ordinary recommendations run on
them, and their lists are compared with the loans made since. A list of the most
lent books that each student could have had serves as the yardstick.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from circulo.functions.common import HELD_STATUSES, is_held, timestamp
from circulo.operators.recommend import book_availability, book_popularity, recommendations
from circulo.policy import DEFAULT_POLICY
from circulo.sources.storage import Scratch
from circulo.sources.tables import Tables

SINCE = "2024-12-01 00:00:00"


def tables_at(t: Tables, since: datetime | str) -> Tables:
    """Loans and copies as they were at ``since``; everything else as stored.

    A loan returned later was still held. A copy was available if it existed, nobody
    held it and it is in use now.
    """
    at = timestamp(since)
    loans = t.loans.filter(F.col("issued_at") < at)
    open_then = F.coalesce(F.col("returned_at") >= at, F.col("transaction_status").isin(*HELD_STATUSES))
    loans = loans.withColumns({
        "transaction_status": F.when(open_then, F.lit("ISSUED")).otherwise(F.lit("RETURNED")),
        "returned_at": F.when(~open_then, F.col("returned_at")),
    })
    held = loans.filter(is_held()).select("copy_id", F.lit(True).alias("held")).distinct()
    free = F.col("held").isNull() & (F.col("created_at") < at) & F.col("copy_status").isin("AVAILABLE", "ISSUED")
    copies = t.book_copies.join(held, "copy_id", "left")
    copies = copies.withColumn("copy_status", F.when(free, F.lit("AVAILABLE")).otherwise(F.lit("ISSUED")))
    return t.with_table("loans", loans).with_table("book_copies", copies.select(*t.book_copies.columns))


def _popular_hits(past: Tables, later: DataFrame, k: int, scratch: Scratch) -> DataFrame:
    """Of ``later`` (student_id, book_id), those among the student's ``k`` most lent available books they did not hold."""
    copies = past.book_copies.select("copy_id", "book_id")
    held = past.loans.filter(is_held()).join(copies, "copy_id").select("student_id", "book_id").distinct()
    held = scratch.write(held, "held")
    most = held.groupBy("student_id").count().agg(F.max("count")).first()[0] or 0
    books = past.books.select("book_id", "title").join(book_availability(past).filter("available_count > 0"), "book_id")
    books = books.join(book_popularity(past), "book_id", "left").withColumn("lent", F.coalesce("borrow_count", F.lit(0)))
    order = [F.desc("lent"), F.asc("title"), F.asc("book_id")]
    # Nobody's k books reach beyond this list, whose length depends on the longest list of held books.
    popular = books.orderBy(*order).limit(k + most).withColumn("place", F.row_number().over(Window.orderBy(*order)))
    popular = scratch.write(popular.select("book_id", "place"), "popular")
    # Each held book among the first ones makes room for one more.
    place = F.row_number().over(Window.partitionBy("student_id").orderBy("place"))
    skipped = held.join(popular, "book_id").withColumn("n", place).filter(F.col("place") - F.col("n") < k)
    skipped = skipped.groupBy("student_id").agg(F.count(F.lit(1)).alias("skipped"))
    hits = later.join(popular, "book_id").join(held, ["student_id", "book_id"], "left_anti").join(skipped, "student_id", "left")
    return hits.filter(F.col("place") <= k + F.coalesce("skipped", F.lit(0))).select("student_id", "book_id")


def evaluate_recommendations(t: Tables, since: datetime | str = SINCE, k: int = DEFAULT_POLICY.list_size) -> DataFrame:
    """Per student who borrowed since: (student_id, later_books, hits, popular_hits), all counted in different books."""
    scratch = Scratch(t.spark, "evaluation")
    past = tables_at(t, since)
    past = past.with_table("loans", scratch.write(past.loans, "loans"))
    past = past.with_table("book_copies", scratch.write(past.book_copies, "copies"))
    students = t.students.join(t.departments.select("department_id"), "department_id", "left_semi").select("student_id")
    copies = t.book_copies.select("copy_id", "book_id").join(t.books.select("book_id"), "book_id", "left_semi")
    later = t.loans.filter(F.col("issued_at") >= timestamp(since)).select("student_id", "copy_id").join(copies, "copy_id")
    later = later.select("student_id", "book_id").distinct().join(students, "student_id", "left_semi")
    later = scratch.write(later, "later")
    listed = recommendations(past, k).select("student_id", "book_id", F.lit(1).alias("hit"))
    popular = _popular_hits(past, later, k, scratch).withColumn("popular_hit", F.lit(1))
    found = later.join(listed, ["student_id", "book_id"], "left").join(popular, ["student_id", "book_id"], "left")
    return found.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("later_books"), F.count("hit").alias("hits"), F.count("popular_hit").alias("popular_hits")
    )
