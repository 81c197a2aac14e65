"""Loan history for research: no personal data, and every borrower hidden in a group.

What is shown of a borrower is their department and semester if at least ``k``
borrowers share both, else the department alone if at least ``k`` of the remaining ones share
it, else nothing. Borrowers are told apart by a keyed hash (HMAC-SHA-256), which
nobody can work out from a student's data without the secret.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from circulo.sources.tables import Tables

HMAC_BLOCK = 64


class GroupTooSmall(RuntimeError):
    """Fewer borrowers than asked for share what is shown of them."""


def keyed_hash(value: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a text, in hexadecimal digits."""
    key = secret.encode()
    if len(key) > HMAC_BLOCK:
        raise ValueError(f"the secret may have {HMAC_BLOCK} bytes at most")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key.ljust(HMAC_BLOCK, b"\0"))) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def _shown(borrowers: DataFrame, k: int) -> DataFrame:
    """What may be shown of each borrower (student_id, department_code, semester); too small a rest is left out."""
    code, semester = F.col("department_code"), F.col("semester")
    pairs = borrowers.groupBy("department_code", "semester").agg(F.count(F.lit(1)).alias("n"))
    pairs = pairs.withColumn("both", code.isNotNull() & (F.col("n") >= k))
    # From here on there is one row per department and semester, however many borrowers there are.
    others = F.sum(F.when(~F.col("both"), F.col("n"))).over(Window.partitionBy("department_code"))
    pairs = pairs.withColumn("one", ~F.col("both") & code.isNotNull() & (others >= k))
    rest = pairs.agg(F.coalesce(F.sum(F.when(~F.col("both") & ~F.col("one"), F.col("n"))), F.lit(0))).first()[0]
    pairs = pairs.select(code.alias("code"), semester.alias("term"), "both", "one")
    shown = borrowers.join(pairs, code.eqNullSafe(F.col("code")) & semester.eqNullSafe(F.col("term")))
    if rest < k:
        shown = shown.filter(F.col("both") | F.col("one"))
    return shown.select(
        "student_id",
        F.when(F.col("both") | F.col("one"), code).alias("department_code"),
        F.when(F.col("both"), semester).alias("semester"),
    )


def anonymous_loans(t: Tables, k: int = 5, secret: str | None = None) -> DataFrame:
    """One row per loan of a known student, copy and book: (borrower, department_code, semester, book_id, issued_on).

    Without a ``secret`` a fresh one is drawn, so that no two publications can be linked by borrower.
    """
    copies = t.book_copies.select("copy_id", "book_id").join(t.books.select("book_id"), "book_id", "left_semi")
    loans = t.loans.select("student_id", "copy_id", F.to_date("issued_at").alias("issued_on")).join(copies, "copy_id")
    students = t.students.select("student_id", "department_id", "semester").join(loans, "student_id", "left_semi")
    borrowers = students.join(t.departments.select("department_id", "department_code"), "department_id", "left")
    borrower = keyed_hash(F.col("student_id"), secrets.token_hex(16) if secret is None else secret)
    return loans.join(_shown(borrowers, k), "student_id").select(
        borrower.alias("borrower"), "department_code", "semester", "book_id", "issued_on"
    )


def check_groups(rows: DataFrame, k: int) -> None:
    """Raise :class:`GroupTooSmall` unless every combination shown covers ``k`` borrowers."""
    groups = rows.select("borrower", "department_code", "semester").distinct().groupBy("department_code", "semester").count()
    small = groups.filter(F.col("count") < k).count()
    if small:
        raise GroupTooSmall(f"{small} groups hold fewer than {k} borrowers")
