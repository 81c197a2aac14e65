"""Rule-scored book recommendations for every student at once.

score(student, book) = popularity(book) + availability(book) + bonus(student, category(book))

where the bonus (history 8, semester 3, department 5) depends only on the
student and the book's category, and is never negative. Scoring every book for
every student is a students x books product. Instead, books are ranked

* once per profile, a (department, semester) pair, of which a library has a few
  hundred, with the two bonuses that depend on nothing else; and
* once per category.

A student who holds ``h`` books (held books are excluded) finds their exact top
``k`` among the first ``k + h`` books of their profile and of each category they
have borrowed from: any other book comes after at least ``k + h`` books that score
as much or more. Students take these from the front of each list, so the candidates
grow with the students, and a student with many open loans lengthens only
their own list. Until the top ``k`` are known, a book goes by its place in the
order of titles, which settles ties as well.

The department rule (``ilike`` against the department name, with its ``%`` and
``_`` as wildcards) is evaluated once per (department, category) pair against the
fixed department table, and the semester rule once per (semester, category) pair
through the number tokens a category contains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from circulo.functions.common import is_held
from circulo.functions.ranking import rank_within, top_k_per_group
from circulo.policy import DEFAULT_POLICY, Policy
from circulo.sources.storage import Scratch
from circulo.sources.tables import Tables

# Category key under which the overall best books are offered to every profile.
ANY_CATEGORY = "\u0000any"

BOOK = ["book_id", "title", "author", "category", "availability_count"]
PROFILE = ["department_id", "semester"]

REASON_POPULAR = "Recommended from current availability and library popularity."


def _reason(category: Column) -> Column:
    return F.when(category.isNull(), F.lit(REASON_POPULAR)).otherwise(
        F.concat(
            F.lit("Recommended from your borrowing pattern, "),
            category,
            F.lit(" interest, and library popularity."),
        )
    )


def category_affinity(t: Tables) -> DataFrame:
    """How often each student borrowed from each (non-null) category."""
    return (
        t.loans.select("student_id", "copy_id")
        .join(t.book_copies.select("copy_id", "book_id"), "copy_id")
        .join(t.books.select("book_id", "category").filter(F.col("category").isNotNull()), "book_id")
        .groupBy("student_id", "category")
        .agg(F.count(F.lit(1)).alias("borrow_count"))
    )


def book_availability(t: Tables) -> DataFrame:
    """Available copies per book across all branches (0 when none)."""
    return t.book_copies.groupBy("book_id").agg(
        F.count_if(F.col("copy_status") == "AVAILABLE").alias("available_count")
    )


def book_popularity(t: Tables) -> DataFrame:
    """All-time loans per book, cancelled ones included."""
    return (
        t.loans.select("copy_id")
        .join(t.book_copies.select("copy_id", "book_id"), "copy_id")
        .groupBy("book_id")
        .agg(F.count(F.lit(1)).alias("borrow_count"))
    )


def _number_tokens(category: Column) -> Column:
    """Every substring of ``category`` that is written like an integer."""
    runs = F.regexp_extract_all(category, F.lit(r"(-?[0-9]+)"), 1)
    subs = F.flatten(
        F.transform(
            runs,
            lambda run: F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.length(run)),
                    lambda i: F.transform(
                        F.sequence(i, F.length(run)), lambda j: F.substring(run, i, j - i + 1)
                    ),
                )
            ),
        )
    )
    return F.array_distinct(F.filter(subs, lambda s: s.rlike(r"^-?[0-9]+$")))


def _best_first() -> list[Column]:
    return [F.desc("score"), F.asc("place")]


def _placed(books: DataFrame) -> DataFrame:
    """``books`` with their place in the order of title and ID; equal rows share one."""
    ranked = rank_within(books, [], ["title", *[c for c in BOOK if c != "title"]], F.substring("title", 1, 8), name="place")
    return ranked.withColumn("place", F.min("place").over(Window.partitionBy(*BOOK)))


def _lists(ranked: DataFrame, group: list[str]) -> DataFrame:
    """One row per group with its books in order."""
    found = F.sort_array(F.collect_list(F.struct("position", "place", "score")))
    return ranked.groupBy(*group).agg(found.alias("books"))


def _lent_books(t: Tables) -> DataFrame:
    """Loans per student and book, and whether the student holds a copy now."""
    return (
        t.loans.select("student_id", "copy_id", is_held().alias("held"))
        .join(t.book_copies.select("copy_id", "book_id"), "copy_id")
        .groupBy("student_id", "book_id")
        .agg(F.count(F.lit(1)).alias("n"), F.max("held").alias("held"))
    )


def _scored_books(t: Tables, lent: DataFrame) -> DataFrame:
    """Available books with the part of their score that is the same for everyone."""
    popularity = lent.groupBy("book_id").agg(F.sum("n").alias("borrow_count"))
    return (
        book_availability(t)
        .filter(F.col("available_count") > 0)
        .withColumnRenamed("available_count", "availability_count")
        .join(t.books.select("book_id", "title", "author", "category"), "book_id")
        .join(popularity, "book_id", "left")
        .select(*BOOK, (F.coalesce("borrow_count", F.lit(0)) + F.col("availability_count")).alias("score"))
    )


def _profile_bonuses(t: Tables, profiles: DataFrame, categories: DataFrame, policy: Policy) -> DataFrame:
    """The bonus of every (profile, category) pair that earns one."""
    by_semester = (
        categories.select("category", F.explode(_number_tokens(F.col("category"))).alias("semester"))
        .join(profiles, "semester")
        .select(*PROFILE, "category", F.lit(policy.semester_bonus).alias("bonus"))
    )
    escaped = F.replace("department_name", F.lit("\\"), F.lit("\\\\"))
    pattern = F.concat(F.lit("%"), escaped, F.lit("%"))
    by_department = (
        categories.join(t.departments.select("department_id", "department_name"), F.ilike(F.col("category"), pattern))
        .join(profiles, "department_id")
        .select(*PROFILE, "category", F.lit(policy.department_bonus).alias("bonus"))
    )
    return by_semester.unionByName(by_department).groupBy(*PROFILE, "category").agg(F.sum("bonus").alias("bonus"))


def recommendations(t: Tables, k: int = DEFAULT_POLICY.list_size, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Top ``k`` available books per student by rule score, excluding books they hold."""
    scratch = Scratch(t.spark, "recommendations")
    lent = scratch.write(_lent_books(t), "lent")
    books = scratch.write(_placed(_scored_books(t, lent)), "books")
    students = t.students.join(t.departments.select("department_id"), "department_id", "left_semi").select(
        "student_id", "university_id", "department_id", F.coalesce(F.col("semester").cast("string"), F.lit("")).alias("semester")
    )
    lent = lent.join(students.select("student_id"), "student_id", "left_semi")
    held = lent.filter("held").select("student_id", "book_id")
    places = books.groupBy("book_id").agg(F.collect_set("place").alias("places"))
    n_held = held.join(places, "book_id", "left").groupBy("student_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_held"), F.flatten(F.collect_list("places")).alias("held_places")
    )
    n_held = scratch.write(n_held, "held")
    longest = int(k) + (n_held.agg(F.max("n_held")).first()[0] or 0)

    # Written, as it is small and used several times below.
    profiles = scratch.write(students.select(*PROFILE).distinct(), "profiles")
    in_category = books.filter(F.col("category").isNotNull())
    bonuses = _profile_bonuses(t, profiles, in_category.select("category").distinct(), policy)
    by_category = top_k_per_group(in_category.withColumn("key", F.col("category")), ["key"], _best_first(), longest)
    by_category = scratch.write(by_category.select("key", "place", "score", "position"), "by_category")
    overall = top_k_per_group(books.withColumn("key", F.lit(ANY_CATEGORY)), ["key"], _best_first(), longest)
    offered = bonuses.withColumnRenamed("category", "key").unionByName(
        profiles.select("*", F.lit(ANY_CATEGORY).alias("key"), F.lit(0).alias("bonus"))
    )
    # A book on both lists scores with its bonus, so the larger score is the right one.
    by_profile = (
        offered.join(by_category.unionByName(overall.select(*by_category.columns)), "key")
        .groupBy(*PROFILE, "place")
        .agg(F.max(F.col("score") + F.col("bonus")).alias("score"))
    )
    by_profile = top_k_per_group(by_profile, PROFILE, _best_first(), longest)

    readers = students.join(n_held, "student_id", "left").select(
        "student_id", *PROFILE, (F.lit(int(k)) + F.coalesce("n_held", F.lit(0))).alias("length"),
        F.coalesce("held_places", F.array().cast("array<int>")).alias("held_places"),
    )
    borrowed = lent.join(t.books.select("book_id", F.col("category").alias("key")), "book_id")
    borrowed = borrowed.filter(F.col("key").isNotNull()).select("student_id", "key").distinct()
    history_bonus = F.coalesce("bonus", F.lit(0)) + F.lit(policy.history_bonus)
    from_history = (
        borrowed.join(readers, "student_id")
        .join(bonuses.withColumnRenamed("category", "key"), [*PROFILE, "key"], "left")
        .select("student_id", "key", "length", "held_places", history_bonus.alias("bonus"))
        .join(_lists(by_category, ["key"]), "key")
    )
    from_profile = readers.join(_lists(by_profile, PROFILE), PROFILE).withColumn("bonus", F.lit(0))

    def candidates(found: DataFrame) -> DataFrame:
        first = F.filter(F.slice("books", F.lit(1), F.col("length")), lambda b: ~F.array_contains("held_places", b["place"]))
        rows = found.select("student_id", "bonus", F.explode(first).alias("book"))
        return rows.select("student_id", "book.place", (F.col("book.score") + F.col("bonus")).alias("score"))

    # Shuffled once: the best score of a book and the order of a student's books both need one student's rows together.
    scored = candidates(from_profile).unionByName(candidates(from_history)).repartition("student_id")
    scored = scored.groupBy("student_id", "place").agg(F.max("score").alias("score"))
    top = top_k_per_group(scored, ["student_id"], _best_first(), k, "rank")
    top = top.join(books.select("place", *BOOK).distinct(), "place")
    return top.join(students.select("student_id", "university_id"), "student_id").select(
        "student_id",
        "university_id",
        F.col("rank").cast("int").alias("rank"),
        "book_id",
        "title",
        "author",
        "category",
        F.col("availability_count").cast("long").alias("availability_count"),
        F.col("score").cast("long").alias("score"),
        _reason(F.col("category")).alias("reason"),
    )


CATEGORY_AFFINITY_SQL = """
SELECT l.student_id, b.category, count(*)::BIGINT AS borrow_count
FROM loans l JOIN book_copies c ON c.copy_id = l.copy_id JOIN books b ON b.book_id = c.book_id
WHERE b.category IS NOT NULL GROUP BY 1, 2
"""

BOOK_AVAILABILITY_SQL = """
SELECT book_id, count(*) FILTER (WHERE copy_status = 'AVAILABLE')::BIGINT AS available_count
FROM book_copies GROUP BY book_id
"""

BOOK_POPULARITY_SQL = """
SELECT c.book_id, count(*)::BIGINT AS borrow_count
FROM loans l JOIN book_copies c ON c.copy_id = l.copy_id GROUP BY c.book_id
"""

# Scores every available book for every student (the full product), then keeps the top 8.
RECOMMENDATIONS_SQL = """
WITH avail AS (SELECT book_id, count(*) AS n FROM book_copies WHERE copy_status = 'AVAILABLE' GROUP BY 1),
pop AS (SELECT c.book_id, count(*) AS n FROM loans l JOIN book_copies c ON c.copy_id = l.copy_id GROUP BY 1),
hist AS (SELECT DISTINCT l.student_id, b.category FROM loans l JOIN book_copies c ON c.copy_id = l.copy_id
         JOIN books b ON b.book_id = c.book_id WHERE b.category IS NOT NULL),
held AS (SELECT DISTINCT l.student_id, c.book_id FROM loans l JOIN book_copies c ON c.copy_id = l.copy_id
         WHERE l.returned_at IS NULL AND l.transaction_status IN ('ISSUED','OVERDUE')),
st AS (SELECT s.student_id, s.university_id, s.semester, d.department_name FROM students s
       JOIN departments d ON d.department_id = s.department_id),
scored AS (
  SELECT st.student_id, st.university_id, b.book_id, b.title, b.author, b.category, a.n::BIGINT AS availability_count,
         (coalesce(p.n, 0) + a.n
          + CASE WHEN h.student_id IS NOT NULL THEN 8 ELSE 0 END
          + CASE WHEN contains(b.category, CAST(st.semester AS VARCHAR)) THEN 3 ELSE 0 END
          + CASE WHEN b.category ILIKE '%' || st.department_name || '%' THEN 5 ELSE 0 END)::BIGINT AS score
  FROM st CROSS JOIN books b JOIN avail a ON a.book_id = b.book_id
  LEFT JOIN pop p ON p.book_id = b.book_id
  LEFT JOIN hist h ON h.student_id = st.student_id AND h.category = b.category
  WHERE NOT EXISTS (SELECT 1 FROM held x WHERE x.student_id = st.student_id AND x.book_id = b.book_id))
SELECT student_id, university_id, rank, book_id, title, author, category, availability_count, score,
       CASE WHEN category IS NULL THEN 'Recommended from current availability and library popularity.'
            ELSE 'Recommended from your borrowing pattern, ' || category || ' interest, and library popularity.' END
         AS reason
FROM (SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY score DESC, title, book_id)::INT AS rank
      FROM scored) r
WHERE rank <= 8
"""
