"""Per-course statistics and enrolment figures.

Grades are first reduced per course id (partial aggregation), then joined
to the course table, so no join sees one row per grade and a course that
holds a tenth of all grades costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.functions.arrays import enrolment_rows, valid_enrolments
from registrar.operators.ranking import percent_rank_within, top_k
from registrar.sources.tables import Gradebook

TOP_K = 3
# Rank accuracy of the approximate quartiles: relative rank error 1/ACCURACY.
QUANTILE_ACCURACY = 10_000
# Target relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
POPULAR_SHARE = 0.01


def _course_ids(gb: Gradebook) -> DataFrame:
    return gb.courses.select(F.col("id").alias("course_id"))


def _grades(gb: Gradebook) -> DataFrame:
    """Non-null grades.  Unknown courses are left out after aggregating."""
    return gb.course_grades.where(F.col("grade").isNotNull())


def course_grade_summary(gb: Gradebook) -> DataFrame:
    """Row and grade counts, min, max, mean and sample deviation per course."""
    per_course = gb.course_grades.where(F.col("course_id").isNotNull()).groupBy("course_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("grade").alias("n_grades"),
        F.min("grade").alias("min_grade"),
        F.max("grade").alias("max_grade"),
        F.avg("grade").alias("avg_grade"),
        F.stddev_samp("grade").alias("stddev_grade"),
    )
    names = gb.courses.select(F.col("id").alias("course_id"), "name")
    return per_course.join(names, "course_id").select(
        "course_id", "name", "n_rows", "n_grades", "min_grade", "max_grade", "avg_grade",
        "stddev_grade",
    )


def course_median_grade(gb: Gradebook) -> DataFrame:
    """Exact median per course.  Spark's exact percentile keeps a count per
    distinct value, so its buffer stays small for integer grades and it
    combines map-side."""
    return (
        _grades(gb)
        .groupBy("course_id")
        .agg(F.median("grade").cast("double").alias("median_grade"), F.count("grade").alias("n_grades"))
        .join(_course_ids(gb), "course_id", "left_semi")
    )


def course_grade_histogram(gb: Gradebook) -> DataFrame:
    """Grades 0..100 per course in ten-point bands (100 falls in band 90)."""
    in_range = gb.course_grades.where(F.col("grade").between(0, 100))
    band = F.least(F.floor(F.col("grade") / 10) * 10, F.lit(90)).cast("int")
    counts = in_range.groupBy("course_id", band.alias("band")).agg(F.count(F.lit(1)).alias("n"))
    return counts.join(_course_ids(gb), "course_id", "left_semi")


def course_grade_percentiles_approx(gb: Gradebook) -> DataFrame:
    """Approximate quartiles per course (mergeable rank sketches)."""
    q = F.percentile_approx("grade", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    per_course = _grades(gb).groupBy("course_id").agg(
        q.alias("q"), F.count("grade").alias("n_grades")
    ).join(_course_ids(gb), "course_id", "left_semi")
    return per_course.select(
        "course_id",
        F.col("q")[0].cast("int").alias("p25"),
        F.col("q")[1].cast("int").alias("p50"),
        F.col("q")[2].cast("int").alias("p75"),
        "n_grades",
    )


def grade_percentile_in_course(gb: Gradebook) -> DataFrame:
    """Each grade's share of strictly lower grades in its course."""
    rows = _grades(gb).select("student_id", "course_id", "grade")
    return percent_rank_within(rows, "course_id", "grade", parts=_course_ids(gb)).select(
        "student_id", "course_id", "grade", "pct"
    )


def top_students_per_course(gb: Gradebook, k: int = TOP_K) -> DataFrame:
    """Grade rows ranked k or better in their course; ties all stay."""
    rows = _grades(gb).select("course_id", "student_id", "grade")
    return top_k(rows, "course_id", "grade", k, parts=_course_ids(gb)).select("course_id", "student_id", "grade", "rank")


def exam_vs_credit_averages(gb: Gradebook) -> DataFrame:
    """Grade figures of exam courses against credit courses (and unknown)."""
    per_course = gb.course_grades.where(F.col("course_id").isNotNull()).groupBy("course_id").agg(
        F.sum("grade").alias("total"), F.count("grade").alias("n")
    )
    kinds = gb.courses.select(F.col("id").alias("course_id"), "is_exam")
    return (
        per_course.join(kinds, "course_id")
        .groupBy("is_exam")
        .agg(
            F.count(F.lit(1)).alias("n_courses"),
            F.sum("n").cast("bigint").alias("n_grades"),
            F.sum("total").alias("total"),
        )
        .select(
            "is_exam", "n_courses", "n_grades",
            F.when(F.col("n_grades") > 0, F.col("total") / F.col("n_grades")).cast("double").alias("avg_grade"),
        )
    )


def course_enrolment_by_id(gb: Gradebook) -> DataFrame:
    """Enrolment and grade counts per course id; shared names stay apart."""
    enrolled = enrolment_rows(gb.students).where(F.col("course_id").isNotNull()).select(
        "student_id", "course_id"
    )
    graded = gb.course_grades.where(F.col("course_id").isNotNull()).select("student_id", "course_id")
    n_enrol = enrolled.groupBy("course_id").agg(F.count(F.lit(1)).alias("n_enrolments"))
    n_graded = graded.groupBy("course_id").agg(F.count(F.lit(1)).alias("n_graded"))
    n_students = (
        enrolled.unionByName(graded)
        .where(F.col("student_id").isNotNull())
        .distinct()
        .groupBy("course_id")
        .agg(F.count(F.lit(1)).alias("n_students"))
    )
    courses = gb.courses.select(F.col("id").alias("course_id"), "name")
    out = courses.join(n_enrol, "course_id", "left").join(n_graded, "course_id", "left").join(
        n_students, "course_id", "left"
    )
    return out.select(
        "course_id", "name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("n_enrolments", "n_graded", "n_students")],
    )


def courses_without_enrolments(gb: Gradebook) -> DataFrame:
    """Courses whose id is in no student's course array."""
    enrolled = enrolment_rows(gb.students).where(F.col("course_id").isNotNull()).select(
        F.col("course_id").alias("id")
    )
    return gb.courses.join(enrolled, "id", "left_anti").select("id", "name")


def course_co_enrolment_pairs(gb: Gradebook) -> DataFrame:
    """Students enrolled in both courses of every co-occurring pair.

    Enrolments are shuffled once, by student, and paired where they lie.
    """
    return co_enrolment_counts(valid_enrolments(gb.students, gb.courses))


def co_enrolment_counts(enrolled: DataFrame) -> DataFrame:
    """Pair counts from distinct (student_id, course_id) enrolments."""
    sets = enrolled.groupBy("student_id").agg(F.sort_array(F.collect_list("course_id")).alias("s"))
    return _pair_counts(sets)


def _pair_counts(sets: DataFrame) -> DataFrame:
    """Each student's sorted set is paired inside the row with array
    functions, so pairs are only ever formed within one student's own
    list; the counts then combine map-side."""
    pairs = F.flatten(
        F.transform(
            "s",
            lambda a, i: F.transform(
                F.slice("s", i + 2, F.greatest(F.size("s") - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("course_a"), b.alias("course_b")),
            ),
        )
    )
    return (
        sets.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.course_a").alias("course_a"), F.col("p.course_b").alias("course_b"))
        .agg(F.count(F.lit(1)).alias("n_students"))
    )


def distinct_students_per_course_approx(gb: Gradebook) -> DataFrame:
    """HyperLogLog++ estimate of distinct students per course id."""
    return (
        gb.course_grades.where(F.col("course_id").isNotNull())
        .groupBy("course_id")
        .agg(F.approx_count_distinct("student_id", DISTINCT_RSD).cast("double").alias("approx_students"))
    )


def popular_courses(gb: Gradebook, min_share: float = POPULAR_SHARE) -> DataFrame:
    """Courses holding at least ``min_share`` of all grade rows.

    Counting per course is a partial-then-final aggregate whose output has
    one row per course, so the shares are computed exactly; the total is
    a scalar subquery over the same counts.
    """
    per_course = gb.course_grades.groupBy("course_id").agg(F.count(F.lit(1)).alias("c"))
    total = per_course.agg(F.sum("c")).scalar()
    return per_course.where(F.col("course_id").isNotNull()).select(
        "course_id", (F.col("c") / total).cast("double").alias("share")
    ).where(F.col("share") >= min_share)


def group_course_average(gb: Gradebook) -> DataFrame:
    """Average grade of each existing group in each existing course."""
    members = gb.students.join(
        gb.study_groups.select(F.col("id").alias("group_id")), "group_id", "left_semi"
    ).select(F.col("id").alias("student_id"), "group_id")
    per_pair = (
        gb.course_grades.groupBy("student_id", "course_id")
        .agg(F.sum("grade").alias("total"), F.count("grade").alias("n"))
    )
    return (
        per_pair.join(members, "student_id")
        .groupBy("group_id", "course_id")
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_students"))
        .join(_course_ids(gb), "course_id", "left_semi")
        .select(
            "group_id", "course_id",
            F.when(F.col("n") > 0, F.col("total") / F.col("n")).cast("double").alias("avg_grade"),
            "n_students",
        )
    )


def course_pass_rates(gb: Gradebook) -> DataFrame:
    """Share of each course's non-null grades at or above its min_grade.

    Grades are first counted per (course, grade), a small table even for a
    course holding many grades, then compared with the course's pass mark.
    Courses without a declared min_grade get a NULL rate.
    """
    counts = (
        gb.course_grades.where(F.col("grade").isNotNull() & F.col("course_id").isNotNull())
        .groupBy("course_id", "grade")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    marks = gb.courses.select(
        F.col("id").alias("course_id"), "name", "is_exam", F.col("min_grade").alias("pass_mark")
    )
    passed = F.when(F.col("pass_mark").isNotNull(), F.when(F.col("grade") >= F.col("pass_mark"), F.col("n")).otherwise(0))
    per_course = counts.join(marks, "course_id").groupBy("course_id", "name", "is_exam", "pass_mark").agg(
        F.sum("n").alias("n_grades"), F.sum(passed).alias("n_passed")
    )
    return per_course.select(
        "course_id", "name", "is_exam", "pass_mark",
        F.col("n_grades").cast("bigint").alias("n_grades"),
        F.col("n_passed").cast("bigint").alias("n_passed"),
        (F.col("n_passed") / F.col("n_grades")).cast("double").alias("pass_rate"),
    )


COURSE_PASS_RATES_SQL = """
SELECT c.id AS course_id, c.name, c.is_exam, c.min_grade AS pass_mark,
       COUNT(g.grade) AS n_grades,
       CASE WHEN c.min_grade IS NULL THEN NULL ELSE COUNT(*) FILTER (WHERE g.grade >= c.min_grade) END AS n_passed,
       CASE WHEN c.min_grade IS NULL THEN NULL
            ELSE (COUNT(*) FILTER (WHERE g.grade >= c.min_grade))::DOUBLE / COUNT(g.grade) END AS pass_rate
FROM course_grades g JOIN courses c ON c.id = g.course_id
WHERE g.grade IS NOT NULL
GROUP BY c.id, c.name, c.is_exam, c.min_grade
"""

COURSE_GRADE_SUMMARY_SQL = """
SELECT c.id AS course_id, c.name, COUNT(*) AS n_rows, COUNT(g.grade) AS n_grades,
       MIN(g.grade) AS min_grade, MAX(g.grade) AS max_grade, AVG(g.grade)::DOUBLE AS avg_grade,
       STDDEV_SAMP(g.grade)::DOUBLE AS stddev_grade
FROM courses c JOIN course_grades g ON g.course_id = c.id
GROUP BY c.id, c.name
"""

COURSE_MEDIAN_GRADE_SQL = """
SELECT g.course_id, MEDIAN(g.grade)::DOUBLE AS median_grade, COUNT(g.grade) AS n_grades
FROM course_grades g WHERE g.grade IS NOT NULL AND g.course_id IN (SELECT id FROM courses)
GROUP BY g.course_id
"""

COURSE_GRADE_HISTOGRAM_SQL = """
SELECT g.course_id, LEAST(FLOOR(g.grade / 10) * 10, 90)::INTEGER AS band, COUNT(*) AS n
FROM course_grades g
WHERE g.grade BETWEEN 0 AND 100 AND g.course_id IN (SELECT id FROM courses)
GROUP BY 1, 2
"""

GRADE_PERCENTILE_IN_COURSE_SQL = """
SELECT student_id, course_id, grade,
       CASE WHEN COUNT(*) OVER (PARTITION BY course_id) = 1 THEN 0.0
            ELSE PERCENT_RANK() OVER (PARTITION BY course_id ORDER BY grade) END AS pct
FROM course_grades
WHERE grade IS NOT NULL AND course_id IN (SELECT id FROM courses)
"""

TOP_STUDENTS_PER_COURSE_SQL = """
SELECT course_id, student_id, grade, rnk::INTEGER AS rank FROM (
    SELECT course_id, student_id, grade,
           RANK() OVER (PARTITION BY course_id ORDER BY grade DESC) AS rnk
    FROM course_grades
    WHERE grade IS NOT NULL AND course_id IN (SELECT id FROM courses)
) WHERE rnk <= 3
"""

EXAM_VS_CREDIT_AVERAGES_SQL = """
SELECT c.is_exam, COUNT(DISTINCT c.id) AS n_courses, COUNT(g.grade) AS n_grades,
       AVG(g.grade)::DOUBLE AS avg_grade
FROM course_grades g JOIN courses c ON g.course_id = c.id
GROUP BY c.is_exam
"""

COURSE_ENROLMENT_BY_ID_SQL = """
WITH e AS (SELECT id AS student_id, UNNEST(courses_ids) AS course_id FROM students),
ne AS (SELECT course_id, COUNT(*) AS n FROM e WHERE course_id IS NOT NULL GROUP BY 1),
ng AS (SELECT course_id, COUNT(*) AS n FROM course_grades WHERE course_id IS NOT NULL GROUP BY 1),
ns AS (
    SELECT course_id, COUNT(DISTINCT student_id) AS n FROM (
        SELECT student_id, course_id FROM e WHERE course_id IS NOT NULL
        UNION ALL SELECT student_id, course_id FROM course_grades WHERE course_id IS NOT NULL
    ) WHERE student_id IS NOT NULL GROUP BY 1
)
SELECT c.id AS course_id, c.name, COALESCE(ne.n, 0) AS n_enrolments,
       COALESCE(ng.n, 0) AS n_graded, COALESCE(ns.n, 0) AS n_students
FROM courses c LEFT JOIN ne ON ne.course_id = c.id LEFT JOIN ng ON ng.course_id = c.id
LEFT JOIN ns ON ns.course_id = c.id
"""

COURSES_WITHOUT_ENROLMENTS_SQL = """
SELECT c.id, c.name FROM courses c
WHERE c.id NOT IN (
    SELECT x FROM (SELECT UNNEST(courses_ids) AS x FROM students) WHERE x IS NOT NULL
)
"""

COURSE_CO_ENROLMENT_PAIRS_SQL = """
WITH s AS (
    SELECT DISTINCT e.student_id, e.course_id
    FROM (SELECT id AS student_id, UNNEST(courses_ids) AS course_id FROM students) e
    JOIN courses c ON c.id = e.course_id
)
SELECT a.course_id AS course_a, b.course_id AS course_b, COUNT(*) AS n_students
FROM s a JOIN s b ON a.student_id = b.student_id AND a.course_id < b.course_id
GROUP BY 1, 2
"""

POPULAR_COURSES_SQL = """
SELECT course_id, (COUNT(*) / (SELECT COUNT(*) FROM course_grades))::DOUBLE AS share
FROM course_grades WHERE course_id IS NOT NULL
GROUP BY course_id
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM course_grades)
"""

GROUP_COURSE_AVERAGE_SQL = """
SELECT s.group_id, g.course_id, AVG(g.grade)::DOUBLE AS avg_grade,
       COUNT(DISTINCT s.id) AS n_students
FROM students s
JOIN study_groups sg ON sg.id = s.group_id
JOIN course_grades g ON g.student_id = s.id
JOIN courses c ON c.id = g.course_id
GROUP BY s.group_id, g.course_id
"""
