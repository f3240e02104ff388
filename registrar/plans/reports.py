"""The gradebook's listing and summary reports.

Each report is an inner join of the grade rows with their students and
courses followed by a filter or an aggregate.  Aggregates are computed per
course or per student id *before* joining the dimension tables, so the
join sees one row per key instead of one row per grade and a course that
holds a tenth of all grades is combined map-side like any other.  The
reports with a row limit owe ten rows in no particular order: listings
return any ten rows (Spark can stop scanning early), grouped reports the
first ten names in code-point order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.operators.ordered import TASK_ROWS
from registrar.operators.peers import beats_all_peers, group_members
from registrar.session import checkpoint_root, sent_if_few, tasks_for
from registrar.sources.tables import Gradebook

REPORT_LIMIT = 10
GRADE_THRESHOLD = 80


def grade_listing(gb: Gradebook) -> DataFrame:
    """Every grade row with its student's and course's names.

    Rows whose student or course is unknown drop out; repeated grade rows
    repeat; NULL grades stay.
    """
    grades = gb.course_grades.select("student_id", "course_id", "grade")
    students = gb.students.select(
        F.col("id").alias("student_id"), "first_name", "last_name"
    )
    courses = gb.courses.select(F.col("id").alias("course_id"), "name")
    return grades.join(students, "student_id").join(courses, "course_id").select(
        "first_name", "last_name", "name", "grade"
    )


def student_grades(gb: Gradebook, limit: int | None = REPORT_LIMIT) -> DataFrame:
    """Students' grades by course with names: any ``limit`` rows."""
    listing = grade_listing(gb)
    return listing if limit is None else listing.limit(limit)


def grades_above_threshold(
    gb: Gradebook, threshold: int = GRADE_THRESHOLD, limit: int | None = REPORT_LIMIT
) -> DataFrame:
    """Grades strictly above ``threshold`` with names: any ``limit`` rows.

    The filter reaches the Parquet scan of the grade table, before the joins.
    """
    listing = grade_listing(gb).where(F.col("grade") > threshold)
    return listing if limit is None else listing.limit(limit)


def _student_grade_totals(gb: Gradebook) -> DataFrame:
    return gb.course_grades.groupBy("student_id").agg(
        F.sum("grade").alias("total"), F.count("grade").alias("n"), F.count(F.lit(1)).alias("rows")
    )


def _course_grade_totals(gb: Gradebook) -> DataFrame:
    return gb.course_grades.where(F.col("course_id").isNotNull()).groupBy("course_id").agg(
        F.sum("grade").alias("total"),
        F.count("grade").alias("n"),
        F.max("grade").alias("top"),
    )


def _mean(total: str = "total", n: str = "n") -> F.Column:
    return F.when(F.col(n) > 0, F.col(total) / F.col(n)).cast("double")


def group_average_grade(gb: Gradebook, limit: int | None = REPORT_LIMIT) -> DataFrame:
    """Mean grade per study-group name over all members' grade rows.

    Groups sharing a full name merge.  Grades are summed per student first,
    then per group name.
    """
    per_student = _student_grade_totals(gb)
    members = gb.students.select(F.col("id").alias("student_id"), "group_id")
    groups = gb.study_groups.select(F.col("id").alias("group_id"), "full_name")
    merged = (
        per_student.join(members, "student_id")
        .join(groups, "group_id")
        .groupBy("full_name")
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        .select("full_name", _mean().alias("avg_grade"))
    )
    if limit is None:
        return merged
    return merged.orderBy(F.asc_nulls_last("full_name")).limit(limit)


def course_max_grade(gb: Gradebook, limit: int | None = REPORT_LIMIT) -> DataFrame:
    """Highest awarded grade per course name (not the declared maximum)."""
    courses = gb.courses.select(F.col("id").alias("course_id"), "name")
    merged = (
        _course_grade_totals(gb)
        .join(courses, "course_id")
        .groupBy("name")
        .agg(F.max("top").alias("max_grade"))
    )
    if limit is None:
        return merged
    return merged.orderBy(F.asc_nulls_last("name")).limit(limit)


def course_average_grade(gb: Gradebook) -> DataFrame:
    """Mean grade per course name; names without grade rows are absent."""
    courses = gb.courses.select(F.col("id").alias("course_id"), "name")
    return (
        _course_grade_totals(gb)
        .join(courses, "course_id")
        .groupBy("name")
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        .select("name", _mean().alias("avg_grade"))
    )


def course_enrolment_count(gb: Gradebook) -> DataFrame:
    """Enrolments per course name, graded or not, repeats included."""
    per_course = (
        gb.enrolments()
        .where(F.col("course_id").isNotNull())
        .groupBy("course_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    courses = gb.courses.select(F.col("id").alias("course_id"), "name")
    return (
        per_course.join(courses, "course_id")
        .groupBy("name")
        .agg(F.sum("n").cast("bigint").alias("student_count"))
    )


def results_above_all_peers(gb: Gradebook) -> DataFrame:
    """Enrolled, graded results that beat every other group member's average.

    For each student s in an existing group, each enrolment of s in a
    course and each grade row of that pair (repeats multiply), the mean
    grade per (s, course name) must exceed the overall average of every
    other graded student of the group.  A student without peers always
    qualifies; a peer whose grades are all NULL blocks the group; ties
    lose.
    """
    students = gb.students.join(
        gb.study_groups.select(F.col("id").alias("group_id")), "group_id", "left_semi"
    )
    courses = gb.courses.select(F.col("id").alias("course_id"), "name")
    # Grades and enrolments are moved once, to their student's task, where the
    # means per pair and per name are both worked out.
    rows = gb.course_grades.select("student_id", "course_id", "grade", F.lit(False).alias("enrolled")).unionAll(
        gb.enrolments().select("student_id", "course_id", F.lit(None).cast("int"), F.lit(True)))
    pairs = (
        rows.where("student_id IS NOT NULL AND course_id IS NOT NULL")
        .repartition(tasks_for(gb.course_grades, TASK_ROWS), "student_id")
        .groupBy("student_id", "course_id")
        .agg(F.sum("grade").alias("total"), F.count("grade").alias("n"),
             F.count_if("enrolled").alias("copies"), F.count_if(~F.col("enrolled")).alias("graded"))
        .where("copies > 0 AND graded > 0")
    )
    # Each grade row meets each copy of its enrolment: repeats multiply.
    results = (
        pairs.join(sent_if_few(courses), "course_id")
        .groupBy("student_id", "name")
        .agg(F.try_divide(F.sum(F.col("total") * F.col("copies")), F.sum(F.col("n") * F.col("copies"))).alias("v"))
    )
    people = students.select(
        F.col("id").alias("student_id"), "group_id", "first_name", "last_name"
    )
    candidates = results.join(people, "student_id")
    # One row per graded student, read four times by the peer comparison:
    # materialised once in the checkpoint folder instead of recomputed.
    checkpoint_root(gb.students.sparkSession)
    members = group_members(gb.students, gb.course_grades).checkpoint(eager=True)
    return beats_all_peers(candidates, members, "v")


def grades_above_all_peers(gb: Gradebook) -> DataFrame:
    """Students and courses of the results that beat all peers, sorted by
    first and last name, NULLs last."""
    return results_above_all_peers(gb).orderBy(
        F.asc_nulls_last("first_name"), F.asc_nulls_last("last_name")
    ).select("first_name", "last_name", "name")


# SQL stating each report's result, for DuckDB over the same tables.

GRADE_LISTING_SQL = """
SELECT s.first_name, s.last_name, c.name, g.grade
FROM course_grades g
JOIN students s ON g.student_id = s.id
JOIN courses c ON g.course_id = c.id
"""

GRADES_ABOVE_THRESHOLD_FULL_SQL = """
SELECT s.first_name, s.last_name, c.name, g.grade
FROM course_grades g
JOIN students s ON g.student_id = s.id
JOIN courses c ON g.course_id = c.id
WHERE g.grade > 80
"""

GROUP_AVERAGE_GRADE_FULL_SQL = """
SELECT sg.full_name, AVG(g.grade)::DOUBLE AS avg_grade
FROM students s
JOIN study_groups sg ON s.group_id = sg.id
JOIN course_grades g ON s.id = g.student_id
GROUP BY sg.full_name
"""

GROUP_AVERAGE_GRADE_FIRST_TEN_SQL = GROUP_AVERAGE_GRADE_FULL_SQL + """
ORDER BY sg.full_name NULLS LAST
LIMIT 10
"""

COURSE_MAX_GRADE_FULL_SQL = """
SELECT c.name, MAX(g.grade) AS max_grade
FROM course_grades g
JOIN courses c ON g.course_id = c.id
GROUP BY c.name
"""

COURSE_MAX_GRADE_FIRST_TEN_SQL = COURSE_MAX_GRADE_FULL_SQL + """
ORDER BY c.name NULLS LAST
LIMIT 10
"""

COURSE_AVERAGE_GRADE_SQL = """
SELECT c.name, AVG(g.grade)::DOUBLE AS avg_grade
FROM courses c
JOIN course_grades g ON c.id = g.course_id
GROUP BY c.name
"""

COURSE_ENROLMENT_COUNT_SQL = """
WITH student_courses AS (
    SELECT s.id AS student_id, UNNEST(s.courses_ids) AS course_id FROM students s
)
SELECT c.name, COUNT(sc.student_id) AS student_count
FROM courses c
JOIN student_courses sc ON c.id = sc.course_id
GROUP BY c.name
"""
