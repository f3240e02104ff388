"""Integrity reports over the raw gradebook.

Each function lists the rows that break one family of declared rules, so a
data team can see what a load or normalisation would reject and why.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.functions.arrays import TASK_STUDENTS, enrolment_rows, member_rows, valid_enrolments
from registrar.functions.text import letter_form, normal_name, trimmed_length
from registrar.operators import integrity
from registrar.session import tasks_for
from registrar.sources import schemas
from registrar.sources.tables import Gradebook


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def grade_key_violations(gb: Gradebook) -> DataFrame:
    """course_grades keys (student_id, course_id) that repeat or have a null part."""
    return integrity.key_violations(gb.course_grades, ["student_id", "course_id"])


def enrolment_pair_repeats(gb: Gradebook) -> DataFrame:
    """(student, course) pairs occurring more than once in one course array."""
    pairs = enrolment_rows(gb.students).select("student_id", "course_id")
    return integrity.unique_violations(pairs, ["student_id", "course_id"])


def course_name_repeats(gb: Gradebook) -> DataFrame:
    """The unique rule on course names tested against the existing rows."""
    return integrity.unique_rule_violations(gb.courses, schemas.UNIQUE_COURSE_NAME, ["name"])


def orphan_references(gb: Gradebook) -> DataFrame:
    """Non-null references without a parent row, one row per child value."""
    students, grades, courses, groups = gb.students, gb.course_grades, gb.courses, gb.study_groups
    group_orphans = integrity.foreign_key_violations(students, "group_id", groups, "id").select(
        F.lit("students.group_id").alias("relation"),
        F.col("id").alias("child_id"), F.col("group_id").alias("missing_id"),
    )
    student_orphans = integrity.foreign_key_violations(grades, "student_id", students, "id").select(
        F.lit("course_grades.student_id").alias("relation"),
        F.col("student_id").alias("child_id"), F.col("student_id").alias("missing_id"),
    )
    course_orphans = integrity.foreign_key_violations(grades, "course_id", courses, "id").select(
        F.lit("course_grades.course_id").alias("relation"),
        F.col("student_id").alias("child_id"), F.col("course_id").alias("missing_id"),
    )
    element_orphans = integrity.foreign_key_violations(
        enrolment_rows(students), "course_id", courses, "id"
    ).select(
        F.lit("students.courses_ids").alias("relation"),
        F.col("student_id").alias("child_id"), F.col("course_id").alias("missing_id"),
    )
    return _union([group_orphans, student_orphans, course_orphans, element_orphans])


def missing_required_values(gb: Gradebook) -> DataFrame:
    """One row per row and required column holding NULL."""
    frames = []
    for table, column in schemas.REQUIRED_COLUMNS:
        df = gb.table(table)
        frames.append(
            integrity.null_violations(df, column).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                F.col(schemas.ROW_ID_COLUMN[table]).alias("row_id"),
            )
        )
    return _union(frames)


def overlong_text_values(gb: Gradebook) -> DataFrame:
    """Text values over their declared limit once trailing spaces are dropped."""
    frames = []
    for table, column, limit in schemas.MAX_LENGTHS:
        df = gb.table(table)
        frames.append(
            integrity.length_violations(df, column, limit).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                F.col(schemas.ROW_ID_COLUMN[table]).alias("row_id"),
                F.col("value_length").cast("int").alias("value_length"),
            )
        )
    return _union(frames)


def group_membership_mismatches(gb: Gradebook) -> DataFrame:
    """Disagreements between the groups' stored member arrays and
    students.group_id, which is authoritative.

    'not_listed': a student of an existing group missing from its array.
    'listed_wrongly': an array element naming no student of that group.
    Every (student, group) pair is looked at once, with who names it.
    """
    pair = lambda listed: ("student_id", "group_id", F.lit(listed).alias("listed"), F.lit(not listed).alias("actual"))
    listed = member_rows(gb.study_groups).where(F.col("student_id").isNotNull()).select(*pair(True))
    actual = gb.students.where(F.col("group_id").isNotNull()).select(
        F.col("id").alias("student_id"), "group_id").select(*pair(False))
    # Hardly any pair repeats within a file, so none are combined before the shuffle.
    pairs = listed.unionAll(actual).repartition(tasks_for(gb.students, TASK_STUDENTS), "student_id").groupBy(
        "student_id", "group_id").agg(F.max("listed").alias("listed"), F.max("actual").alias("actual"))
    existing = gb.study_groups.select(F.col("id").alias("group_id"), F.lit(True).alias("exists")).distinct()
    return pairs.where("listed <> actual").join(existing, "group_id", "left").where("listed OR exists").select(
        "student_id", "group_id", F.when(F.col("listed"), "listed_wrongly").otherwise("not_listed").alias("kind"))


def grades_outside_course_bounds(gb: Gradebook) -> DataFrame:
    """Grades below their course's min_grade or above its max_grade; a null
    bound does not restrict."""
    bounds = gb.courses.select(F.col("id").alias("course_id"), "min_grade", "max_grade")
    joined = gb.course_grades.where(F.col("grade").isNotNull()).join(bounds, "course_id")
    outside = F.coalesce(F.col("grade") < F.col("min_grade"), F.lit(False)) | F.coalesce(
        F.col("grade") > F.col("max_grade"), F.lit(False)
    )
    return joined.where(outside).select("student_id", "course_id", "grade", "min_grade", "max_grade")


def course_name_clusters(gb: Gradebook) -> DataFrame:
    """Course names equal after Unicode NFC, blank folding and lower case.

    The normal form is computed once per course row (a vectorised helper);
    grouping then runs as an ordinary aggregate.
    """
    normal = gb.courses.where(F.col("name").isNotNull()).select(
        "id", normal_name(F.col("name")).alias("normal_name")
    )
    return (
        normal.groupBy("normal_name")
        .agg(F.sort_array(F.collect_list("id")).alias("course_ids"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def grade_letter_counts(gb: Gradebook) -> DataFrame:
    """How the hand-entered letters are spelled: rows per trimmed,
    upper-cased grade_str (NULL is its own row)."""
    return gb.course_grades.groupBy(letter_form("grade_str").alias("letter")).agg(
        F.count(F.lit(1)).alias("n")
    )


def distinct_course_grades(gb: Gradebook) -> DataFrame:
    """course_grades without exact repeated rows (nulls equal to nulls)."""
    return gb.course_grades.distinct()


def grades_without_enrolment(gb: Gradebook) -> DataFrame:
    """Grade keys of known students whose course is not in their array."""
    grades = gb.course_grades.where(F.col("course_id").isNotNull())
    known = grades.join(
        gb.students.select(F.col("id").alias("student_id")), "student_id", "left_semi"
    )
    enrolled = enrolment_rows(gb.students).where(F.col("course_id").isNotNull()).select(
        "student_id", "course_id"
    ).distinct()
    return (
        known.join(enrolled, ["student_id", "course_id"], "left_anti")
        .groupBy("student_id", "course_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def ungraded_enrolments(gb: Gradebook) -> DataFrame:
    """Distinct valid enrolments without any grade row (NULL grades count)."""
    enrolled = valid_enrolments(gb.students, gb.courses).select("student_id", "course_id")
    graded = gb.course_grades.select("student_id", "course_id")
    return enrolled.join(graded, ["student_id", "course_id"], "left_anti")


def rule_violation_counts(gb: Gradebook) -> DataFrame:
    """Offending-row counts for every declared rule, in one fixed list.

    primary_key counts rows whose key has a null part or repeats;
    not_null, max_length and foreign_key count offending rows.  Every rule
    is a separate aggregate over a pruned scan; all of them are unioned so
    that Spark runs them as one job.
    """
    frames = []
    for table, cols in schemas.PRIMARY_KEYS.items():
        offending = integrity.key_violations(gb.table(table), list(cols))
        frames.append(offending.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations")).select(
            F.lit(table).alias("table_name"), F.lit("primary_key").alias("rule"),
            F.lit(",".join(cols)).alias("column_name"), "violations",
        ))
    frames.extend(_column_rule_counts(gb))
    for child, column, parent, key in schemas.FOREIGN_KEYS:
        offending = integrity.foreign_key_violations(gb.table(child), column, gb.table(parent), key)
        frames.append(_count_rows(offending, child, "foreign_key", column))
    return _union(frames).withColumn("violations", F.col("violations").cast("bigint"))


def _column_rule_counts(gb: Gradebook) -> list[DataFrame]:
    """NOT NULL and length rules need no shuffle: all rules of one table are
    counted in a single pass over its pruned columns, then unpivoted."""
    frames = []
    for table in schemas.GRADEBOOK_TABLES:
        rules = [("not_null", c, F.col(c).isNull())
                 for t, c in schemas.REQUIRED_COLUMNS if t == table]
        rules += [("max_length", c, trimmed_length(c) > limit)
                  for t, c, limit in schemas.MAX_LENGTHS if t == table]
        if not rules:
            continue
        counts = gb.table(table).agg(
            *[F.count_if(cond).alias(f"{rule}:{col}") for rule, col, cond in rules]
        )
        pairs = ", ".join(f"'{rule}', '{col}', `{rule}:{col}`" for rule, col, _ in rules)
        frames.append(counts.selectExpr(f"stack({len(rules)}, {pairs}) AS (rule, column_name, violations)")
                      .select(F.lit(table).alias("table_name"), "rule", "column_name", "violations"))
    return frames


def _count_rows(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
        F.lit(column).alias("column_name"), "violations",
    )


# SQL stating each check's result, for DuckDB over the same tables.

GRADE_KEY_VIOLATIONS_SQL = """
SELECT student_id, course_id, COUNT(*) AS n
FROM course_grades
GROUP BY student_id, course_id
HAVING COUNT(*) > 1 OR student_id IS NULL OR course_id IS NULL
"""

ENROLMENT_PAIR_REPEATS_SQL = """
WITH pairs AS (SELECT id AS student_id, UNNEST(courses_ids) AS course_id FROM students)
SELECT student_id, course_id, COUNT(*) AS n
FROM pairs WHERE course_id IS NOT NULL
GROUP BY student_id, course_id HAVING COUNT(*) > 1
"""

COURSE_NAME_REPEATS_SQL = """
SELECT 'unique_course_name' AS constraint_name, name, COUNT(*) AS n
FROM courses WHERE name IS NOT NULL
GROUP BY name HAVING COUNT(*) > 1
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'students.group_id' AS relation, s.id AS child_id, s.group_id AS missing_id
FROM students s WHERE s.group_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM study_groups g WHERE g.id = s.group_id)
UNION ALL
SELECT 'course_grades.student_id', g.student_id, g.student_id
FROM course_grades g WHERE g.student_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM students s WHERE s.id = g.student_id)
UNION ALL
SELECT 'course_grades.course_id', g.student_id, g.course_id
FROM course_grades g WHERE g.course_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM courses c WHERE c.id = g.course_id)
UNION ALL
SELECT 'students.courses_ids', e.student_id, e.course_id
FROM (SELECT id AS student_id, UNNEST(courses_ids) AS course_id FROM students) e
WHERE e.course_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM courses c WHERE c.id = e.course_id)
"""

MISSING_REQUIRED_VALUES_SQL = """
SELECT 'courses' AS table_name, 'name' AS column_name, id AS row_id FROM courses WHERE name IS NULL
UNION ALL SELECT 'courses', 'is_exam', id FROM courses WHERE is_exam IS NULL
UNION ALL SELECT 'study_groups', 'full_name', id FROM study_groups WHERE full_name IS NULL
UNION ALL SELECT 'study_groups', 'short_name', id FROM study_groups WHERE short_name IS NULL
UNION ALL SELECT 'students', 'first_name', id FROM students WHERE first_name IS NULL
UNION ALL SELECT 'students', 'last_name', id FROM students WHERE last_name IS NULL
"""

OVERLONG_TEXT_VALUES_SQL = """
SELECT 'courses' AS table_name, 'name' AS column_name, id AS row_id,
       length(rtrim(name, ' '))::INTEGER AS value_length
FROM courses WHERE length(rtrim(name, ' ')) > 100
UNION ALL SELECT 'study_groups', 'full_name', id, length(rtrim(full_name, ' '))
FROM study_groups WHERE length(rtrim(full_name, ' ')) > 100
UNION ALL SELECT 'study_groups', 'short_name', id, length(rtrim(short_name, ' '))
FROM study_groups WHERE length(rtrim(short_name, ' ')) > 50
UNION ALL SELECT 'students', 'first_name', id, length(rtrim(first_name, ' '))
FROM students WHERE length(rtrim(first_name, ' ')) > 50
UNION ALL SELECT 'students', 'last_name', id, length(rtrim(last_name, ' '))
FROM students WHERE length(rtrim(last_name, ' ')) > 50
UNION ALL SELECT 'course_grades', 'grade_str', student_id, length(rtrim(grade_str, ' '))
FROM course_grades WHERE length(rtrim(grade_str, ' ')) > 10
"""

GROUP_MEMBERSHIP_MISMATCHES_SQL = """
WITH listed AS (
    SELECT DISTINCT id AS group_id, UNNEST(students_ids) AS student_id FROM study_groups
)
SELECT s.id AS student_id, s.group_id, 'not_listed' AS kind
FROM students s JOIN study_groups g ON s.group_id = g.id
WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.group_id = s.group_id AND l.student_id = s.id)
UNION
SELECT l.student_id, l.group_id, 'listed_wrongly'
FROM listed l
WHERE l.student_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM students s WHERE s.id = l.student_id AND s.group_id = l.group_id)
"""

GRADES_OUTSIDE_COURSE_BOUNDS_SQL = """
SELECT g.student_id, g.course_id, g.grade, c.min_grade, c.max_grade
FROM course_grades g JOIN courses c ON g.course_id = c.id
WHERE g.grade IS NOT NULL
  AND (COALESCE(g.grade < c.min_grade, FALSE) OR COALESCE(g.grade > c.max_grade, FALSE))
"""

GRADE_LETTER_COUNTS_SQL = """
SELECT upper(regexp_replace(grade_str, '^\\s+|\\s+$', '', 'g')) AS letter, COUNT(*) AS n
FROM course_grades GROUP BY 1
"""

DISTINCT_COURSE_GRADES_SQL = """
SELECT DISTINCT student_id, course_id, grade, grade_str FROM course_grades
"""

GRADES_WITHOUT_ENROLMENT_SQL = """
SELECT g.student_id, g.course_id, COUNT(*) AS n
FROM course_grades g JOIN students s ON g.student_id = s.id
WHERE g.course_id IS NOT NULL
  AND NOT COALESCE(list_contains(s.courses_ids, g.course_id), FALSE)
GROUP BY g.student_id, g.course_id
"""

UNGRADED_ENROLMENTS_SQL = """
WITH e AS (
    SELECT DISTINCT x.student_id, x.course_id
    FROM (SELECT id AS student_id, UNNEST(courses_ids) AS course_id FROM students) x
    JOIN courses c ON c.id = x.course_id
)
SELECT e.student_id, e.course_id FROM e
WHERE NOT EXISTS (
    SELECT 1 FROM course_grades g WHERE g.student_id = e.student_id AND g.course_id = e.course_id
)
"""

RULE_VIOLATION_COUNTS_SQL = """
SELECT 'courses' AS table_name, 'primary_key' AS rule, 'id' AS column_name,
       COALESCE(SUM(n), 0)::BIGINT AS violations
FROM (SELECT id, COUNT(*) AS n FROM courses GROUP BY id HAVING COUNT(*) > 1 OR id IS NULL)
UNION ALL SELECT 'study_groups', 'primary_key', 'id', COALESCE(SUM(n), 0)::BIGINT
FROM (SELECT id, COUNT(*) AS n FROM study_groups GROUP BY id HAVING COUNT(*) > 1 OR id IS NULL)
UNION ALL SELECT 'students', 'primary_key', 'id', COALESCE(SUM(n), 0)::BIGINT
FROM (SELECT id, COUNT(*) AS n FROM students GROUP BY id HAVING COUNT(*) > 1 OR id IS NULL)
UNION ALL SELECT 'course_grades', 'primary_key', 'student_id,course_id', COALESCE(SUM(n), 0)::BIGINT
FROM (SELECT student_id, course_id, COUNT(*) AS n FROM course_grades GROUP BY student_id, course_id
      HAVING COUNT(*) > 1 OR student_id IS NULL OR course_id IS NULL)
UNION ALL SELECT 'courses', 'not_null', 'name', COUNT(*) FROM courses WHERE name IS NULL
UNION ALL SELECT 'courses', 'not_null', 'is_exam', COUNT(*) FROM courses WHERE is_exam IS NULL
UNION ALL SELECT 'study_groups', 'not_null', 'full_name', COUNT(*) FROM study_groups WHERE full_name IS NULL
UNION ALL SELECT 'study_groups', 'not_null', 'short_name', COUNT(*) FROM study_groups WHERE short_name IS NULL
UNION ALL SELECT 'students', 'not_null', 'first_name', COUNT(*) FROM students WHERE first_name IS NULL
UNION ALL SELECT 'students', 'not_null', 'last_name', COUNT(*) FROM students WHERE last_name IS NULL
UNION ALL SELECT 'courses', 'max_length', 'name', COUNT(*) FROM courses WHERE length(rtrim(name, ' ')) > 100
UNION ALL SELECT 'study_groups', 'max_length', 'full_name', COUNT(*) FROM study_groups WHERE length(rtrim(full_name, ' ')) > 100
UNION ALL SELECT 'study_groups', 'max_length', 'short_name', COUNT(*) FROM study_groups WHERE length(rtrim(short_name, ' ')) > 50
UNION ALL SELECT 'students', 'max_length', 'first_name', COUNT(*) FROM students WHERE length(rtrim(first_name, ' ')) > 50
UNION ALL SELECT 'students', 'max_length', 'last_name', COUNT(*) FROM students WHERE length(rtrim(last_name, ' ')) > 50
UNION ALL SELECT 'course_grades', 'max_length', 'grade_str', COUNT(*) FROM course_grades WHERE length(rtrim(grade_str, ' ')) > 10
UNION ALL SELECT 'students', 'foreign_key', 'group_id', COUNT(*) FROM students s
  WHERE s.group_id IS NOT NULL AND s.group_id NOT IN (SELECT id FROM study_groups WHERE id IS NOT NULL)
UNION ALL SELECT 'course_grades', 'foreign_key', 'student_id', COUNT(*) FROM course_grades g
  WHERE g.student_id IS NOT NULL AND g.student_id NOT IN (SELECT id FROM students WHERE id IS NOT NULL)
UNION ALL SELECT 'course_grades', 'foreign_key', 'course_id', COUNT(*) FROM course_grades g
  WHERE g.course_id IS NOT NULL AND g.course_id NOT IN (SELECT id FROM courses WHERE id IS NOT NULL)
"""
