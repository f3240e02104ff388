"""The grade submission feed: validation, merging and delivery figures.

Entries arrive with an event time (``submitted_at``) and an arrival time
(``received_at``); some are delivered twice as identical rows.  Later
entries for a (student, course) correct earlier ones and a ``void``
withdraws the grade.  The winner of a key is the entry with the latest
``submitted_at``, ties going to the larger ``submission_id``; arrival
order never matters.  Winners are found with a max over a struct, an
algebraic aggregate that combines map-side, so a key or course holding a
large share of the feed is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.operators.ordered import TASK_ROWS, position_and_previous, running_totals
from registrar.session import tasks_for
from registrar.sources.tables import Gradebook

DAY_MICROS = 86_400_000_000
LATE_MICROS = DAY_MICROS  # an entry is late when it arrives more than a day after entry


def unique_entries(feed: DataFrame) -> DataFrame:
    """One row per submission_id; repeated deliveries are identical copies."""
    return feed.dropDuplicates(["submission_id"])


def delay_micros() -> Column:
    """Arrival delay of an entry in microseconds."""
    return F.unix_micros("received_at") - F.unix_micros("submitted_at")


def utc_day(col: str) -> Column:
    """Calendar date in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(DAY_MICROS)).cast("int"))


def entry_reason(students: DataFrame, courses: DataFrame, entries: DataFrame) -> DataFrame:
    """Attach ``reason``: null for a valid entry, else the first failed check."""
    student_ids = students.select(F.col("id").alias("__sid"), F.lit(True).alias("__s_ok"))
    course_ids = courses.select(F.col("id").alias("__cid"), F.lit(True).alias("__c_ok"))
    checked = entries.join(
        student_ids, F.col("student_id") == F.col("__sid"), "left"
    ).join(course_ids, F.col("course_id") == F.col("__cid"), "left")
    reason = (
        F.when(F.col("course_id").isNull(), F.lit("null_course"))
        .when(F.col("__s_ok").isNull(), F.lit("unknown_student"))
        .when(F.col("__c_ok").isNull(), F.lit("unknown_course"))
    )
    return checked.withColumn("reason", reason).drop("__sid", "__s_ok", "__cid", "__c_ok")


def quarantine_grade_submissions(feed: DataFrame, gb: Gradebook) -> DataFrame:
    """Entries a merge must ignore, one row per submission_id, with the reason."""
    checked = entry_reason(gb.students, gb.courses, unique_entries(feed))
    return checked.where(F.col("reason").isNotNull()).select(
        "submission_id", "student_id", "course_id", "reason"
    )


def valid_entries(feed: DataFrame, gb: Gradebook) -> DataFrame:
    """Entries (once per submission_id) that a merge may apply."""
    checked = entry_reason(gb.students, gb.courses, unique_entries(feed))
    return checked.where(F.col("reason").isNull()).drop("reason")


def latest_entries(entries: DataFrame) -> DataFrame:
    """The winning entry per (student_id, course_id)."""
    best = F.max(
        F.struct("submitted_at", "submission_id", "action", "grade", "grade_str")
    ).alias("w")
    return entries.groupBy("student_id", "course_id").agg(best).select(
        "student_id", "course_id",
        F.col("w.submitted_at").alias("submitted_at"),
        F.col("w.submission_id").alias("submission_id"),
        F.col("w.action").alias("action"),
        F.col("w.grade").alias("grade"),
        F.col("w.grade_str").alias("grade_str"),
    )


def apply_winners(course_grades: DataFrame, winners: DataFrame) -> DataFrame:
    """Grade rows without a winning entry stay as they are (repeats too);
    each key whose winner is a 'set' gets one row; a 'void' leaves none."""
    keys = winners.select("student_id", "course_id")
    kept = course_grades.join(keys, ["student_id", "course_id"], "left_anti")
    sets = winners.where(F.col("action") == "set").select(
        "student_id", "course_id", "grade", "grade_str"
    )
    return kept.select("student_id", "course_id", "grade", "grade_str").unionByName(sets)


def upsert_grade_submissions(feed: DataFrame, gb: Gradebook) -> DataFrame:
    """course_grades with the feed merged in.

    Whether an entry is valid depends only on its student and course, and a
    repeated delivery can't change the latest entry, so the feed is reduced to
    one entry per student and course before anything is looked up.
    """
    checked = entry_reason(gb.students, gb.courses, latest_entries(feed))
    return apply_winners(gb.course_grades, checked.where(F.col("reason").isNull()).drop("reason"))


def grade_change_history(feed: DataFrame) -> DataFrame:
    """Every entry of a (student, course) in time order beside the one before.

    Positions and previous values come from ``position_and_previous``, so a
    pair with a very long history is spread over several tasks.
    """
    columns = ["submission_id", "student_id", "course_id", "submitted_at", "action", "grade"]
    entries = unique_entries(feed.where(F.col("course_id").isNotNull()).select(*columns))
    ordered = position_and_previous(
        entries, ["student_id", "course_id"], ["submitted_at", "submission_id"],
        ["action", "grade"],
    )
    return ordered.select(
        "submission_id", "student_id", "course_id", "seq", "action", "grade",
        "previous_action", "previous_grade",
    )


def course_grade_drift(feed: DataFrame) -> DataFrame:
    """How corrections move grades, per course.

    From the change history, a correction is a 'set' entry whose previous
    entry for the same (student, course) was also a 'set', both with
    non-null grades.  One row per course with corrections: their count,
    the mean and mean absolute change, and how many raised the grade.
    """
    history = grade_change_history(feed)
    corrections = history.where(
        (F.col("action") == "set") & (F.col("previous_action") == "set")
        & F.col("grade").isNotNull() & F.col("previous_grade").isNotNull()
    ).withColumn("change", F.col("grade") - F.col("previous_grade"))
    return corrections.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("n_corrections"),
        F.avg("change").alias("avg_change"),
        F.avg(F.abs("change")).alias("avg_abs_change"),
        F.count_if(F.col("change") > 0).alias("n_raised"),
    )


def student_grade_timeline(feed: DataFrame, gb: Gradebook) -> DataFrame:
    """Each student's overall average after every valid feed entry, in order of
    entry.

    An entry replaces the grades of its course, so it changes the student's sum
    and number of grades by its own less what the entry before it, or the
    gradebook, had there.  The changes are added up along the student's
    history, which may be spread over several tasks.
    """
    entries = valid_entries(feed, gb).select("submission_id", "student_id", "course_id", "submitted_at", "action", "grade")
    ordered = position_and_previous(
        entries, ["student_id", "course_id"], ["submitted_at", "submission_id"], ["action", "grade"], position="nth")
    # Looking for students with entries first would sort all grades in the tasks that add them up.
    grades = gb.course_grades.repartition(tasks_for(gb.course_grades, TASK_ROWS), "student_id")
    stored = grades.groupBy("student_id", "course_id").agg(F.sum("grade").alias("sum"), F.count("grade").alias("n")).checkpoint()
    before = ordered.join(stored, ["student_id", "course_id"], "left")
    kept = lambda action, grade: F.when(F.col(action) == "set", F.col(grade))
    value, last = kept("action", "grade"), kept("previous_action", "previous_grade")
    first = F.col("nth") == 1
    none = lambda c: F.coalesce(c, F.lit(0))
    change = none(value) - none(F.when(first, F.col("sum")).otherwise(last))
    count = value.isNotNull().cast("bigint") - none(F.when(first, F.col("n")).otherwise(last.isNotNull().cast("bigint")))
    changes = before.select("submission_id", "student_id", "submitted_at", change.alias("change"), count.alias("count"))
    totals = running_totals(changes, ["student_id"], ["submitted_at", "submission_id"], ["change", "count"])
    start = stored.groupBy("student_id").agg(F.sum("sum").alias("start_sum"), F.sum("n").alias("start_n"))
    n = F.col("count") + none(F.col("start_n"))
    return totals.join(start, "student_id", "left").select(
        "submission_id", "student_id", "submitted_at", F.col("seq").cast("int").alias("seq"),
        F.when(n > 0, (F.col("change") + none(F.col("start_sum"))) / n).alias("avg_grade"), n.alias("n_grades"))


def late_submissions(feed: DataFrame) -> DataFrame:
    """Entries that reached the feed more than a day after entry."""
    # Copies are equal, so the few late entries are found before any shuffle.
    late = feed.withColumn("__d", delay_micros()).where(F.col("__d") > LATE_MICROS)
    return unique_entries(late).select(
        "submission_id", "student_id", "course_id", "channel",
        (F.col("__d") / F.lit(3_600_000_000)).cast("double").alias("delay_hours"),
    )


def daily_submission_counts(feed: DataFrame) -> DataFrame:
    """Entries per UTC day of entry and channel; sets, voids and late apart."""
    entries = unique_entries(feed)
    return entries.groupBy(utc_day("submitted_at").alias("day"), "channel").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_if(F.col("action") == "set").alias("n_sets"),
        F.count_if(F.col("action") == "void").alias("n_voids"),
        F.count_if(delay_micros() > LATE_MICROS).alias("n_late"),
    )


def arrival_delay_by_channel(feed: DataFrame) -> DataFrame:
    """How long entries take to reach the feed, per channel, in seconds."""
    entries = unique_entries(feed).withColumn("__d", delay_micros() / F.lit(1_000_000))
    return entries.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.avg("__d").cast("double").alias("avg_delay_s"),
        F.max("__d").cast("double").alias("max_delay_s"),
        F.count_if(F.col("__d") > 86_400).alias("n_late"),
    )


def duplicate_deliveries(feed: DataFrame) -> DataFrame:
    """submission_ids delivered more than once, and whether the copies agree."""
    whole_row = F.struct(*[F.col(c) for c in feed.columns])
    return (
        feed.groupBy("submission_id")
        .agg(F.count(F.lit(1)).alias("n_copies"), F.count_distinct(whole_row).alias("__v"))
        .where(F.col("n_copies") > 1)
        .select("submission_id", "n_copies", (F.col("__v") == 1).alias("identical"))
    )


def regrade_counts_per_course(feed: DataFrame) -> DataFrame:
    """Per course: graded pairs, pairs with corrections, pairs ending void."""
    entries = unique_entries(feed).where(F.col("course_id").isNotNull())
    per_pair = entries.groupBy("student_id", "course_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.struct("submitted_at", "submission_id", "action")).alias("last"),
    )
    return per_pair.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(F.col("n") >= 2).alias("n_regraded"),
        F.count_if(F.col("last.action") == "void").alias("n_voided"),
    )


def week_start(col: str) -> Column:
    """Monday of the UTC week holding the timestamp (day 0, 1970-01-01, was
    a Thursday)."""
    day = F.floor(F.unix_micros(col) / F.lit(DAY_MICROS))
    return F.date_from_unix_date((F.floor((day + 3) / 7) * 7 - 3).cast("int"))


def group_grade_trend(feed: DataFrame, gb: Gradebook) -> DataFrame:
    """Weekly figures of valid 'set' entries per study group of the student.

    Entries are counted once per submission_id; the group is the student's
    group_id, which must name an existing group.  One row per (group, UTC
    week of submitted_at) with entries, their mean grade over non-null
    grades, and the number of distinct students.
    """
    sets = valid_entries(feed, gb).where(F.col("action") == "set")
    members = gb.students.join(
        gb.study_groups.select(F.col("id").alias("group_id")), "group_id", "left_semi"
    ).select(F.col("id").alias("student_id"), "group_id")
    return (
        sets.join(members, "student_id")
        .groupBy("group_id", week_start("submitted_at").alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("n_entries"),
            F.avg("grade").alias("avg_grade"),
            F.count_distinct("student_id").alias("n_students"),
        )
    )


_UNIQUE = "(SELECT DISTINCT ON (submission_id) * FROM grade_submissions)"

GROUP_GRADE_TREND_SQL = f"""
WITH v AS (
    SELECT * FROM {_UNIQUE} e
    WHERE e.course_id IS NOT NULL AND e.action = 'set'
      AND e.student_id IN (SELECT id FROM students)
      AND e.course_id IN (SELECT id FROM courses)
)
SELECT s.group_id,
       CAST(date_trunc('week', timezone('UTC', v.submitted_at)) AS DATE) AS week_start,
       COUNT(*) AS n_entries, AVG(v.grade)::DOUBLE AS avg_grade,
       COUNT(DISTINCT v.student_id) AS n_students
FROM v JOIN students s ON s.id = v.student_id
JOIN study_groups sg ON sg.id = s.group_id
GROUP BY 1, 2
"""

QUARANTINE_GRADE_SUBMISSIONS_SQL = f"""
SELECT e.submission_id, e.student_id, e.course_id,
       CASE WHEN e.course_id IS NULL THEN 'null_course'
            WHEN e.student_id NOT IN (SELECT id FROM students WHERE id IS NOT NULL) THEN 'unknown_student'
            ELSE 'unknown_course' END AS reason
FROM {_UNIQUE} e
WHERE e.course_id IS NULL
   OR e.student_id NOT IN (SELECT id FROM students WHERE id IS NOT NULL)
   OR e.course_id NOT IN (SELECT id FROM courses WHERE id IS NOT NULL)
"""

UPSERT_GRADE_SUBMISSIONS_SQL = f"""
WITH v AS (
    SELECT * FROM {_UNIQUE} e
    WHERE e.course_id IS NOT NULL
      AND e.student_id IN (SELECT id FROM students)
      AND e.course_id IN (SELECT id FROM courses)
), w AS (
    SELECT * FROM (
        SELECT v.*, ROW_NUMBER() OVER (PARTITION BY student_id, course_id
                                       ORDER BY submitted_at DESC, submission_id DESC) AS rn
        FROM v
    ) WHERE rn = 1
)
SELECT g.student_id, g.course_id, g.grade, g.grade_str FROM course_grades g
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.student_id = g.student_id AND w.course_id = g.course_id)
UNION ALL
SELECT student_id, course_id, grade, grade_str FROM w WHERE action = 'set'
"""

GRADE_CHANGE_HISTORY_SQL = f"""
SELECT submission_id, student_id, course_id,
       (ROW_NUMBER() OVER w)::INTEGER AS seq, action, grade,
       LAG(action) OVER w AS previous_action, LAG(grade) OVER w AS previous_grade
FROM {_UNIQUE} e WHERE course_id IS NOT NULL
WINDOW w AS (PARTITION BY student_id, course_id ORDER BY submitted_at, submission_id)
"""

COURSE_GRADE_DRIFT_SQL = f"""
WITH h AS (
    SELECT course_id, action, grade,
           LAG(action) OVER w AS previous_action, LAG(grade) OVER w AS previous_grade
    FROM {_UNIQUE} e WHERE course_id IS NOT NULL
    WINDOW w AS (PARTITION BY student_id, course_id ORDER BY submitted_at, submission_id)
)
SELECT course_id, COUNT(*) AS n_corrections, AVG(grade - previous_grade)::DOUBLE AS avg_change,
       AVG(abs(grade - previous_grade))::DOUBLE AS avg_abs_change,
       COUNT(*) FILTER (WHERE grade > previous_grade) AS n_raised
FROM h
WHERE action = 'set' AND previous_action = 'set' AND grade IS NOT NULL AND previous_grade IS NOT NULL
GROUP BY course_id
"""

LATE_SUBMISSIONS_SQL = f"""
SELECT submission_id, student_id, course_id, channel,
       (epoch_us(received_at) - epoch_us(submitted_at)) / 3600000000.0 AS delay_hours
FROM {_UNIQUE} e
WHERE epoch_us(received_at) - epoch_us(submitted_at) > 86400000000
"""

DAILY_SUBMISSION_COUNTS_SQL = f"""
SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS day, channel,
       COUNT(*) AS n_entries,
       COUNT(*) FILTER (WHERE action = 'set') AS n_sets,
       COUNT(*) FILTER (WHERE action = 'void') AS n_voids,
       COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(submitted_at) > 86400000000) AS n_late
FROM {_UNIQUE} e
GROUP BY 1, 2
"""

ARRIVAL_DELAY_BY_CHANNEL_SQL = f"""
SELECT channel, COUNT(*) AS n_entries,
       AVG((epoch_us(received_at) - epoch_us(submitted_at)) / 1e6)::DOUBLE AS avg_delay_s,
       MAX((epoch_us(received_at) - epoch_us(submitted_at)) / 1e6)::DOUBLE AS max_delay_s,
       COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(submitted_at) > 86400000000) AS n_late
FROM {_UNIQUE} e
GROUP BY channel
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT submission_id, COUNT(*) AS n_copies,
       COUNT(DISTINCT (student_id, course_id, grade, grade_str, action, channel,
                       submitted_at, received_at, comment)) = 1 AS identical
FROM grade_submissions
GROUP BY submission_id HAVING COUNT(*) > 1
"""

REGRADE_COUNTS_PER_COURSE_SQL = f"""
WITH p AS (
    SELECT student_id, course_id, COUNT(*) AS n,
           arg_max(action, (submitted_at, submission_id)) AS last_action
    FROM {_UNIQUE} e WHERE course_id IS NOT NULL
    GROUP BY student_id, course_id
)
SELECT course_id, COUNT(*) AS n_pairs,
       COUNT(*) FILTER (WHERE n >= 2) AS n_regraded,
       COUNT(*) FILTER (WHERE last_action = 'void') AS n_voided
FROM p GROUP BY course_id
"""

STUDENT_GRADE_TIMELINE_SQL = """
WITH e AS (
    SELECT DISTINCT submission_id, student_id, course_id, submitted_at, action, grade FROM grade_submissions
    WHERE student_id IN (SELECT id FROM students) AND course_id IN (SELECT id FROM courses)
), n AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY student_id ORDER BY submitted_at, submission_id) AS seq,
           ROW_NUMBER() OVER (PARTITION BY student_id, course_id ORDER BY submitted_at, submission_id) AS nth
    FROM e
), held AS (
    -- A stored grade counts until the first entry for its course; an entry's until the next one.
    SELECT g.student_id, 0 AS since, f.seq AS until, g.grade
    FROM course_grades g LEFT JOIN n f ON f.student_id = g.student_id AND f.course_id = g.course_id AND f.nth = 1
    UNION ALL
    SELECT a.student_id, a.seq, b.seq, a.grade
    FROM n a LEFT JOIN n b ON b.student_id = a.student_id AND b.course_id = a.course_id AND b.nth = a.nth + 1
    WHERE a.action = 'set'
)
SELECT n.submission_id, n.student_id, n.submitted_at, n.seq, AVG(h.grade) AS avg_grade, COUNT(h.grade) AS n_grades
FROM n LEFT JOIN held h ON h.student_id = n.student_id AND h.since <= n.seq AND (h.until IS NULL OR h.until > n.seq)
GROUP BY n.submission_id, n.student_id, n.submitted_at, n.seq
"""
