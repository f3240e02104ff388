"""Every job as a function of (spark, root): read the tables stored under
``root`` and return the job's result DataFrame.

Jobs that store tables return what they computed.  Those with an ``out``
argument store it there, where other jobs can read it as their ``root``;
without one they write to a fresh folder below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from registrar.plans import (
    checks, courses, intake, loading, models, normalise, repair, reports, students, submissions, timetable,
)
from registrar.session import scratch_path
from registrar.sources import writers
from registrar.sources.releases import latest
from registrar.functions.arrays import enrolment_rows as unnest_enrolments
from registrar.sources.tables import Gradebook, drop_columns, read_table, table_path
from registrar.streaming import jobs as streams


def _gb(spark: SparkSession, root: str) -> Gradebook:
    return Gradebook.read(spark, latest(spark, root))


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "grade_submissions")


# The seven standard gradebook reports.

def student_grades(spark: SparkSession, root: str) -> DataFrame:
    """Any ten grade rows with student and course names."""
    return reports.student_grades(_gb(spark, root))


def grades_above_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Any ten grades above 80 with student and course names."""
    return reports.grades_above_threshold(_gb(spark, root))


def grades_above_threshold_full(spark: SparkSession, root: str) -> DataFrame:
    """Every grade above 80 with student and course names."""
    return reports.grades_above_threshold(_gb(spark, root), limit=None)


def group_average_grade(spark: SparkSession, root: str) -> DataFrame:
    """Mean grade per study-group name over all members' grade rows."""
    return reports.group_average_grade(_gb(spark, root))


def group_average_grade_full(spark: SparkSession, root: str) -> DataFrame:
    """Mean grade per study-group name over all members' grade rows."""
    return reports.group_average_grade(_gb(spark, root), limit=None)


def course_max_grade(spark: SparkSession, root: str) -> DataFrame:
    """Highest awarded grade per course name (not the declared maximum)."""
    return reports.course_max_grade(_gb(spark, root))


def course_max_grade_full(spark: SparkSession, root: str) -> DataFrame:
    """Highest awarded grade per course name (not the declared maximum)."""
    return reports.course_max_grade(_gb(spark, root), limit=None)


def grades_above_all_peers(spark: SparkSession, root: str) -> DataFrame:
    """Enrolled, graded results that beat every other group member's average."""
    return reports.grades_above_all_peers(_gb(spark, root))


def course_enrolment_count(spark: SparkSession, root: str) -> DataFrame:
    """Enrolments per course name, graded or not, repeats included."""
    return reports.course_enrolment_count(_gb(spark, root))


def course_average_grade(spark: SparkSession, root: str) -> DataFrame:
    """Mean grade per course name; names without grade rows are absent."""
    return reports.course_average_grade(_gb(spark, root))


def export_student_grades(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the full grade listing to ``out`` and return what was written.

    A later run takes the place of an earlier export there.  Without ``out``
    each run has a new folder.
    """
    path = out or scratch_path(spark, "export")
    writers.write_export(reports.grade_listing(_gb(spark, root)), path)
    return spark.read.parquet(path)


# Integrity checks.

def grade_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """course_grades keys (student_id, course_id) that repeat or have a null part."""
    return checks.grade_key_violations(_gb(spark, root))


def enrolment_pair_repeats(spark: SparkSession, root: str) -> DataFrame:
    """(student, course) pairs occurring more than once in one course array."""
    return checks.enrolment_pair_repeats(_gb(spark, root))


def course_name_repeats(spark: SparkSession, root: str) -> DataFrame:
    """The unique rule on course names tested against the existing rows."""
    return checks.course_name_repeats(_gb(spark, root))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Non-null references without a parent row, one row per child value."""
    return checks.orphan_references(_gb(spark, root))


def missing_required_values(spark: SparkSession, root: str) -> DataFrame:
    """One row per row and required column holding NULL."""
    return checks.missing_required_values(_gb(spark, root))


def overlong_text_values(spark: SparkSession, root: str) -> DataFrame:
    """Text values over their declared limit once trailing spaces are dropped."""
    return checks.overlong_text_values(_gb(spark, root))


def group_membership_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Students whose group differs from the groups' stored member arrays."""
    return checks.group_membership_mismatches(_gb(spark, root))


def grades_outside_course_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Grades below their course's min_grade or above its max_grade."""
    return checks.grades_outside_course_bounds(_gb(spark, root))


def course_name_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Course names equal after Unicode NFC, blank folding and lower case."""
    return checks.course_name_clusters(_gb(spark, root))


def grade_letter_counts(spark: SparkSession, root: str) -> DataFrame:
    """How the hand-entered letters are spelled: rows per spelling."""
    return checks.grade_letter_counts(_gb(spark, root))


def distinct_course_grades(spark: SparkSession, root: str) -> DataFrame:
    """course_grades without exact repeated rows (nulls equal to nulls)."""
    return checks.distinct_course_grades(_gb(spark, root))


def grades_without_enrolment(spark: SparkSession, root: str) -> DataFrame:
    """Grade keys of known students whose course is not in their array."""
    return checks.grades_without_enrolment(_gb(spark, root))


def ungraded_enrolments(spark: SparkSession, root: str) -> DataFrame:
    """Distinct valid enrolments without any grade row (NULL grades count)."""
    return checks.ungraded_enrolments(_gb(spark, root))


# Loading and normalisation.

def load_gradebook(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Count every rule's violations and store the tables that pass in ``out``."""
    return loading.load_gradebook(_gb(spark, root), out or scratch_path(spark, "load")).violations


def load_valid_gradebook(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the rows that keep every declared rule in ``out``, quarantine the
    others there, and return the rule each rejected row breaks."""
    return repair.load_valid_gradebook(_gb(spark, root), out or scratch_path(spark, "valid"))


def merge_repeated_courses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Make one course of those that share a name, store the changed tables in
    ``out``, and return who then takes or has grades in each course."""
    return repair.course_members(repair.merge_repeated_courses(_gb(spark, root), out or scratch_path(spark, "merged")))


def normalised_gradebook_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the repaired gradebook in normalised form in ``out`` and report on
    each of its courses."""
    return repair.normalised_gradebook_report(
        _gb(spark, root), scratch_path(spark, "merged"), out or scratch_path(spark, "normalised"))


def append_student_intake(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Accept intake batches and append them to the students stored in ``out``."""
    return loading.append_student_intake(
        read_table(spark, root, "student_intake"), _gb(spark, root), out or scratch_path(spark, "intake")).accepted


def intake_known_students(spark: SparkSession, root: str) -> DataFrame:
    """Intake lines and existing students whose names are at most one edit apart."""
    return intake.intake_known_students(read_table(spark, root, "student_intake"), _gb(spark, root).students)


def intake_unknown_courses(spark: SparkSession, root: str) -> DataFrame:
    """Requested course ids of accepted intake lines that name no course."""
    return loading.intake_unknown_courses(read_table(spark, root, "student_intake"), _gb(spark, root))


def normalise_enrolments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the enrolment link table, check it, and store the normalised
    gradebook in ``out`` if every rule passes.  The reports can read it there."""
    return normalise.normalise_enrolments(_gb(spark, root), out or scratch_path(spark, "normalise")).links


def clean_enrolment_links(spark: SparkSession, root: str) -> DataFrame:
    """Links normalisation can accept: distinct valid (student, course)."""
    links = normalise.clean_enrolment_links(_gb(spark, root))
    return normalise.store_clean_links(links, scratch_path(spark, "student-courses")).drop("id")


def fill_group_courses(spark: SparkSession, root: str) -> DataFrame:
    """Courses taken by members of each existing group, with member counts."""
    pairs = normalise.group_course_links(_gb(spark, root))
    return normalise.store_group_courses(pairs, scratch_path(spark, "group-courses")).drop("id")


def group_roster(spark: SparkSession, root: str) -> DataFrame:
    """Store students clustered by group, then read one group's roster."""
    path = scratch_path(spark, "students-by-group")
    writers.write_clustered_by_group(_gb(spark, root).students, path)
    return normalise.group_roster(spark, path)


def group_roster_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Store students clustered by group, then read the students of every
    group sharing the full name of group 1 (the visiting students)."""
    gb = _gb(spark, root)
    path = scratch_path(spark, "students-by-group")
    writers.write_clustered_by_group(gb.students, path)
    name = gb.study_groups.where("id = 1").select("full_name").scalar()
    return normalise.group_roster_by_name(spark, path, gb.study_groups, name)


# Course figures.

def course_grade_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row and grade counts, min, max, mean and sample deviation per course."""
    return courses.course_grade_summary(_gb(spark, root))


def course_median_grade(spark: SparkSession, root: str) -> DataFrame:
    """Exact median grade per course."""
    return courses.course_median_grade(_gb(spark, root))


def course_grade_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Grades 0..100 per course in ten-point bands (100 falls in band 90)."""
    return courses.course_grade_histogram(_gb(spark, root))


def course_grade_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles per course (mergeable rank sketches)."""
    return courses.course_grade_percentiles_approx(_gb(spark, root))


def grade_percentile_in_course(spark: SparkSession, root: str) -> DataFrame:
    """Each grade's share of strictly lower grades in its course."""
    return courses.grade_percentile_in_course(_gb(spark, root))


def top_students_per_course(spark: SparkSession, root: str) -> DataFrame:
    """Grade rows ranked k or better in their course; ties all stay."""
    return courses.top_students_per_course(_gb(spark, root))


def exam_vs_credit_averages(spark: SparkSession, root: str) -> DataFrame:
    """Grade figures of exam courses against credit courses (and unknown)."""
    return courses.exam_vs_credit_averages(_gb(spark, root))


def course_enrolment_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Enrolment and grade counts per course id; shared names stay apart."""
    return courses.course_enrolment_by_id(_gb(spark, root))


def courses_without_enrolments(spark: SparkSession, root: str) -> DataFrame:
    """Courses whose id is in no student's course array."""
    return courses.courses_without_enrolments(_gb(spark, root))


def course_co_enrolment_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Students enrolled in both courses of every co-occurring pair."""
    return courses.course_co_enrolment_pairs(_gb(spark, root))


def distinct_students_per_course_approx(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct students per course id."""
    return courses.distinct_students_per_course_approx(_gb(spark, root))


def exam_timetable(spark: SparkSession, root: str) -> DataFrame:
    """A slot for every exam course, so that no student has two exams at once."""
    return timetable.exam_timetable(_gb(spark, root))


def popular_courses_approx(spark: SparkSession, root: str) -> DataFrame:
    """Courses holding at least ``min_share`` of all grade rows."""
    return courses.popular_courses(_gb(spark, root))


def group_course_average(spark: SparkSession, root: str) -> DataFrame:
    """Average grade of each existing group in each existing course."""
    return courses.group_course_average(_gb(spark, root))


def course_pass_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of each course's non-null grades at or above its min_grade."""
    return courses.course_pass_rates(_gb(spark, root))


# Student figures.

def student_overall_average(spark: SparkSession, root: str) -> DataFrame:
    """Overall average, grade and row counts of each known, graded student."""
    return students.student_overall_average(_gb(spark, root))


def student_rank_in_group(spark: SparkSession, root: str) -> DataFrame:
    """Rank by overall average within the group: 1 + students strictly above."""
    return students.student_rank_in_group(_gb(spark, root))


def group_best_students(spark: SparkSession, root: str) -> DataFrame:
    """Members of existing groups whose overall average is the group's best."""
    return students.group_best_students(_gb(spark, root))


def group_size_stats(spark: SparkSession, root: str) -> DataFrame:
    """Members, graded members and stored-list length of every group."""
    return students.group_size_stats(_gb(spark, root))


def student_transcript(spark: SparkSession, root: str) -> DataFrame:
    """Each graded student's grade rows with course names, in course order."""
    return students.student_transcript(_gb(spark, root))


def student_course_list(spark: SparkSession, root: str) -> DataFrame:
    """Every student with the names of their known courses in array order."""
    return students.student_course_list(_gb(spark, root))


def students_without_grades(spark: SparkSession, root: str) -> DataFrame:
    """Students with no grade row at all (NULL grades count as rows)."""
    return students.students_without_grades(_gb(spark, root))


def peer_average_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every (student, graded peer of the same group) with the peer's average."""
    return students.peer_average_pairs(_gb(spark, root))


# The grade submission feed.

def quarantine_grade_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Entries a merge must ignore, one row per submission_id, with the reason."""
    return submissions.quarantine_grade_submissions(_feed(spark, root), _gb(spark, root))


def upsert_grade_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Merge the feed into course_grades; store the result and the quarantine."""
    gb, feed = _gb(spark, root), _feed(spark, root)
    out = scratch_path(spark, "upsert")
    writers.write_table(submissions.upsert_grade_submissions(feed, gb), f"{out}/course_grades")
    writers.write_table(submissions.quarantine_grade_submissions(feed, gb), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/course_grades")


def group_grade_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly figures of valid 'set' entries per study group of the student."""
    return submissions.group_grade_trend(_feed(spark, root), _gb(spark, root))


def grade_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Every entry of a (student, course) in time order beside the one before."""
    return submissions.grade_change_history(_feed(spark, root))


def student_grade_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each student's overall average after every valid feed entry."""
    return submissions.student_grade_timeline(_feed(spark, root), _gb(spark, root))


def course_grade_drift(spark: SparkSession, root: str) -> DataFrame:
    """How corrections move grades, per course."""
    return submissions.course_grade_drift(_feed(spark, root))


def late_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Entries that reached the feed more than a day after entry."""
    return submissions.late_submissions(_feed(spark, root))


def daily_submission_counts(spark: SparkSession, root: str) -> DataFrame:
    """Entries per UTC day of entry and channel; sets, voids and late apart."""
    return submissions.daily_submission_counts(_feed(spark, root))


def arrival_delay_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """How long entries take to reach the feed, per channel, in seconds."""
    return submissions.arrival_delay_by_channel(_feed(spark, root))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """submission_ids delivered more than once, and whether the copies agree."""
    return submissions.duplicate_deliveries(_feed(spark, root))


def regrade_counts_per_course(spark: SparkSession, root: str) -> DataFrame:
    """Per course: graded pairs, pairs with corrections, pairs ending void."""
    return submissions.regrade_counts_per_course(_feed(spark, root))


# The feed read as a stream.  A later call with the same ``out`` resumes where
# the earlier one ended or was stopped.

def stream_grade_submissions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the feed into a stored grade table and return the table."""
    merge = streams.GradeMerge(_gb(spark, root), out or scratch_path(spark, "stream-merge"))
    merge.run(table_path(root, "grade_submissions"))
    return merge.grades()


def stream_course_averages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the feed into the grade table, keeping course averages current."""
    merge = streams.GradeMerge(
        _gb(spark, root), out or scratch_path(spark, "stream-averages"), keep_averages=True
    )
    merge.run(table_path(root, "grade_submissions"))
    return merge.averages()


def stream_daily_submission_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Count entries per UTC day of entry and channel from the feed stream."""
    return streams.run_daily_counts(
        spark, table_path(root, "grade_submissions"), out or scratch_path(spark, "stream-daily"))


def stream_course_grading_sessions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Grading sessions per course from the feed stream, kept current."""
    return streams.run_grading_sessions(
        spark, table_path(root, "grade_submissions"), out or scratch_path(spark, "stream-sessions")
    )


# Sketches and models.

def enrolment_count_approx_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Sketch of distinct enrolled courses per group, with exact member counts."""
    return models.enrolment_count_approx_by_group(_gb(spark, root))


def similar_students_by_courses(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of students whose enrolled course sets are nearly the same."""
    return models.similar_students_by_courses(_gb(spark, root))


def ability_difficulty_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each student's ability and each course's difficulty score."""
    return models.ability_difficulty_scores(_gb(spark, root))


def predict_course_grade(spark: SparkSession, root: str) -> DataFrame:
    """Predicted grade of each enrolled but ungraded (student, course)."""
    return models.predict_course_grade(_gb(spark, root))


def course_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Up to ``k`` courses per student, not yet taken, ranked by similarity."""
    return models.course_recommendations(_gb(spark, root))


def student_clusters_by_grades(spark: SparkSession, root: str) -> DataFrame:
    """k-means clusters of standardised grade profiles."""
    return models.student_clusters_by_grades(_gb(spark, root))


# Single operators on the gradebook tables.

def grade_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every grade row with its student's and course's names (no limit)."""
    return reports.grade_listing(_gb(spark, root))


def enrolment_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per course-array element with its 1-based position."""
    return unnest_enrolments(_gb(spark, root).students)


def students_without_arrays(spark: SparkSession, root: str) -> DataFrame:
    """The students table with its course array dropped, as normalised."""
    return drop_columns(_gb(spark, root).students, "courses_ids")
