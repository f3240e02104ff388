"""Feed merge rules on small made-up entries."""

from __future__ import annotations

import datetime as dt

from registrar.plans import submissions
from registrar.sources.schemas import GRADE_SUBMISSIONS
from registrar.sources.tables import Gradebook
from tests.conftest import as_bag
from tests.seed import seed_gradebook

T0 = dt.datetime(2026, 10, 1, 9, 0)


def entry(sid, student, course, grade, action="set", at=T0, late=dt.timedelta(minutes=2),
          channel="portal"):
    letter = None if grade is None else "A"
    return (sid, student, course, grade, letter, action, channel, at, at + late, None)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_merge_rules(spark):
    gb = seed_gradebook(spark)
    # Made-up feed entries for the test.
    feed = spark.createDataFrame([
        entry(1, 1, 1, 50),                                   # replaced below by a tie
        entry(2, 1, 1, 60),                                   # same instant, larger id wins
        entry(2, 1, 1, 60),                                   # delivered twice
        entry(3, 1, 2, None, "void", at=T0 + dt.timedelta(hours=1)),
        entry(4, 1, 2, 99, at=T0, late=dt.timedelta(days=20)),  # older, arrives later
        entry(5, 3, 2, 77),                                   # new key
        entry(6, 9, 1, 10),                                   # unknown student
        entry(7, 1, None, 10),                                # null course
        entry(8, 9, 42, 10),                                  # unknown student first
        entry(9, 1, 42, 10),                                  # unknown course
    ], GRADE_SUBMISSIONS)
    merged = submissions.upsert_grade_submissions(feed, gb)
    got = as_bag(rows(merged))
    assert got == as_bag([
        (1, 1, 60, "A"), (2, 2, 90, "A"), (3, 1, 60, "C"), (3, 3, 80, "B"), (3, 2, 77, "A"),
    ])
    quarantine = {r[0]: r[3] for r in rows(submissions.quarantine_grade_submissions(feed, gb))}
    assert quarantine == {6: "unknown_student", 7: "null_course", 8: "unknown_student",
                          9: "unknown_course"}
    # Applying the same feed to the merged table changes nothing.
    again = Gradebook(gb.courses, gb.study_groups, gb.students, merged)
    assert as_bag(rows(submissions.upsert_grade_submissions(feed, again))) == got


def test_feed_figures(spark):
    feed = spark.createDataFrame([
        entry(1, 1, 1, 50),
        entry(1, 1, 1, 50),
        entry(2, 1, 1, 60, late=dt.timedelta(hours=25), channel="mobile"),
        entry(3, 1, 1, None, "void", at=T0 + dt.timedelta(days=1)),
    ], GRADE_SUBMISSIONS)
    daily = {(r[0], r[1]): r[2:] for r in rows(submissions.daily_submission_counts(feed))}
    assert daily == {
        (dt.date(2026, 10, 1), "portal"): (1, 1, 0, 0),
        (dt.date(2026, 10, 1), "mobile"): (1, 1, 0, 1),
        (dt.date(2026, 10, 2), "portal"): (1, 0, 1, 0),
    }
    dups = rows(submissions.duplicate_deliveries(feed))
    assert dups == [(1, 2, True)]
    history = {r[0]: r[3:] for r in rows(submissions.grade_change_history(feed))}
    assert history[3] == (3, "void", None, "set", 60)
    late = rows(submissions.late_submissions(feed))
    assert [(r[0], r[3], round(r[4], 6)) for r in late] == [(2, "mobile", 25.0)]
    regrades = rows(submissions.regrade_counts_per_course(feed))
    assert regrades == [(1, 1, 1, 1)]
