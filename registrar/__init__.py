"""Gradebook analytics on Spark.

Loads the raw gradebook tables (courses, study groups, students, grades,
the grade submission feed and student intake batches) under declared
schemas, checks their integrity rules as whole-table Spark jobs,
normalises the array columns into link tables and runs the reports and
analytics built on them.  Everything is a function from DataFrames to
DataFrames; only the jobs that store tables trigger actions.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
