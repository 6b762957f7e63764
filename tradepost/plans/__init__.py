"""The marketplace's queries and jobs.

Each result has a function of DataFrames (the logic, testable on small
frames) and a ``*_job(spark, root, ...)`` wrapper that reads the tables of a
data folder and calls it.
"""
