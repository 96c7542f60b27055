"""Whole jobs over the raw inputs of a data folder.

Every public function here takes ``(spark, data_dir, **parameters)`` and returns a
DataFrame; jobs that persist results write them below the session's checkpoint folder (or
a given output folder) and return what they wrote.  SQL constants beside a job state the
same result for DuckDB over the raw tables, registered as views under their names.
"""
