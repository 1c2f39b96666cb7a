"""Batch jobs. Each takes a session and an input folder and returns its result as a DataFrame.

Jobs that can be expressed in plain SQL have a reference query alongside them, in a file named after
the job. The queries use DuckDB's dialect and are not tuned for scale. The tests compare each job's
output with its reference query.
"""
