"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables as ``<name>.parquet``, registers those tables under their names, and
returns the job's result as a DataFrame.

Jobs that write (loads, backups, restores) work on copies of the stored
tables in a fresh database below the session's shared checkpoint folder,
and return DataFrames read back from what they wrote, so the result is
stable however often it is evaluated.
"""
