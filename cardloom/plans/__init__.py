"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write tables or figures also take an ``output`` directory, which defaults to scratch space.
A ``.sql`` file next to a job is its plain SQL reference implementation; the tests check that both results match.
"""
