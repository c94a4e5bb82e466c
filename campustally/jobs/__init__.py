"""End-to-end batch jobs parameterized by paths, database URLs and table names.

Jobs that write output fail if the target already exists, unless a Spark save ``mode`` is given.
"""
