"""End-to-end jobs: each reads a folder of input tables and returns or writes a result.

Every public job takes ``(spark, sf_dir)`` where ``sf_dir`` is the folder holding the
input Parquet tables.
"""
