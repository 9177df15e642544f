"""End-to-end jobs and the queries that read the stored tables.

Each query function takes ``(spark, base_dir)``, reads the tables it needs
from ``base_dir`` and returns a DataFrame; job functions also write their
results to paths given as arguments.
"""
