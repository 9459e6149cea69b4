"""Runnable jobs over the raw tables: reports, loads that write tables, incremental merges.

Every job takes ``(spark, base_dir)``, reads the raw tables under ``base_dir`` with declared
schemas, and returns a DataFrame. Jobs that maintain tables write them under the session's
shared folder (``spark.checkpoint.dir``) and return what they wrote.
"""
