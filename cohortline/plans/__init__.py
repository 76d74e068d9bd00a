"""The study's batch jobs and reports.

A plan takes a ``Study`` and returns a DataFrame. Each plan has a corresponding query function,
which takes ``(spark, data_dir)``, reads the Parquet tables in that directory and runs the plan.
"""
