"""Batch jobs and reports.

Each is a function ``(spark, folder, ...) -> DataFrame`` that reads the tables ``<folder>/<name>.parquet``.
Jobs that write also take ``output``, which defaults to a new folder in the shared workspace.
"""
