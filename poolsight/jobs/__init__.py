"""Batch jobs that write tables. Each takes `(spark, data_dir, settings, store)`.

Jobs are safe to rerun on the same `Store`, including after a failure. If no store is given, a job
creates a new one on the cluster's shared storage.
"""
