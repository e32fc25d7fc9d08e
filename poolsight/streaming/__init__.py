"""Structured Streaming jobs. Each takes `(spark, data_dir, settings, store)`.

By default a job processes all available files, stops and returns its table; with
`settings.feed.interval` it runs continuously. A job restarted with the same `Store` resumes from
its checkpoint.
"""
