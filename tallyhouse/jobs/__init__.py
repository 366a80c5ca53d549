"""Batch jobs for the store's core operations.

Every job is a function `(spark, source, ...) -> DataFrame`, where `source` is any input that `open_store`
accepts. Jobs with a `target` publish their tables there as a single release and do not modify the source.
"""
