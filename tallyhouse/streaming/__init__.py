"""Structured Streaming jobs that incrementally update tables from a log.

Each job has a class for running it continuously, and a `stream_...` function that processes all available
data and returns the result. Calling it again with the same target resumes from the checkpoint.
"""
