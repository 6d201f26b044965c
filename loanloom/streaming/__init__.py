"""Structured Streaming jobs that incrementally update the results of the batch jobs."""
