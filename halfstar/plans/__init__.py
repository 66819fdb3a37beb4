"""Batch jobs that compose operators and models into resumable pipelines with persisted output."""
