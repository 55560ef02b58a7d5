"""Structured Streaming jobs.

Every job checkpoints to its output directory, so restarting it with the same directory resumes
without data loss or duplicates. With a trigger `interval` such as `"10 seconds"`, a job runs until
it is stopped; without one, it processes the available data and terminates.
"""
