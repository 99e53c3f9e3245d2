"""Structured Streaming jobs that update tables incrementally as files arrive.

By default, each job processes the available files and returns its table. If ``every`` sets a trigger interval,
such as "1 minute", the job keeps running instead. Progress is checkpointed under ``target``, so a job restarted
with the same target resumes without data loss or duplicates.
"""
