"""Incremental jobs that update stored tables one batch at a time.

Each job produces the same result as a full rebuild over the same rows. Writes are keyed by batch
number, so jobs are idempotent: rerunning a completed batch is a no-op, and rerunning an interrupted
batch resumes it. Batches must be applied in ascending order, each completing before the next starts.
"""
