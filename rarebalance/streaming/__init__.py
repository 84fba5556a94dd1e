"""Structured Streaming versions of the ingest and monitoring jobs.

Each job keeps its progress and state in a checkpoint and writes the rows that changed in a
micro-batch to a folder named after the batch. Replaying a batch after a failure overwrites the
same folder, so stopping and restarting at any point gives the same final table.
"""
