"""Incremental jobs on Structured Streaming with the available-now trigger.

Each reads a ledger or staging table as a file stream, keeps its progress in
a checkpoint folder (so a restart neither skips nor repeats input), and
writes its results through ``foreachBatch`` in an idempotent way: results
already written are excluded by key before appending.
"""
