"""Structured Streaming versions of the incremental jobs.

Each job reads files as they appear in a landing folder (Parquet observation
files or landing-line files), keeps its progress in a checkpoint folder and
writes through ``foreachBatch`` into a partitioned Parquet table,
rewriting only the months a batch touches.  Replaying a batch after a
failure changes nothing: updates either carry complete values for their
keys (stateful aggregation in update mode), or are recorded by batch id in
the table's load log, or are merged with an idempotent rule (minimum).
"""
