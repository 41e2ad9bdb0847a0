"""Structured Streaming versions of the ingest, monitoring and scoring jobs.

Every stream keeps a checkpoint, so a stopped job resumes where it left
off.  Sinks written from ``foreachBatch`` put each micro-batch in its own
``batch_id=N`` partition and overwrite that partition on retry, which makes
a replayed batch idempotent: a restart neither loses nor repeats rows.
"""
