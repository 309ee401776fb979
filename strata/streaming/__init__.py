"""Structured Streaming versions of the ingestion, cleaning and merge jobs.

Every stream keeps its progress in a checkpoint folder, so a stopped
query resumes where it left off. Sinks are either Spark's file sink
(exactly once through its commit log) or ``foreachBatch`` writes keyed by
the batch id, which a replayed batch overwrites instead of duplicating.
"""
