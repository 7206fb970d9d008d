"""Structured Streaming versions of the ingest, activity and dashboard jobs.

Every query checkpoints to a folder of its own, so a stopped job restarts
where it left off.  Sinks are either Spark's file sink (exactly once through
its commit log) or ``foreachBatch`` writers that are idempotent when a batch
is replayed after a failure.
"""
