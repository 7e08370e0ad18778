"""Structured Streaming jobs that keep stored tables up to date as files arrive.

Samples can arrive days late and must not be dropped, which rules out a watermark, and without one Spark's state store
would grow unbounded. State is therefore kept in the target table: each micro-batch is reduced to mergeable rows, and
only the affected partitions are rewritten. The table records the batch ID, so replays after a restart are idempotent.
"""
