"""Structured Streaming jobs: bronze loads and landed exports arrive as files.

Silver-derived state is kept by ``foreachBatch`` upserts that are idempotent, so
replaying a micro-batch after a restart yields the same tables; aggregations over
raw rows use Spark's checkpointed state store, so no row is counted twice.
"""
