"""Structured Streaming versions of the ingest and matching jobs.

Each job reads its inputs as file streams, keeps its state either in
Spark's checkpointed state store or in the stored tables it maintains, and
writes through ``foreachBatch`` into the same idempotent table operations the
batch jobs use. A micro-batch that is replayed after a restart therefore
rewrites the same rows, and no row is lost or counted twice.
"""
