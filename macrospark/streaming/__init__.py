"""Structured Streaming jobs over landed responses.

Responses arrive as Parquet files in a landing folder. Each job reads it with
``readStream`` and keeps its progress and state in a checkpoint folder, so a
stopped job resumes where it left off. Deduplication uses Spark's streaming
state; tables that must be rewritten per micro-batch (quote history, facts) are
updated by idempotent ``foreachBatch`` steps into numbered snapshots, so a
micro-batch replayed after a failure rewrites its own snapshot from the
previous one and never applies twice.
"""
