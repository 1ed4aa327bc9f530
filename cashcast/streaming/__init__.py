"""Structured Streaming jobs over ledger loads.

Every job reads the extract as a file stream with a declared schema, processes it
in micro-batches through ``foreachBatch`` and keeps its progress in a checkpoint,
so a stopped job resumes where it left off.  Each micro-batch writes outputs that
are keyed by its batch id and overwritten on replay, which makes a re-run batch
idempotent: no row is lost or counted twice across restarts.
"""
