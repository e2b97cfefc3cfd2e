"""Continuous ingestion of the feed with Structured Streaming.

The feed is read as a file stream with its declared schema.  Each
micro-batch is handled in ``foreachBatch``: its distinct rows are compared
with the ledger and with everything earlier batches appended, and the new
rows are published under the batch id in one atomic step.  The stream's
checkpoint records which files were consumed, and a replayed batch id finds
its output already published, so restarts neither lose nor repeat rows.
"""
