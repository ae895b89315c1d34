"""Structured Streaming forms of the live reports.

Every stream writes through ``foreachBatch`` into one folder per micro-batch id,
overwritten if the batch is retried, so each batch lands exactly once; progress lives
in the checkpoint folder, so a stopped query resumes where it stopped.
"""
