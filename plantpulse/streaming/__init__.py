"""Structured Streaming versions of the continuously kept tables.

The feeds arrive as files in landing folders and are read as streams in
arrival order, a bounded number of files per micro-batch. Late rows
reopen old days, except in the closing report and in feed health, whose closed
days are final. Every query keeps its progress in a checkpoint folder and
restarts where it left off. Results are committed once per micro-batch: by
Spark's file sink for feed health, and in versioned tables for all others,
which recognize a re-delivered micro-batch.
"""
