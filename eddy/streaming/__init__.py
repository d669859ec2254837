"""Structured Streaming jobs built from the batch operators.

Every job takes a streaming source DataFrame (or folder), an output location
and a checkpoint location, and can be stopped and restarted from its
checkpoint without losing or repeating rows: file sinks and ``foreachBatch``
writers here are idempotent on the micro-batch id.
"""
