"""Structured Streaming jobs that incrementally update output tables.

They use the same operators as the batch jobs and no watermark, so the output matches the batch
result regardless of input order, late data or micro-batch boundaries. Each job returns a
``StreamingQuery``, checkpoints alongside its table, and resumes without losing or duplicating rows.
"""
