"""Structured Streaming jobs that follow folders of arriving files.

Each job runs with ``trigger(availableNow=True)``: it processes every file not yet
recorded in its checkpoint and stops, so a scheduler can run it repeatedly; a stop
at any point resumes from the checkpoint without losing or repeating rows.  Sinks are
either Spark's exactly-once file sink or ``foreachBatch`` writers that are idempotent
per micro-batch (a retried batch rewrites, or skips, exactly what it wrote before).
"""
