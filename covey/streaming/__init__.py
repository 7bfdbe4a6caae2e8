"""Structured Streaming jobs that incrementally update tables and models.

Each function starts its queries and returns them. Without a trigger ``interval`` they process the available data
and stop; with one, such as ``"1 minute"``, they keep running. Offsets and state are checkpointed in the job's output
directory, and writes are idempotent per micro-batch, so a restarted job neither loses nor duplicates rows.
No job uses a watermark, so late data is never dropped.
"""
