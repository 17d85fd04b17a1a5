"""Structured Streaming jobs.

Records can arrive days late and must still be counted, so no job uses a watermark. Each job
produces the same result as a batch run regardless of arrival order, and commits by micro-batch ID,
which makes replays after a failure idempotent.
"""
