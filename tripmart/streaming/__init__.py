"""Structured Streaming versions of the batch jobs.

These streams use no watermarks because late data must not be dropped. Results are therefore
independent of micro-batch boundaries, arrival order and restarts, but state grows with the key count.
"""
