"""Structured Streaming jobs.

Each ``start_*`` function takes a stream, a destination, a checkpoint and a trigger, and returns
the running query. No job sets a watermark by default, because messages can arrive days late and
must still be counted.
"""
