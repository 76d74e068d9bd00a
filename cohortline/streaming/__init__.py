"""Structured Streaming jobs that update stored tables as uploads arrive.

Each job returns a ``DataStreamWriter`` that checkpoints to the store. The caller picks the trigger:
``run_available_now`` for a scheduled run, or a processing-time trigger for a long-running query.
"""
