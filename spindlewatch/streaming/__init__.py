"""Structured Streaming jobs that incrementally update tables as data arrives.

Snapshots can arrive weeks late and must still be counted, so no job sets a watermark that would
drop them. Each job keeps compact state with order-independent updates and writes its micro-batches
idempotently. Results therefore do not depend on arrival order, batching or restarts.
"""
