"""Structured Streaming versions of the warehouse jobs.

Each stream reads exports as they land, keeps its keyed state in the state store
(checkpointed to the shared folder), and writes every micro-batch idempotently: the batch's
rows replace the batch's own partition, so a micro-batch retried after a failure or a restart
from the checkpoint never adds rows twice.
"""
