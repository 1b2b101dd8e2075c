"""Structured Streaming versions of the pipeline's incremental jobs.

Every stream keeps its progress in a checkpoint folder and writes through
``foreachBatch`` with partition overwrites keyed by the batch id, so a
batch replayed after a crash rewrites exactly what it wrote before: no
loss, no duplicates.  All support ``trigger(availableNow=True)`` to run
until caught up and stop.
"""
