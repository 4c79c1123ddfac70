"""Structured Streaming jobs that keep a store up to date.

Each micro-batch commits one version of the store, which also records the input it processed. This
makes writes idempotent: a batch that Spark replays after a restart has no effect.

Every job takes a streaming DataFrame and returns a ``DataStreamWriter``. Optionally set a trigger
on it, then call ``start()``.
"""
