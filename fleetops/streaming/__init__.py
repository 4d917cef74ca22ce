"""Structured Streaming jobs: event ingest, keyed store, build tags, health logs.

Every job takes a streaming DataFrame, writes through a sink that is exactly
once with its checkpoint (the file sink's log, or an idempotent
``foreachBatch`` commit) and can be stopped and restarted at any point.
"""
