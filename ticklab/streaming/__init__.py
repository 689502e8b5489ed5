"""Structured Streaming jobs: ingestion, tick quarantine and state, trend refresh.

Every job checkpoints its progress and writes idempotently (file sink, or
``foreachBatch`` writes keyed by batch id), so a stop, restart or replay neither
loses nor duplicates output. No job sets a watermark: nothing is dropped as late.
"""
