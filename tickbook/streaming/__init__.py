"""Structured Streaming jobs: ingest, archive, mart loading, bars and serving.

Every job reads a stream with a declared schema, keeps its progress in a
checkpoint folder, and writes each micro-batch idempotently (a batch that is
replayed after a failure overwrites its own output folder), so a restart
neither loses nor repeats rows.
"""
