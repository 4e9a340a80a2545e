"""Structured Streaming jobs: journal counts per hour, reader events de-duplicated within
their lock window, reader state from device events, the live copying-drive breakdown and
continuous cartridge ingest.

Every sink writes one folder per micro-batch (``batch_id=N``), overwritten if Spark runs
that batch again after a restart, and readers combine the folders; with the checkpoint,
a restarted query resumes without emitting anything twice.
"""
