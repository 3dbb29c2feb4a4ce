"""Structured Streaming jobs over arriving title and link lines.

Each job reads a folder of arriving Parquet files, keeps its progress in a
checkpoint under ``work_dir`` and maintains a stored result table there.
Sinks are idempotent per micro-batch id, so a restart after a failure neither
loses nor repeats a batch.
"""
