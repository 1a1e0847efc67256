"""Structured Streaming jobs. Each monitors a directory for new Parquet files and reuses the batch code.

All jobs resume from their ``checkpoint_dir`` on restart, and replaying a micro-batch is idempotent.
"""
