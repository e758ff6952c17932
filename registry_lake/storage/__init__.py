"""Parquet storage: scratch space, append-only layer tables and keyed tables with upsert support."""
