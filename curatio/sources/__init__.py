"""Readers and writers: landed feeds, Parquet tables, snapshots, quarantine CSV, checkpoints."""
