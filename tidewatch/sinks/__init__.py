"""Sinks: Parquet tables, the fact table, per-hour CSV folders and the stage."""
