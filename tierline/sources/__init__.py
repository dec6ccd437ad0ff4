"""Readers: landed Parquet tables, headed CSV member files, JSON redemption
feeds (JSON lines or multi-line arrays) and the raw landing layer."""
