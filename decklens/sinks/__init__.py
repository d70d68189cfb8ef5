"""Stored tables: full and per-partition overwrites, additive merges, snapshots, exports."""
