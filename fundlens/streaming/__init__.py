"""Incremental holdings load and report refresh."""
