"""Readers for stored tables, landed holdings files and listing feeds."""
