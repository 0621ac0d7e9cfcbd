"""Readers and writers for input tables, CSV exports, persisted layers and incrementally maintained tables."""
