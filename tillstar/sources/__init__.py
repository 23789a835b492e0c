"""Data sources and sinks: operational extracts, stored tables and scratch storage."""
