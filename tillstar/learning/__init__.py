"""Deterministic models trained on warehouse data."""
