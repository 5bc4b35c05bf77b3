"""Readers and writers for input tables, per-asset folders, saved exports and versioned tables."""
