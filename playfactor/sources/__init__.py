"""Readers and writers for input tables, databases, models and versioned tables."""
