"""Declared schemas, readers and writers for the market tables."""
