"""Declared schemas and loaders for the raw tables."""

from tutorpulse.sources.tables import SCHEMAS, load_table, load_tables

__all__ = ["SCHEMAS", "load_table", "load_tables"]
