"""Sinks for tables, reports and intermediate results."""
