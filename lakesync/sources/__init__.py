"""Readers: source tables, offset extracts, change topics and JDBC."""
