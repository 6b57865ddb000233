"""Readers and writers for input tables, raw CSV files, persisted tables and text reports."""
