"""Batch jobs that publish tables and files. Each is safe to interrupt at any point and rerun."""
