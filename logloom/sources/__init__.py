"""Readers for log lines from tables, file directories and streams."""
