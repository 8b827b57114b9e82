"""Readers for raw input files and stored tables, and crash-safe writers."""
