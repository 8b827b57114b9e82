"""Batch jobs. Each writes under a single output location and is safe to rerun."""
