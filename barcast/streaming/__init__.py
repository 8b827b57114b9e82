"""Structured Streaming jobs. Each resumes from the checkpoint under its output path."""
