"""Streaming jobs that incrementally update the batch results from edits, log lines or replies."""
