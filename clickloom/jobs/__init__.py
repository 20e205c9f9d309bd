"""Batch jobs that read and write storage. Every job is safe to rerun after an interruption and leaves no stale rows."""
