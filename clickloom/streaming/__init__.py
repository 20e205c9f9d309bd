"""Structured Streaming jobs over landing folders. Each resumes after a restart without losing or duplicating rows."""
