"""Structured Streaming jobs. Each commits once per micro-batch and resumes after a restart."""
