"""Structured Streaming jobs that consume a log and resume from a checkpoint."""
