"""Batch jobs that write to the log, the archive and the stores."""
