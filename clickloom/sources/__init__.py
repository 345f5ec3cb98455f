"""Data sources and storage: the log, the raw event archive, and the metric and session stores."""
