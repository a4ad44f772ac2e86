"""Sinks that write documents and expose them to readers only after the write completes."""
