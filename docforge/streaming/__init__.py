"""Structured Streaming jobs. Each accepts streams from any source and stores its checkpoint alongside its output."""
