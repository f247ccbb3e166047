"""Structured Streaming jobs, and the sinks that make them safe to stop and restart."""
