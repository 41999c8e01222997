"""Structured Streaming: file sources, exactly-once sinks, event-time windows and query lifecycle management."""
