"""Structured Streaming sinks, runners and stateful processors."""
