"""Structured Streaming: stateful sessionization of live streams, and stream jobs."""
