"""Structured Streaming jobs that incrementally update tables as payloads and readings arrive."""
