"""Structured Streaming runners, idempotent sinks and stateful operators."""
