"""Continuously maintained outputs built with Structured Streaming."""
