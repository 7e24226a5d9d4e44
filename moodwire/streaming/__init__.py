"""Structured Streaming sources, sinks and long-running jobs."""
