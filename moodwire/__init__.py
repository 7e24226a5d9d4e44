"""Spark jobs for tracking an outbreak using case-count feeds and social media posts."""

__version__ = "0.1.0"
