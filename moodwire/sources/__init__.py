"""Readers, writers and schemas for all stored and ingested data."""
