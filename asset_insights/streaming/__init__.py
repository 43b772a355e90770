"""Structured Streaming intake of the sheet."""
