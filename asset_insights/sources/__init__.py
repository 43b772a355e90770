"""Readers for the source tables, the intake sheet and CSV extracts."""
