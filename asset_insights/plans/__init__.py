"""Compositions of operators into the report jobs."""
