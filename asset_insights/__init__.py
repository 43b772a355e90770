"""Service-contract reporting on Spark.

Turns report requests into per-request datasets (installed base, coverage,
support cases, telemetry, adoption, agreements), sizes coverage, renewal and
service-upgrade opportunities with rule-based pricing, runs data-quality
checks, and publishes, backs up and tracks the results.

Every operator is a function from DataFrames (or Columns) to a DataFrame (or
Column); nothing collects fact rows to the driver.
"""

__all__ = ["schemas", "session"]
