"""Usage analytics for the telemetry of a story-driven game, built on Spark DataFrames.

The library turns four raw telemetry logs (devices, play sessions, real-money
purchases and virtual-currency movements) into typed tables, conversion
segments, engagement and retention metrics, monetization metrics and per-user
feature tables.  Every operation is a function from DataFrames to DataFrames,
so Catalyst plans the whole job and nothing is gathered on the driver.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs"]
