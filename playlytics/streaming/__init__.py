"""Structured Streaming versions of the headline tables.

Each live table reads raw logs as file streams and maintains its output with
``foreachBatch``, changing only the dates or devices that a micro-batch
touches.  It equals the batch job over the same rows however the rows were
split into micro-batches, late and replayed ones included.
"""

from playlytics.streaming.sources import stream_table
from playlytics.streaming.live_tables import (
    live_daily_active_users,
    live_daily_revenue,
    live_lapsed_devices,
    live_segment_status,
    live_sessions_ingest,
    live_user_rollup,
)

__all__ = [
    "stream_table",
    "live_daily_active_users",
    "live_daily_revenue",
    "live_lapsed_devices",
    "live_segment_status",
    "live_sessions_ingest",
    "live_user_rollup",
]
