"""Session settings the jobs are written for.

Adaptive execution re-plans joins and coalesces shuffle partitions at run
time, and splits skewed join partitions (hot workshops, rental lines and
requests). Timestamps are TIMESTAMP_NTZ holding UTC, so the session time zone
is pinned to UTC.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Broadcast only the small dimension tables; fact sides stay shuffled.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.ui.enabled": "false",
    # Stream state (ids already seen) lives in RocksDB on local disk rather than in
    # executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app: str = "fleetdesk", **extra: str) -> SparkSession:
    """A session with the settings above; ``extra`` overrides or adds settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
