"""Model-based queries: damage amount estimates and anomaly flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetdesk.operators import estimates
from fleetdesk.sources.tables import Tables


def damage_amount_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated damage amounts of held-out requests and requests without one."""
    t = Tables(spark, folder)
    return estimates.damage_amount_estimates(t.requests, t.vehicles)


def charge_anomaly_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Damage amounts unusual for their asset, systems and workshop."""
    t = Tables(spark, folder)
    return estimates.charge_anomaly_flags(t.requests, t.vehicles)
