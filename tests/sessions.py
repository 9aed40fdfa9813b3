"""Helpers for creating sessions with isolated configuration on the shared SparkContext."""

from pyspark.sql import SparkSession

from airledger.runtime import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS

# Disable broadcast joins and treat any group with more than five rows as skewed.
LOW_LIMITS_CONF = {
    MAX_BROADCAST_BYTES: "-1",
    MAX_GROUP_ROWS: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# AQE would otherwise coalesce a small input into a single task, hiding how the work is partitioned.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def create_session(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session
