"""A SparkSession configured for the pairing jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: AQE re-plans joins at run time, merges small
# shuffle partitions towards 256 MiB and splits skewed ones; the UI is off
# for batch runs; times are UTC.
DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "rowpair", **conf: str) -> SparkSession:
    """Get or create a session with the defaults above plus `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
