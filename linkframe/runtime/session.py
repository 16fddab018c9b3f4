"""A Spark session tuned for linkage jobs. The library also works with any existing session."""

from __future__ import annotations

import warnings
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Pair generation multiplies the row count, so even a small shuffle benefits from using every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Iterative jobs and micro-batches repeat more distinct stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("linkframe").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_configured_secret(spark: SparkSession, conf_key: str) -> str:
    """Read a secret from the session config. If it is unset, warn and fall back to a publicly known default."""
    secret = spark.conf.get(conf_key, None)
    if not secret:
        warnings.warn(
            f"Anyone can undo what the default secret hides. Set {conf_key} for real data.",
            stacklevel=2,
        )
    return secret or "for demonstration only"
