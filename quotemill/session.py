"""Helpers for building a SparkSession with project defaults and reading its shuffle and broadcast settings."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# These settings do not affect query results.
DEFAULT_SETTINGS = {
    "spark.app.name": "quotemill",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

_SIZE_UNITS = ("", "k", "m", "g", "t", "p")


def build_session(settings: Mapping[str, object] | None = None) -> SparkSession:
    """Get or create a session. ``settings`` override the defaults; other config comes from ``spark-submit``."""
    overrides = {key: str(value) for key, value in (settings or {}).items()}
    return SparkSession.builder.config(
        map={**DEFAULT_SETTINGS, **overrides}
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes, or a negative value if it is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** _SIZE_UNITS.index(unit)
