"""Session settings and the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall times, adaptive execution (runtime
# partition coalescing, skew-join splitting, broadcast conversion from measured
# sizes) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "forgemetrics",
                  conf: dict | None = None) -> SparkSession:
    """Get or create a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return value or spark.sparkContext.getCheckpointDir()
