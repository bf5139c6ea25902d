"""Spark session setup for the CLI."""

from pyspark.sql import SparkSession

# Static configuration that must be set at session startup.
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column operation makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Applied only when neither the cluster nor the caller has set a value.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def set_default_conf(spark: SparkSession, key: str, value: object) -> None:
    """Set a session config value unless it is already set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. `settings` overrides all other configuration."""
    spark = SparkSession.builder.config(
        map=STARTUP_CONF | (settings or {})
    ).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        set_default_conf(spark, key, value)
    return spark
