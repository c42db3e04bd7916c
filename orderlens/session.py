"""SparkSession setup for the CLI. The library itself works with any caller-provided session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site adds several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_or_create_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If omitted, ``master`` comes from ``spark-submit`` or the Spark defaults."""
    builder = SparkSession.builder.appName("orderlens").config(
        map=SETTINGS | (extra_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
