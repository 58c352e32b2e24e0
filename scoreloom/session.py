"""SparkSession factory with configuration tuned for these jobs."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split join partitions skewed by a hot player or team key, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs share many stages. These two settings let them reuse compiled code via the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Job results do not depend on these settings.

    Omit ``master`` under ``spark-submit``, which also sets executor and shuffle sizing.
    """
    builder = SparkSession.builder.appName("scoreloom").config(
        map=SPARK_CONF | (extra_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
