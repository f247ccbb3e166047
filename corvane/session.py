"""SparkSession builder with recommended defaults. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Apply AQE skew join optimization even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let iterative jobs reuse the codegen cache across repeated stages.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds session artifacts, and isolation adds an artifact lookup to every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "corvane", conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying ``conf_overrides`` on top of the defaults."""
    conf = SparkConf().setAll(
        list({**DEFAULT_SPARK_CONF, **(conf_overrides or {})}.items())
    )
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()
