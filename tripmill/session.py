"""SparkSession builders tuned for these jobs. The jobs also run on any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let adaptive query execution handle skewed joins, even when that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column triples the time taken to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One warehouse load overflows the default codegen cache, and every micro-batch needs the same classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "tripmill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def build_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode SparkSession with one shuffle partition per core."""
    local_settings = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        # Listing a local directory on the driver is faster than launching a partition discovery job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        # With a class loader per session, the single JVM would compile all generated code twice.
        "spark.sql.artifact.isolation.enabled": "false",
    }
    return build_session(
        master=f"local[{cores}]", settings={**local_settings, **(settings or {})}
    )


def runs_on_one_machine(spark: SparkSession) -> bool:
    """Return whether the master is local, so all tasks share this machine's filesystem."""
    return spark.sparkContext.master.startswith("local")


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver process rather than in separate executor processes."""
    return runs_on_one_machine(spark) and not spark.sparkContext.master.startswith(
        "local-cluster"
    )
