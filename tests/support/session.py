"""The SparkSession shared across a test run."""

import tempfile
from functools import cache

from pyspark.sql import SparkSession

_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
)


@cache
def shared_session() -> SparkSession:
    """Return the cached test session.

    Unlike the active session, it does not change when a test creates its own sessions.
    """
    temp_dir = tempfile.mkdtemp(prefix="celltally-tests-")
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": f"{_JVM_OPTIONS} -Dderby.system.home={temp_dir}",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.checkpoint.dir": f"{temp_dir}/shared",
        "spark.sql.warehouse.dir": f"{temp_dir}/catalog",
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "3",
        # A half-hour UTC offset exposes jobs that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
        # Share the codegen cache across the many short-lived streams and sessions.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Without Hadoop's native library, writing a checksum file spawns a subprocess.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    }
    spark = SparkSession.builder.master("local[4]").config(map=settings).getOrCreate()
    spark.sparkContext.setLogLevel("OFF")
    return spark
