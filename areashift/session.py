"""Build a Spark session tuned for these jobs. The settings do not affect results."""

import atexit
import shutil
import tempfile
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark remove a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A full run has more stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes building plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the application's session on the cluster configured by ``spark-submit``."""
    spark = (
        SparkSession.builder.appName("areashift")
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """In local mode, set a temporary checkpoint directory if none is configured. It is deleted when Python exits."""
    sc = spark.sparkContext
    configured_dir = sc.getCheckpointDir() or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not configured_dir and sc.master.partition("[")[0] == "local":
        temp_dir = tempfile.mkdtemp(prefix="areashift-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)


def local_session(cores: int, driver_memory: str = "8g") -> SparkSession:
    """Build a local session with one shuffle partition per core and a memory page size to match."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": driver_memory,
            "spark.sql.shuffle.partitions": str(cores),
            "spark.buffer.pageSize": "4m",
        }
    )
