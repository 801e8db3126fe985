"""SparkSession helpers and recommended defaults. The jobs also run with any other session."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the call site of every expression takes longer than planning most queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Sending large Arrow batches in both directions can stall a loopback TCP connection.
    "spark.python.unix.domain.socket.enabled": "true",
}

_MAX_CONCURRENT_STEPS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("leafmill")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_single_node(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share the local file system."""
    return spark.sparkContext.master.startswith("local")


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks in one do not block the others."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
