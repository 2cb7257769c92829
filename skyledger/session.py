"""SparkSession setup and execution utilities shared across jobs."""

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

# Results do not depend on these settings, so an externally created session also works.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_COALESCE_CACHES = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_SETTING_LOCK = Lock()
_ACTIVE_OVERRIDES: dict[tuple[SparkSession, str], list[str]] = {}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("skyledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(config or {})}).getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. If contexts overlap, the last to exit restores it."""
    with _SETTING_LOCK:
        previous_values = _ACTIVE_OVERRIDES.setdefault((spark, key), [])
        previous_values.append(spark.conf.get(key))
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _SETTING_LOCK:
            spark.conf.set(key, previous_values.pop())
            if not previous_values:
                del _ACTIVE_OVERRIDES[spark, key]


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as soon as each write in this context completes."""
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file scan partitions at 32 MB, a quarter of Spark's default.

    A task buffers all its rows when shuffling into more than 200 partitions, and readings are
    twenty times larger in that buffer than in Parquet. The file open cost is scaled down to match,
    so that small files do not need more tasks. Lower session settings are preserved.
    """

    def cap_size_config(key: str, max_bytes: int) -> AbstractContextManager[None]:
        number, unit = re.search(
            r"(\d+)([kmgtp]?)", spark.conf.get(key).lower()
        ).groups()
        current_bytes = int(number) * 1024 ** "bkmgtp".index(unit or "b")
        return setting(spark, key, str(min(current_bytes, max_bytes)))

    with (
        cap_size_config("spark.sql.files.maxPartitionBytes", 32 * 2**20),
        cap_size_config("spark.sql.files.openCostInBytes", 2**20),
    ):
        yield


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within this context, preserving lineage to recover from executor loss."""
    if df.is_cached:
        yield df
        return
    # Let AQE coalesce the cached partitions so that a small result is not written as many files.
    with setting(df.sparkSession, _COALESCE_CACHES, "true"):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent actions concurrently so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def repartition_small_scan(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Repartition a small scan across all cores before expensive parsing. No-op for large scans."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *columns)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
