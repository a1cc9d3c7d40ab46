"""SparkSession construction with the settings the jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on.  Adaptive execution re-plans joins from measured shuffle
# sizes (broadcasting small sides, splitting skewed partitions, coalescing tiny ones);
# UTC keeps date arithmetic independent of the machine's zone; RocksDB keeps large
# streaming state (for example seen message ids) off the JVM heap.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "quarry", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with ``DEFAULT_CONF`` plus ``conf`` overrides.

    On a cluster leave ``master`` unset so spark-submit decides.  ``spark.checkpoint.dir``
    must name a folder every executor can reach; jobs write their scratch tables there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()

