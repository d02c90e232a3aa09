"""Spark session settings the directory jobs are tuned for.

Jobs never create a session themselves; callers pass one in.  This helper is
for scripts and tests that need a session with the settings the jobs assume:
UTC session time zone, adaptive execution with skew-join splitting (provider
and category keys are heavily skewed in real directories), and no web UI.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Settings every job relies on.  Timestamps in the tables are UTC instants,
#: so the session zone is pinned to UTC to make ISO text and day arithmetic
#: stable across clusters.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (one key per request seq for exact deduplication) can
    # outgrow executor heaps; RocksDB keeps it on local disk with a small
    # memory footprint and checkpoints it to the stream's checkpoint folder.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "dirkit",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark
