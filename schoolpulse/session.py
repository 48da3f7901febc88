"""Spark session settings and the shared storage root for written tables.

The jobs rely on three settings: a UTC session zone (all stored instants are
UTC and local wall-clock times are derived explicitly per school), adaptive
query execution (runtime broadcast of small join sides, coalescing of small
shuffle partitions and splitting of skewed ones, since a single school can
hold a large share of pings and tests).  Dirty or
malformed input is handled with `try_*` functions rather than by failing
the whole job.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

SESSION_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_ROCKSDB = "spark.sql.streaming.stateStore.rocksdb"
STREAM_STATE_CONF: dict[str, str] = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_ROCKSDB}.boundedMemoryUsage": "true",
    f"{_ROCKSDB}.trackTotalNumberOfRows": "false",
}


def build_session(master: str | None = None, app_name: str = "schoolpulse",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the SQL settings that can change on a running session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled",
                "spark.sql.adaptive.skewJoin.enabled",
                "spark.sql.sources.partitionOverwriteMode"):
        spark.conf.set(key, SESSION_CONF[key])


def require_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC: stored instants are UTC and UTC dates are derived from them."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let streams keep their state in RocksDB, as a backlog's ids outgrow the executors' memory.

    Settings the session already has stay as they are.
    """
    for key, value in STREAM_STATE_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def storage_root(spark: SparkSession) -> str:
    """Shared folder for written tables and streaming checkpoints.

    The cluster names it in `spark.checkpoint.dir`.  Only a local-mode
    session (tests, a laptop) without that setting gets a fresh private
    folder, which is then also registered as the checkpoint folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local_dir = tempfile.mkdtemp(prefix="schoolpulse-")
    spark.sparkContext.setCheckpointDir(local_dir)
    return local_dir
