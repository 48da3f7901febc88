"""Sessions of devices, kept up to date while pings stream in.

Each micro-batch turns its pings into parts of sessions and merges them with
the stored sessions that a late ping can still reach. Those stay open and are
written anew with every batch; sessions that ended long before are final and
written once, in a folder for each batch. The open ones take turns in two
folders. A batch that is run again after a stop so reads what it read before
and replaces its own rows: nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolpulse.plans.episodes import PAUSE, SESSION_COLUMNS, merge_sessions, session_parts
from schoolpulse.sources import sinks
from schoolpulse.streaming.ping_hourly import DEFAULT_LATENESS, read_ping_stream

SESSION_SCHEMA = "device_id string, started_at timestamp, ended_at timestamp, pings long, connected long, failed long, school_id_global string, batch long"


def _read(spark: SparkSession, path: str) -> DataFrame:
    return sinks.read_table(spark, path, spark.createDataFrame([], SESSION_SCHEMA).schema)


def _merge_batch(table_path: str, lateness: str) -> Callable[[DataFrame, int], None]:
    def handle(pings: DataFrame, batch: int) -> None:
        spark = pings.sparkSession
        before = _read(spark, f"{table_path}/open/turn={(batch - 1) % 2}").where(F.col("batch") == batch - 1).select(*SESSION_COLUMNS)
        merged = sinks.cut_lineage(merge_sessions(session_parts(pings).unionByName(before)).withColumn("batch", F.lit(batch).cast("long")))
        # The session that ends last is never final, so the latest time seen is among the open ones.
        reach = merged.agg((F.max("ended_at") - F.expr(f"INTERVAL {lateness}") - F.expr(f"INTERVAL {PAUSE}")).alias("reach"))
        final = F.col("ended_at") < F.lit(reach.first()[0])
        merged.where(final).write.mode("overwrite").parquet(f"{table_path}/final/of={batch}")
        merged.where(F.coalesce(~final, F.lit(True))).write.mode("overwrite").parquet(f"{table_path}/open/turn={batch % 2}")
    return handle


def stored_sessions(spark: SparkSession, table_path: str) -> DataFrame:
    """All sessions as of the last finished batch."""
    still_open = _read(spark, f"{table_path}/open")
    last = F.lit(still_open.agg(F.max("batch")).first()[0])
    return (_read(spark, f"{table_path}/final").where(F.col("batch") <= last).select(*SESSION_COLUMNS)
            .unionByName(still_open.where(F.col("batch") == last).select(*SESSION_COLUMNS)))


def run_ping_sessions_stream(spark: SparkSession, path: str, table_path: str, checkpoint_path: str,
                             lateness: str = DEFAULT_LATENESS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all pings that have arrived, then stop; returns all sessions so far.

    Copies of a ping are dropped across batches, and a ping counts if it comes
    at most `lateness` after the newest one. Files must come in order of arrival
    if `max_files_per_trigger` cuts them into several batches.
    """
    pings = read_ping_stream(spark, path, max_files_per_trigger).where(F.col("browser_id").isNotNull())
    (pings.withWatermark("timestamp", lateness).dropDuplicatesWithinWatermark(["id"])
     .writeStream.foreachBatch(_merge_batch(table_path, lateness))
     .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start().awaitTermination())
    return stored_sessions(spark, table_path)
