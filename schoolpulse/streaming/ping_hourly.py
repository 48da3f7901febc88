"""Streaming hourly ping uptime with late data.

Pings are read as a file stream (in arrival order) and joined to the static
school lookup.  The stateful part is plain Structured Streaming:

* `withWatermark("timestamp", lateness)` + `dropDuplicatesWithinWatermark("id")`
  removes repeated ids across micro-batches with state bounded by the
  watermark (copies of a ping share their event time);
* a tumbling 15-minute event-time window per (school, device, zone) counts
  pings, connected pings and latency sums.  Every zone offset in use is a
  multiple of 15 minutes, so each 15-minute UTC window lies inside exactly one
  local wall-clock hour, also in zones with half- or three-quarter-hour
  offsets.  Window state is dropped once the watermark passes it, so state
  stays bounded by the lateness allowance (12 days of late arrivals + slack).

The query runs in update mode into an idempotent sink: each micro-batch
upserts the full current values of the windows it changed, keyed by
(school, device, window), into a Parquet table partitioned by month: late
pings reach two months at most, and years of pings stay a few dozen folders.
Replaying a micro-batch after a failure rewrites the same values.  The hourly
report is the roll-up of that table to local hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolpulse.functions import timefns
from schoolpulse.plans.pings import PINGS_PER_HOUR
from schoolpulse.session import keep_state_on_disk
from schoolpulse.sources import schemas, sinks
from schoolpulse.sources.tables import one_table

DEFAULT_LATENESS = "13 days"
SLICE = "15 minutes"
SLICE_KEYS = ["school_id_global", "device_id", "timezone", "slice_start"]
HOURLY_STREAM_COLUMNS = ["school_id_global", "device_id", "local_date_hour", "n", "connected", "uptime",
                         "availability", "missing", "avg_latency"]


def read_ping_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Pings as a file stream.

    `path` is the table: one file, or a folder of part files that may grow.
    All files present are one micro-batch unless a limit is given. Set one only
    for files that hold consecutive times: in a table whose parts each span the
    whole period, rows of a later part would fall behind the watermark.
    """
    keep_state_on_disk(spark)
    reader = spark.readStream.schema(schemas.PINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(one_table(path))


def slice_counts(pings: DataFrame, lookup: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Streaming 15-minute partial counts per school, device and zone."""
    sch = lookup.select(F.col("school_id_global").alias("_sid"), "school_id_global", "timezone")
    deduped = pings.withWatermark("timestamp", lateness).dropDuplicatesWithinWatermark(["id"])
    joined = deduped.join(sch, F.col("global_school_id") == F.col("_sid"), "left")
    return (joined.groupBy(F.window("timestamp", SLICE).alias("w"), "school_id_global",
                           F.col("browser_id").alias("device_id"), "timezone")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.count_if(F.col("is_connected")).alias("connected"),
                       F.sum("latency").alias("latency_sum"),
                       F.count("latency").alias("latency_n"))
                  .select(F.col("w.start").alias("slice_start"), "school_id_global", "device_id", "timezone",
                          "n", "connected", "latency_sum", "latency_n"))


def _upsert_slices(table_path: str):
    def handle(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.withColumn("slice_month", F.date_format("slice_start", "yyyy-MM"))
        if not sinks.table_exists(batch.sparkSession, table_path):
            sinks.overwrite_partitions(rows, table_path, ["slice_month"])
            return
        # A merge reads its new rows twice, and each reading would update the state again.
        rows = sinks.cut_lineage(rows)
        # The update output holds the full current value of each changed
        # window, so the newest row per key simply replaces the stored one.
        if not rows.isEmpty():  # the last batch only drops old state
            sinks.upsert_by_key(rows, table_path, SLICE_KEYS, ["slice_month"],
                                prefer=[F.col("n"), F.col("latency_n")])
    return handle


def hourly_from_slices(slices: DataFrame, school_hours: tuple[int, int] = (8, 20)) -> DataFrame:
    """Roll 15-minute slices up to local wall-clock hours (NULL hour for unmatched schools)."""
    local_hour = F.date_trunc("hour", timefns.local_ts("slice_start", "timezone")).cast("timestamp_ntz")
    agg = (slices.withColumn("local_date_hour", local_hour)
                 .groupBy("school_id_global", "device_id", "local_date_hour")
                 .agg(F.sum("n").alias("n"), F.sum("connected").alias("connected"),
                      F.sum("latency_sum").alias("_ls"), F.sum("latency_n").alias("_ln")))
    return (agg.withColumn("uptime", F.round(F.col("connected") / F.col("n"), 2))
               .withColumn("availability", F.round(F.col("n") / PINGS_PER_HOUR, 2))
               .withColumn("missing", F.lit(PINGS_PER_HOUR) - F.col("n"))
               .withColumn("avg_latency", F.try_divide(F.col("_ls"), F.col("_ln").cast("double")))
               .select(*HOURLY_STREAM_COLUMNS))


def run_ping_hourly_stream(spark: SparkSession, path: str, lookup: DataFrame, table_path: str,
                           checkpoint_path: str, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Process all available pings, then stop; returns the hourly report from the stored slices."""
    query = (slice_counts(read_ping_stream(spark, path), lookup, lateness)
             .writeStream.outputMode("update")
             .foreachBatch(_upsert_slices(table_path))
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if not sinks.table_exists(spark, table_path):
        empty = "slice_start timestamp, school_id_global string, device_id string, timezone string, " \
                "n bigint, connected bigint, latency_sum double, latency_n bigint"
        return hourly_from_slices(spark.createDataFrame([], empty))
    return hourly_from_slices(sinks.read_table(spark, table_path))
