"""Periods in a device's pings: unbroken outages, and sessions without a long pause.

A device may hold a tenth of all pings, so no task sees a whole device. Pings
are numbered inside each device and day, days are added up per device (one row
a day), and both together give the numbers a single ordered pass would give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schoolpulse.operators.core import distinct_by_id
from schoolpulse.plans.pings import normalized_error

OUTAGE_COLUMNS = ["device_id", "started_at", "last_failed_at", "recovered_at", "minutes_down", "failed_pings",
                  "school_id_global", "main_error"]
SESSION_COLUMNS = ["device_id", "started_at", "ended_at", "pings", "connected", "failed", "school_id_global"]
PAUSE = "30 minutes"


def outage_episodes(pings: DataFrame) -> DataFrame:
    """Every unbroken run of failed pings of a device, with start, recovery, length and main error.

    A run is named by the number of connected pings before it. The connected
    ping that ends it is counted into the same group, so one aggregation gives
    both the run and its recovery. Silence doesn't end a run, and a run that no
    connected ping follows has no recovery. At equal times failed pings come first.
    """
    known = distinct_by_id(pings.where(F.col("browser_id").isNotNull() & F.col("is_connected").isNotNull()).select(
        "id", F.col("browser_id").alias("device_id"), "timestamp", F.to_date("timestamp").alias("_day"), "is_connected",
        "global_school_id", F.when(~F.col("is_connected"), normalized_error()).alias("_error")))
    in_day = Window.partitionBy("device_id", "_day").orderBy("timestamp", "is_connected").rowsBetween(Window.unboundedPreceding, -1)
    placed = known.withColumn("_within", F.coalesce(F.count_if("is_connected").over(in_day), F.lit(0)))
    days = known.groupBy("device_id", "_day").agg(F.count_if("is_connected").alias("_connected"))
    earlier = Window.partitionBy("device_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("device_id", "_day", F.coalesce(F.sum("_connected").over(earlier), F.lit(0)).alias("_before"))
    runs = placed.join(days, ["device_id", "_day"]).withColumn("_run", F.col("_before") + F.col("_within"))
    failed = ~F.col("is_connected")
    # First by error, so that the main one is found among counts and not among pings.
    by_error = runs.groupBy("device_id", "_run", "_error").agg(
        F.min(F.when(failed, F.col("timestamp"))).alias("started_at"), F.max(F.when(failed, F.col("timestamp"))).alias("last_failed_at"),
        F.min(F.when(~failed, F.col("timestamp"))).alias("recovered_at"), F.count_if(failed).alias("failed_pings"),
        F.max(F.when(failed, F.col("global_school_id"))).alias("school_id_global"))
    rank = F.when(F.col("_error").isNotNull(), F.struct(-F.col("failed_pings"), "_error"))
    episodes = by_error.groupBy("device_id", "_run").agg(
        F.min("started_at").alias("started_at"), F.max("last_failed_at").alias("last_failed_at"), F.min("recovered_at").alias("recovered_at"),
        F.sum("failed_pings").alias("failed_pings"), F.max("school_id_global").alias("school_id_global"), F.min(rank)["_error"].alias("main_error"))
    minutes = (F.unix_micros("recovered_at") - F.unix_micros("started_at")) / 60_000_000
    return episodes.where("failed_pings > 0").withColumn("minutes_down", minutes).select(*OUTAGE_COLUMNS)


def session_parts(pings: DataFrame) -> DataFrame:
    """Sessions of each device within each day, from distinct pings; `merge_sessions` joins those that go on."""
    school = F.col("global_school_id")
    return (pings.where(F.col("browser_id").isNotNull())
            .groupBy(F.col("browser_id").alias("device_id"), F.to_date("timestamp").alias("_day"), F.session_window("timestamp", PAUSE))
            .agg(F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"), F.count(F.lit(1)).alias("pings"),
                 F.count_if("is_connected").alias("connected"), F.count_if(~F.col("is_connected")).alias("failed"),
                 F.max(school).alias("school_id_global"))
            .select(*SESSION_COLUMNS))


def merge_sessions(parts: DataFrame) -> DataFrame:
    """Join the parts of a device that lie at most a pause apart or overlap."""
    order = Window.partitionBy("device_id").orderBy("started_at", "ended_at")
    reached = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.coalesce(F.col("started_at") > F.col("_reached") + F.expr(f"INTERVAL {PAUSE}"), F.lit(True))
    numbered = parts.withColumn("_reached", reached).withColumn("_session", F.count_if(fresh).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("device_id", "_session")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                 *[F.sum(c).alias(c) for c in ("pings", "connected", "failed")], F.max("school_id_global").alias("school_id_global"))
            .select(*SESSION_COLUMNS))


def ping_sessions(pings: DataFrame) -> DataFrame:
    """When each device was switched on: its periods of pings without a pause of more than 30 minutes."""
    return merge_sessions(session_parts(distinct_by_id(pings.where(F.col("browser_id").isNotNull()))))
