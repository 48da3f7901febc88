"""Lasting changes in the speed of schools."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_DAYS = 5
"""Days with tests that a school needs before and after a change."""
ROUNDING = 1e-10
"""Relative differences below this come from rounding."""


def speed_shifts(daily: DataFrame) -> DataFrame:
    """When each school's connection got lastingly faster or slower, and by how much.

    `daily` has one row per school and day (`school_daily_speeds`). The change is
    the split of the school's days into an earlier and a later part whose own
    means fit the speeds best; of equal splits, the earliest. `share_explained`
    is the share of the speeds' variance that the split explains. Schools with
    too few days, or always the same speed, have no row. A school has one row a
    day, so its history stays small however much it tests.
    """
    school = Window.partitionBy("school_id_global")
    dated = school.orderBy("date")
    speed = F.col("avg_download_mbps")
    days = (daily.where(speed.isNotNull()).select("school_id_global", "date", speed.alias("speed"))
            .withColumn("days", F.count(F.lit(1)).over(school)).withColumn("mean", F.avg("speed").over(school))
            .withColumn("most", F.max(F.abs("speed")).over(school)).where(F.col("days") >= 2 * LEAST_DAYS)
            .withColumn("off", F.col("speed") - F.col("mean")))
    n, off = F.col("days_before"), F.col("off_before")
    # What a split explains follows from the sum of its earlier part alone, as all differences from the mean add up to 0.
    splits = (days.withColumn("variation", F.sum(F.pow("off", F.lit(2))).over(school)).where(F.sqrt("variation") > F.col("most") * ROUNDING)
              .withColumn("days_before", F.row_number().over(dated)).withColumn("off_before", F.sum("off").over(dated))
              .withColumn("shift_date", F.lead("date").over(dated)).withColumn("days_after", F.col("days") - n)
              .where((n >= LEAST_DAYS) & (F.col("days_after") >= LEAST_DAYS))
              .withColumn("share_explained", F.least(F.pow(off, F.lit(2)) * F.col("days") / (n * F.col("days_after")) / F.col("variation"), F.lit(1.0)))
              .withColumn("best", F.max("share_explained").over(school)).where(F.col("share_explained") >= F.col("best") - ROUNDING))
    found = F.struct("shift_date", n.cast("long").alias("days_before"), "days_after", (F.col("mean") + off / n).alias("before_mbps"),
                     (F.col("mean") - off / F.col("days_after")).alias("after_mbps"), "share_explained")
    return splits.groupBy("school_id_global").agg(F.min_by(found, "shift_date").alias("_shift")).select("school_id_global", "_shift.*")
