"""Exact medians per group, also of groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STEPS = 32
"""Ranges of values for each doubling."""


def exact_medians(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The median of each numeric column per group: the middle value, or the mean of the two middle ones.

    NULLs are skipped, and a group without values has a NULL median. Equal
    values are counted first. Then the counts of value ranges tell which range
    holds the middle, and only the values of that range are put in order.
    """
    names = [f"_key{n}" for n in range(len(keys))]
    entries = F.array(*[F.struct(F.lit(c).alias("_column"), F.col(c).cast("double").alias("_value")) for c in columns])
    values = (df.select(*[F.col(k).alias(n) for k, n in zip(keys, names, strict=True)], F.inline(entries))
              .groupBy(*names, "_column", "_value").agg(F.count(F.lit(1)).alias("_times"))
              .withColumn("_range", F.floor(F.signum("_value") * F.log2(F.abs("_value") + 1) * STEPS)))
    # Keys may be NULL, and joins don't match those, so groups are joined by their key as text.
    group = F.to_json(F.struct(*names, "_column"), {"ignoreNullFields": "false"})
    values = values.withColumn("_group", group)
    present = F.col("_value").isNotNull()
    whole = Window.partitionBy("_group")
    ranges = (values.where(present).groupBy("_group", "_range").agg(F.sum("_times").alias("_times"))
              .withColumn("_before", F.sum("_times").over(whole.orderBy("_range")) - F.col("_times"))
              .withColumn("_of", F.sum("_times").over(whole))
              .where("_before <= _of div 2 and _before + _times > (_of - 1) div 2").drop("_times"))
    in_range = Window.partitionBy("_group", "_range").orderBy("_value")
    reached = F.col("_before") + F.sum("_times").over(in_range)
    middle = (values.where(present).join(ranges, ["_group", "_range"]).withColumn("_to", reached)
              .withColumn("_low", (F.col("_to") > F.expr("(_of - 1) div 2")) & (F.col("_to") - F.col("_times") <= F.expr("(_of - 1) div 2")))
              .withColumn("_high", (F.col("_to") > F.expr("_of div 2")) & (F.col("_to") - F.col("_times") <= F.expr("_of div 2"))))
    chosen = middle.where("_low or _high").select(*names, "_column", (F.col("_value") * (F.col("_low").cast("int") + F.col("_high").cast("int")) / 2).alias("_part"))
    empty = values.where(~present).select(*names, "_column", F.lit(None).cast("double").alias("_part"))
    found = chosen.unionByName(empty).groupBy(*names).agg(*[F.sum(F.when(F.col("_column") == c, F.col("_part"))).alias(c) for c in columns])
    return found.select(*[F.col(n).alias(k) for k, n in zip(keys, names, strict=True)], *columns)
