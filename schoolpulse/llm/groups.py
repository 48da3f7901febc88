"""Joins of rows with what is known of their group, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_GROUPS = 10_000
"""Groups that are sent to every task, at most."""


def join_groups(rows: DataFrame, groups: DataFrame, key: str, total: int) -> DataFrame:
    """Inner join of `rows` with `groups`, which has one row per `key` and the group's number of rows, `n`.

    Groups of more than one in HOT_GROUPS of all `total` rows, of which there can
    be no more than that, are broadcast, so their rows stay where they are. All
    other groups are small and joined by key. `key` is binary or a string.
    """
    hot = F.col("n") > total / HOT_GROUPS
    facts = [c for c in groups.columns if c != key]
    found = rows.join(F.broadcast(groups.where(hot).select(key, F.struct(*facts).alias("_hot"))), key, "left")
    # Rows that have found their group match no other one, and so must not meet in one task.
    apart = F.when(F.col("_hot").isNull(), F.struct(F.col(key).alias("k"), F.lit(0).alias("r"))).otherwise(
        F.struct(F.col(key).alias("k"), (F.floor(F.rand(7) * (1 << 30)) + 1).cast("int").alias("r")))
    rest = groups.where(~hot).select(F.struct(F.col(key).alias("k"), F.lit(0).alias("r")).alias("_apart"), F.struct(*facts).alias("_rest"))
    joined = found.withColumn("_apart", apart).join(rest, "_apart", "left").withColumn("_group", F.coalesce("_hot", "_rest"))
    return joined.where("_group is not null").select(*rows.columns, "_group.*")
