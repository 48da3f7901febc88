"""Training shards that all follow the mixture of sources.

Rows are shuffled by a seeded hash inside each source, placed by their
fractional rank there (place / rows of the source), and the whole order is cut
into shards whose row counts differ by one at most. A source with a third of
the rows so gives a third of every shard.

Ranks are exact without one task seeing a whole source: rows fall into ranges
of the sort key, ranges are counted, and a row's rank is the rows of earlier
ranges plus its place in its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = 4096
"""Ranges that the sort key is cut into; each holds about rows / RANGES rows."""


def ranked(rows: DataFrame, groups: Sequence[str], key: str, ties: Sequence[str], rank: str, total: str) -> DataFrame:
    """Add the 0-based `rank` of each row within `groups` by `key` (in [0, 1)) and the group's row count."""
    cut = rows.withColumn("_range", F.floor(F.col(key) * RANGES).cast("int"))
    counts = cut.groupBy(*groups, "_range").agg(F.count("*").alias("_rows"))
    whole = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    starts = (counts
              .withColumn("_before", F.sum("_rows").over(whole.orderBy("_range")) - F.col("_rows"))
              .withColumn(total, F.sum("_rows").over(whole))
              .drop("_rows"))
    within = Window.partitionBy(*groups, "_range").orderBy(key, *ties)
    return (cut.withColumn("_place", F.row_number().over(within) - 1)
            .join(starts, [*groups, "_range"])
            .withColumn(rank, F.col("_before") + F.col("_place"))
            .drop("_before", "_place", "_range"))


def assign_shards(rows: DataFrame, source: Column, key: Column, shards: int = 16, seed: int = 0) -> DataFrame:
    """Return `rows` with `shard` (0 to shards - 1) and `slot` (0, 1, ... inside the shard).

    `source` names the part of the mixture a row belongs to (null is a source
    of its own) and `key` tells rows apart; rows with equal keys are placed in
    either order. An empty table stays empty, and with fewer rows than shards
    some shards stay empty.
    """
    names = rows.columns
    spread = F.xxhash64(F.lit(seed), key)
    work = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("_row"),
        F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("")).alias("_source"),
        (F.shiftrightunsigned(spread, 11) / F.lit(float(1 << 53))).alias("_shuffle"),
        spread.alias("_tie"), F.struct(key).alias("_key"))
    work = ranked(work, ["_source"], "_shuffle", ["_tie", "_key"], "_rank", "_of")
    # Where a source's first row stands is hashed from its name, so that the only rows of many small sources spread out.
    offset = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_source"), 11) / F.lit(float(1 << 53))
    work = work.withColumn("_fraction", (F.col("_rank") + offset) / F.col("_of"))
    work = ranked(work.drop("_rank", "_of"), [], "_fraction", ["_source", "_tie", "_key"], "_rank", "_of")
    exact = F.expr(f"(_rank * {shards}L) div _of").cast("int")
    start = F.expr(f"(_shard * _of + {shards - 1}L) div {shards}L")
    return (work.withColumn("_shard", exact).withColumn("_start", start)
            .select("_row.*", F.col("_shard").alias("shard"), (F.col("_rank") - F.col("_start")).alias("slot")))
