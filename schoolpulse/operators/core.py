"""Reusable relational patterns, each a DataFrame -> DataFrame function of built-ins.

These are the building blocks the report jobs are made of.  None of them
collects data to the driver, and none sends a whole group through one task:
per-key results come from aggregations with map-side partial aggregation
(`max_by`, `min`, `count`), which Spark combines before the shuffle, so a hot
key costs one pre-aggregated row per input partition rather than all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def distinct_by_id(df: DataFrame, key: str | Sequence[str] = "id") -> DataFrame:
    """Keep one row per key where rows sharing the key are exact copies."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def country_dim(df: DataFrame) -> DataFrame:
    """Mark a per-country dimension for broadcast (its size is bounded by the country count)."""
    return F.broadcast(df)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   columns: Sequence[str]) -> DataFrame:
    """Values of `columns` from the row with the greatest `order` tuple per key.

    Implemented as `max_by(struct(columns), struct(order))`: one aggregation with
    partial aggregation, no window sort of whole groups.
    """
    order_key = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    picked = F.max_by(F.struct(*[F.col(x) for x in columns]), order_key).alias("_pick")
    return df.groupBy(*keys).agg(picked).select(*keys, "_pick.*")


def reconcile_sources(left: DataFrame, right: DataFrame, keys: Sequence[str],
                      labels: tuple[str, str, str] = ("both", "left", "right"),
                      label_col: str = "source") -> DataFrame:
    """Full outer join on `keys`, labelled by which side holds the key."""
    lmark, rmark = "_in_left", "_in_right"
    joined = (left.withColumn(lmark, F.lit(True))
                  .join(right.withColumn(rmark, F.lit(True)), list(keys), "full"))
    both, only_left, only_right = labels
    label = (F.when(F.col(lmark) & F.col(rmark), F.lit(both))
              .when(F.col(lmark), F.lit(only_left))
              .otherwise(F.lit(only_right)))
    return joined.withColumn(label_col, label).drop(lmark, rmark)


def top_k_maps(df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], k: int = 5) -> DataFrame:
    """Exact top-k frequency maps for several columns at once, one row per key.

    The columns are stacked into (key, column, value) rows, so one counting
    aggregation, one ranking window (over distinct values only) and one final
    aggregation serve all of them.  Every key present in `df` gets a row, with
    an empty map where a column has no non-NULL value.  Output columns are
    `<column>_top`, plus `<first column>_first` and `<first column>_second`.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("_kind"), F.col(c).cast("string").alias("_v"))
                        for c in value_cols])
    stacked = df.select(*keys, F.explode(entries).alias("_e")).select(*keys, "_e._kind", "_e._v")
    counts = stacked.groupBy(*keys, "_kind", "_v").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys, "_kind").orderBy(F.col("_v").isNull(), F.col("_n").desc(), F.col("_v").asc())
    ranked = counts.withColumn("_r", F.row_number().over(w)).where((F.col("_r") <= k) | F.col("_v").isNull())
    kept = F.col("_v").isNotNull()
    aggs = []
    for c in value_cols:
        mine = kept & (F.col("_kind") == c)
        entry_list = F.array_sort(F.collect_list(F.when(mine, F.struct("_r", "_v", "_n"))))
        aggs.append(F.map_from_entries(F.transform(entry_list, lambda e: F.struct(e["_v"], e["_n"])))
                     .alias(f"{c}_top"))
    first = value_cols[0]
    for rank, suffix in ((1, "first"), (2, "second")):
        at_rank = kept & (F.col("_kind") == first) & (F.col("_r") == rank)
        aggs.append(F.max(F.when(at_rank, F.col("_v"))).alias(f"{first}_{suffix}"))
    return ranked.groupBy(*keys).agg(*aggs)


def join_keyed(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str | Column, str]],
               how: str = "left", salt: str = "id") -> DataFrame:
    """Left or inner join on equal keys that piles neither keyless rows nor a hot key into one task.

    A NULL key never matches, yet in a shuffle join all such rows hash to the
    same partition; when many rows lack a key (tests without a school, for
    instance) that one task would get them all.  Here the first join key is
    prefixed on both sides: matchable rows get "\\x01" + key, keyless rows get
    "\\x00" + their own `salt` value.  The prefixes differ, so keyless rows
    still never match, but they now spread over partitions by their salt.  An
    inner join drops them before the shuffle.

    The prefixed key also keeps the planner from aggregating by the plain key
    right where the join left its rows.  An aggregation above combines its rows
    per task and then shuffles them, which lets adaptive execution split the
    partition of a hot key.
    `pairs` lists (left key expression, right key column).
    """
    lkeys = [F.col(k) if isinstance(k, str) else k for k, _ in pairs]
    has_key = lkeys[0].isNotNull()
    for k in lkeys[1:]:
        has_key = has_key & k.isNotNull()
    first = F.when(has_key, F.concat(F.lit("\x01"), lkeys[0].cast("string"))) \
             .otherwise(F.concat(F.lit("\x00"), F.col(salt).cast("string")))
    lcols = [first] + [k.cast("string") for k in lkeys[1:]]
    rcols = [F.concat(F.lit("\x01"), F.col(pairs[0][1]).cast("string"))] + \
            [F.col(r).cast("string") for _, r in pairs[1:]]
    lnames = [f"_lk{i}" for i in range(len(pairs))]
    rnames = [f"_rk{i}" for i in range(len(pairs))]
    kept = left.where(has_key) if how == "inner" else left
    lft = kept.select("*", *[c.alias(n) for c, n in zip(lcols, lnames)])
    rgt = right.select("*", *[c.alias(n) for c, n in zip(rcols, rnames)])
    cond = F.col(lnames[0]) == F.col(rnames[0])
    for ln, rn in zip(lnames[1:], rnames[1:]):
        cond = cond & (F.col(ln) == F.col(rn))
    return lft.join(rgt, cond, how).drop(*lnames, *rnames)
