"""NDT quality rules for speed tests, and the reports built on the verdicts.

Per direction (download = S2C, upload = C2S) a test is judged on its final
server snapshot: missing snapshot -> 'test incomplete'; bytes acked below the
minimum -> 'insufficient data'; elapsed time below or above the bounds ->
'test too short' / 'test too long'.  A NULL byte count or elapsed time passes.
Everything is a narrow projection but the deduplication by id, which shuffles
the flags of a test and not its payload.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolpulse.functions import labels, payloads
from schoolpulse.operators.core import distinct_by_id
from schoolpulse.plans.measurements import APP_SOURCE, MLAB_SOURCE


@dataclass(frozen=True)
class NdtRules:
    min_bytes: int = 8192
    min_seconds: float = 9.0
    max_seconds: float = 60.0


CHECK_COLUMNS = ["id", "source", "dl_incomplete", "dl_insufficient", "dl_short", "dl_long",
                 "ul_incomplete", "ul_insufficient", "ul_short", "ul_long", "dl_status",
                 "ul_status", "test_status", "dl_reasons", "ul_reasons", "reasons"]

# Failure names in reporting order: (flag suffix, bare name).
_FLAGS = [("incomplete", "test incomplete"), ("insufficient", "insufficient data"),
          ("short", "test too short"), ("long", "test too long")]


def _direction_flags(results: Column, direction: str, rules: NdtRules) -> dict[str, Column]:
    f = payloads.direction_fields(results, direction)
    return {
        "incomplete": f["snapshot_missing"],
        "insufficient": F.coalesce(f["bytes_acked"] < rules.min_bytes, F.lit(False)),
        "short": F.coalesce(f["elapsed_s"] < rules.min_seconds, F.lit(False)),
        "long": F.coalesce(f["elapsed_s"] > rules.max_seconds, F.lit(False)),
    }


def _joined_or_null(parts: list[Column]) -> Column:
    """Join the non-NULL parts with ', '; NULL when none is present."""
    return F.nullif(F.concat_ws(", ", *parts), F.lit(""))


def _flagged(tests: DataFrame, rules: NdtRules) -> DataFrame:
    """The rules each test breaks, by direction."""
    res = payloads.ndt_results("results")
    dl = _direction_flags(F.col("_res"), "S2C", rules)
    ul = _direction_flags(F.col("_res"), "C2S", rules)
    return tests.select("id", "source", res.alias("_res")).select(
        "id", "source", *[expr.alias(f"dl_{name}") for name, expr in dl.items()],
        *[expr.alias(f"ul_{name}") for name, expr in ul.items()])


def _judged(flagged: DataFrame, rules: NdtRules) -> DataFrame:
    """Verdicts and ordered reasons from the flags."""
    def any_flag(prefix: str) -> Column:
        cols = [F.col(f"{prefix}_{n}") for n, _ in _FLAGS]
        return cols[0] | cols[1] | cols[2] | cols[3]

    details = {"incomplete": "test incomplete",
               "insufficient": f"insufficient data (<{rules.min_bytes} bytes)",
               "short": f"test too short (<{rules.min_seconds:g}s)",
               "long": f"test too long (>{rules.max_seconds:g}s)"}

    def dir_reasons(prefix: str) -> Column:
        return _joined_or_null([F.when(F.col(f"{prefix}_{n}"), F.lit(details[n])) for n, _ in _FLAGS])

    overall = []
    for n, bare in _FLAGS:
        d, u = F.col(f"dl_{n}"), F.col(f"ul_{n}")
        overall.append(F.when(d & u, F.lit(f"{bare} (download & upload)"))
                        .when(d, F.lit(f"{bare} (download)"))
                        .when(u, F.lit(f"{bare} (upload)")))
    return (flagged
            .withColumn("dl_status", F.when(any_flag("dl"), "fail").otherwise("pass"))
            .withColumn("ul_status", F.when(any_flag("ul"), "fail").otherwise("pass"))
            .withColumn("test_status", F.when(any_flag("dl") | any_flag("ul"), "fail").otherwise("pass"))
            .withColumn("dl_reasons", dir_reasons("dl"))
            .withColumn("ul_reasons", dir_reasons("ul"))
            .withColumn("reasons", _joined_or_null(overall))
            .select(*CHECK_COLUMNS))


def judge_tests(tests: DataFrame, rules: NdtRules = NdtRules()) -> DataFrame:
    """Flags, verdicts and ordered reasons for tests that carry `id`, `source` and `results`."""
    return _judged(_flagged(tests, rules), rules)


def valid_test_checker(speed_tests: DataFrame, rules: NdtRules = NdtRules()) -> DataFrame:
    """One verdict row per distinct app or M-Lab test id."""
    tests = speed_tests.where(F.col("source").isin(APP_SOURCE, MLAB_SOURCE))
    return _judged(distinct_by_id(_flagged(tests, rules)), rules)


def valid_share_by_country(fact: DataFrame, checks: DataFrame) -> DataFrame:
    """Per (country, source type): distinct tests, valid and invalid, and the valid share."""
    verdict = checks.select(F.col("id").alias("_cid"), "test_status")
    rows = (fact.select("id", "iso3_code", "source_type")
                .join(verdict, F.col("id") == F.col("_cid"), "left"))
    agg = (rows.groupBy("iso3_code", "source_type")
               .agg(F.count_distinct("id").alias("tests"),
                    F.count_distinct(F.when(F.col("test_status") == "pass", F.col("id"))).alias("valid")))
    return (agg.withColumn("invalid", F.col("tests") - F.col("valid"))
               .withColumn("pct_valid", labels.pct("valid", "tests"))
               .select("iso3_code", "source_type", "tests", "valid", "invalid", "pct_valid"))


def failure_reason_counts(checks: DataFrame) -> DataFrame:
    """How often each combined failure reason occurs among failing tests, per source."""
    failing = checks.where(F.col("test_status") == "fail")
    counts = failing.groupBy("source", "reasons").agg(F.count(F.lit(1)).alias("tests"))
    totals = failing.groupBy(F.col("source").alias("_src")).agg(F.count(F.lit(1)).alias("_total"))
    return (counts.join(F.broadcast(totals), F.col("source").eqNullSafe(F.col("_src")))
                  .withColumn("share_pct", labels.pct("tests", "_total"))
                  .select("source", "reasons", "tests", "share_pct"))


def measurement_match_rate(app: DataFrame, mlab: DataFrame) -> DataFrame:
    """Per (client country, source type): tests, tests matched to a live school, share matched."""
    cols = ["id", "school_id_global", "client_country", "source_type"]
    rows = app.select(*cols).unionByName(mlab.select(*cols))
    rows = rows.withColumn("client_country", F.upper(F.trim("client_country")))
    agg = (rows.groupBy("client_country", "source_type")
               .agg(F.count_distinct("id").alias("tests"),
                    F.count_distinct(F.when(F.col("school_id_global").isNotNull(), F.col("id")))
                     .alias("matched")))
    return agg.withColumn("pct_matched", labels.pct("matched", "tests")) \
              .select("client_country", "source_type", "tests", "matched", "pct_matched")
