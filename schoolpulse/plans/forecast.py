"""Which live schools will stop testing: a classifier learned from earlier months.

Time is cut into periods of 31 days that end at the cutoff. At the start of
each earlier period it is known which live schools then fell silent for a whole
period; a logistic regression learns from what those schools had done before.
The schools live at the cutoff are judged by the same measures. Nothing after
the cutoff enters the measures or the model.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolpulse.functions import timefns
from schoolpulse.plans.measurements import APP_SOURCE
from schoolpulse.sources.sinks import cut_lineage

PERIOD_DAYS = 31
LIVE_DAYS = 22
HISTORY_DAYS = 186
TRAINING_PERIODS = 12
_DAY = 86_400_000_000
RECENT = (7, 30, 90, HISTORY_DAYS)
MEASURES = ["silent_days", "span_days", *[f"tests_{n}" for n in RECENT], *[f"days_{n}" for n in RECENT]]


def school_measures(tests: DataFrame, cutoff: str) -> DataFrame:
    """What each live school had done by the cutoff (period 0) and by the starts of the periods before it.

    One row per school and period: MEASURES, and `dropped`, whether no test came
    in the 31 days that followed.
    """
    age = F.unix_micros(timefns.ts_lit(cutoff)) - F.unix_micros("created_at")
    known = (tests.where((F.col("source") == APP_SOURCE) & F.col("global_school_id").isNotNull())
             .select("id", F.col("global_school_id").alias("school_id_global"), age.alias("_age")).distinct())
    # Day 0 is the one before the cutoff; the cutoff itself is in day -1.
    days = (known.groupBy("school_id_global", (F.ceil(F.col("_age") / _DAY) - 1).cast("int").alias("_day"))
            .agg(F.count(F.lit(1)).alias("_tests"), F.min("_age").alias("_age"))
            .where(F.col("_day") >= -PERIOD_DAYS))
    # A day belongs to the future of one period and to the past of the next ones.
    following = F.floor(F.col("_day") / PERIOD_DAYS).cast("int") + 1
    first = F.greatest(F.floor((F.col("_day") - HISTORY_DAYS) / PERIOD_DAYS).cast("int") + 1, F.lit(0))
    seen = (days.withColumn("period", F.explode(F.sequence(first, F.least(following, F.lit(TRAINING_PERIODS)))))
            .where(F.col("period") >= first)
            .withColumn("_ago", F.col("_day") - F.col("period") * PERIOD_DAYS))
    past = F.col("_ago") >= 0
    sums = [agg for n in RECENT for agg in (
        F.sum(F.when(past & (F.col("_ago") < n), F.col("_tests")).otherwise(0)).alias(f"tests_{n}"),
        F.count_if(past & (F.col("_ago") < n)).alias(f"days_{n}"))]
    silent = (F.min(F.when(past, F.col("_age"))) - F.col("period") * PERIOD_DAYS * _DAY) / _DAY
    rows = seen.groupBy("school_id_global", "period").agg(
        silent.alias("silent_days"), F.max("_ago").alias("span_days"), (F.count_if(~past) == 0).alias("dropped"), *sums)
    return rows.where(F.col("silent_days") < LIVE_DAYS)


def dropoff_forecast(tests: DataFrame, cutoff: str = "2025-04-01 00:00:00") -> DataFrame:
    """Schools live at the cutoff with their risk to drop off, and whether they did: school_id_global, drop_risk, dropped.

    Live means a test in the last 22 days; dropped means none in the next 31.
    Without both outcomes in the past, the risk is the share that dropped then,
    or 0.5 without any past.
    """
    scaled = [F.log1p(F.greatest(F.col(m).cast("double"), F.lit(0.0))).alias(m) for m in MEASURES]
    measures = cut_lineage(school_measures(tests, cutoff).select("school_id_global", "period", F.col("dropped").cast("double").alias("label"), *scaled))
    past, now = measures.where("period > 0"), measures.where("period = 0")
    outcomes = {r.label: r["count"] for r in past.groupBy("label").count().collect()}
    if len(outcomes) < 2:
        share = next(iter(outcomes), 0.5)
        return now.select("school_id_global", F.lit(share).alias("drop_risk"), (F.col("label") == 1).alias("dropped"))
    vectors = VectorAssembler(inputCols=MEASURES, outputCol="features")
    model = LogisticRegression(regParam=0.001, tol=1e-9, maxIter=200).fit(vectors.transform(past))
    # Sums over tasks differ in their last digits from run to run; the risk doesn't.
    risk = F.round(vector_to_array("probability")[1], 5)
    return model.transform(vectors.transform(now)).select("school_id_global", risk.alias("drop_risk"), (F.col("label") == 1).alias("dropped"))
