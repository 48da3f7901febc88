"""Physical plans: no Python evaluation, no nested-loop or cartesian joins, filters reach the scan."""

import contextlib
import io

import pytest

from schoolpulse import jobs
from test_grain import GRAIN

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(GRAIN))
def test_plan_has_no_python_or_nested_loops(spark, data_root, name):
    plan = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert not [k for k in FORBIDDEN if k in plan]


def test_filters_and_columns_reach_the_scan(spark, data_root):
    plan = plan_text(jobs.ping_hourly(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan
    assert "ReadSchema: struct<id:bigint,timestamp:timestamp,is_connected:boolean,global_school_id:string," \
           "browser_id:string,latency:double>" in plan
    plan = plan_text(jobs.consistency_history_frame(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(source,DesktopApp)" in plan and "results:string" not in plan


@pytest.fixture
def shuffled_joins(spark):
    """Joins as they are planned for tables too large to broadcast."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def aggregates_over_join(df) -> list[int]:
    """For every shuffled join, the aggregates that run on its rows before the next shuffle."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    lines = out.getvalue().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-*")) for line in lines]
    counts = []
    for n in [n for n, line in enumerate(lines) if "SortMergeJoin" in line]:
        level, found = depth[n], 0
        for above in range(n - 1, -1, -1):
            if depth[above] < level:
                level = depth[above]
                if "Exchange" in lines[above]:
                    break
                found += "Aggregate(" in lines[above]
        counts.append(found)
    return counts


@pytest.mark.parametrize("name", ["school_daily_speeds", "registered_schools", "registered_devices", "top_providers",
                                  "top_providers_approx", "school_scorecard", "ping_daily", "country_daily_uptime",
                                  "school_uptime_weekly"])
def test_rows_of_a_hot_school_are_combined_before_they_meet(spark, data_root, shuffled_joins, name):
    counts = aggregates_over_join(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert counts and max(counts) <= 1


def test_payload_text_is_not_shuffled(spark, data_root):
    for name in ("valid_test_checker_frame", "payload_fields", "measurement_data_frame"):
        plan = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
        assert not [c for c in ("results", "client_info", "server_info", "wifi_connections") if f"first({c}#" in plan]


def test_history_scans_the_tests_once(spark, data_root):
    for name in ("consistency_history_frame", "consistency_full_report", "wifi_signal_summary"):
        assert plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001")).count("/speed_tests.parquet") == 1
