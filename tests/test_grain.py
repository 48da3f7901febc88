"""Every report keeps its stated grain on the dirty tables, and results do not depend on partitioning."""

import pytest
from pyspark.sql import functions as F

from schoolpulse import jobs

GRAIN = {
    "country_versions": ["country_code"],
    "outage_episodes": ["device_id", "started_at"],
    "ping_sessions_frame": ["device_id", "started_at"],
    "device_daily_report": ["school_id_global", "device_id", "date"],
    "country_funnel_report": ["iso3_code"],
    "mng_school_daily_report": ["school_id_global", "date"],
    "country_speed_report": ["iso3_code", "month"],
    "school_registry_audit": ["school_id_global"],
    "bra_programme_tracking": ["admin1", "listed", "tax_exempt", "install"],
    "monitoring_coverage": ["country_id", "date"],
    "credit_pilot_retention": ["iso3_code", "credit_status", "cohort_month", "months_since"],
    "recover_school_ids": ["kind", "id"],
    "school_lookup": ["school_id_global"],
    "app_measurements": ["id"],
    "mlab_measurements": ["id", "school_id_global"],
    "measurement_data_frame": ["id", "school_id_global"],
    "valid_test_checker_frame": ["id"],
    "payload_fields": ["id"],
    "ping_hourly": ["school_id_global", "device_id", "local_date_hour"],
    "ping_daily": ["school_id_global", "device_id", "date"],
    "realtime_connectivity": ["country_id", "date"],
    "appversion_funnel": ["school_id_global", "device_id", "registration_date"],
    "registered_schools": ["school_id_global"],
    "registered_devices": ["school_id_global", "device_id"],
    "consistency_history_frame": ["snapshot_date", "school_id_global"],
    "funnel_summary": ["iso3_code"],
    "bra_registered": ["school_id_global"],
    "bra_daily": ["school_id_govt", "date"],
    "bra_benchmark_wow": ["week"],
    "mng_registered": ["school_id_global", "device_id"],
    "mng_measurements": ["school_id_global", "date"],
    "provider_coverage": ["country", "provider"],
    "qos_school_daily_rollup": ["country", "school_id_govt", "date", "provider"],
    "benchmark_compliance_by_country": ["country", "month"],
    "source_reconciliation": ["country"],
    "qos_activity_span": ["country", "school_id_govt", "provider"],
    "valid_share_by_country": ["iso3_code", "source_type"],
    "failure_reason_counts": ["source", "reasons"],
    "measurement_match_rate": ["client_country", "source_type"],
    "parse_version": ["app_version"],
    "registration_duplicates": ["global_school_id", "user_id"],
    "install_status_by_country": ["country", "install_status"],
    "ping_error_summary": ["iso3_code", "month", "error"],
    "top_providers": ["school_id_global"],
    "top_providers_approx": ["school_id_global"],
    "approx_daily_devices": ["iso3_code", "date"],
    "highest_version": ["global_school_id"],
    "version_upgrades": ["global_school_id", "browser_id", "app_version"],
    "latest_weekly_status": ["id"],
    "first_seen_counts": ["iso3_code", "date"],
    "since_first_ping": ["school_id_global", "date"],
    "registered_by_cutoff": ["id"],
    "rolling_window_assignment": ["snapshot_date", "school_id_global", "date"],
    "weekday_denominator": ["snapshot_date", "school_id_global"],
    "daily_test_quality": ["school_id_global", "date"],
    "country_leaderboard": ["snapshot_date", "school_id_global"],
    "deterioration_alerts": ["snapshot_date", "school_id_global"],
    "biggest_movers": ["snapshot_date", "school_id_global", "direction"],
    "connectivity_shares": ["iso3_format", "status"],
    "school_daily_speeds": ["school_id_global", "date"],
    "isp_speed_summary": ["iso3_code", "isp_name"],
    "school_hour_profile": ["iso3_code", "day_name", "local_hour"],
    "country_daily_uptime": ["iso3_code", "date"],
    "hourly_uptime_profile": ["iso3_code", "local_hour"],
    "wifi_signal_summary": ["iso3_code", "model"],
    "server_city_summary": ["iso3_code", "detected_server"],
    "silent_devices": ["global_school_id", "user_id"],
    "enrolment_band_status": ["size_band", "status"],
    "consistency_band_distribution": ["snapshot_date", "iso3_code", "band"],
    "device_activity_span": ["browser_id"],
    "qos_speed_dispersion": ["country", "school_id_govt", "provider"],
    "app_version_adoption": ["iso3_code", "month", "app_version"],
    "school_scorecard": ["school_id_global"],
    "consistency_full_report": ["snapshot_date", "school_id_global"],
    "school_activity_span": ["school_id_global"],
    "router_daily_speeds": ["device_id", "date"],
    "ping_arrival_lag": ["arrival_date", "band"],
    "weekly_connectivity_trend": ["iso3_format", "year", "week"],
    "qos_vs_app_speed_gap": ["school_id_global", "date"],
    "school_uptime_weekly": ["school_id_global", "week"],
    "provider_feed_gaps": ["country", "school_id_govt", "provider"],
}


@pytest.mark.parametrize("name", sorted(GRAIN))
def test_grain_is_unique_on_dirty_tables(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/odd")
    keys = GRAIN[name]
    dupes = df.groupBy(*keys).count().where(F.col("count") > 1).limit(3).collect()
    assert not dupes, dupes


def test_results_do_not_depend_on_partitioning(spark, data_root):
    folder = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(tuple(r) for r in jobs.consistency_full_report(spark, folder).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = sorted(tuple(r) for r in jobs.consistency_full_report(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
