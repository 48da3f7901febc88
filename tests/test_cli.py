"""The command line runs a report and writes it where asked."""

from schoolpulse.__main__ import main, report_names


def test_cli_writes_a_partitioned_report(spark, data_root, tmp_path):
    assert "ping_hourly" in report_names() and "Inputs" not in report_names()
    out = str(tmp_path / "rt")
    main(["realtime_connectivity", f"{data_root}/odd", out, "--as-of", "2025-07-01",
          "--partition-by", "country_id"])
    written = spark.read.parquet(out)
    assert written.count() > 0 and "country_id" in written.columns
