"""The command-line entry runs reports by name."""

from rillet.__main__ import main


def test_report_rows_are_written(spark, sf001, scratch):
    out = scratch + "/count"
    assert main(["count_staged", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).first()["loaded"] > 0
