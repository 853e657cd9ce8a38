from __future__ import annotations

import os

from keyline.__main__ import JOBS, main, run


def test_list(capsys):
    assert main(["--list"]) == 0
    assert "order_payment_matching" in capsys.readouterr().out.split()


def test_run_writes_result_and_quarantine(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    report = run(spark, "order_payment_matching", sf0001, out, "overwrite")
    assert report["rows"] == spark.read.parquet(os.path.join(out, "order_payment_matching")).count() > 0
    held = spark.read.parquet(os.path.join(out, "order_payment_matching_quarantine", "order_feed"))
    assert set(r["failed_column"] for r in held.collect()) <= {"order_id", "event_ts"}
    assert set(JOBS) >= {"order_shipment_matching", "device_log_cleaning", "feed_ingest_validation"}


def test_device_log_report(spark, sf0001, tmp_path):
    report = run(spark, "device_log_cleaning", sf0001, str(tmp_path / "dl"), "overwrite")
    assert report["unparseable_raw_time"] >= 0
