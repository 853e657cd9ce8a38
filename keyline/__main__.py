"""Command-line entry point: run a job over a folder of feeds and write its result as Parquet.

    python -m keyline <job> --input DIR --output DIR [--mode overwrite|errorifexists]
    python -m keyline --list

Jobs that set rows aside (rows without key or event time, redelivered copies) also write
what they set aside next to the result, and the device-log clean-up reports how many device
times it could not read.
"""

from __future__ import annotations

import argparse
import json
import os
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from keyline.plans import comments, credentials, devices, events, kv, orders, quality, staff, students
from keyline.sources.feeds import quarantine, read_table
from keyline.sources.schemas import FEED_KEYS

JOBS = {
    "order_shipment_matching": orders.order_shipment_matching,
    "order_payment_matching": orders.order_payment_matching,
    "unpaid_order_alerts": orders.unpaid_order_alerts,
    "order_fulfilment_status": orders.order_fulfilment_status,
    "orphan_payment_report": orders.orphan_payment_report,
    "feed_merge_timeline": orders.feed_merge_timeline,
    "student_school_merge": students.student_school_merge,
    "latest_student_version": students.latest_student_version,
    "school_roster_snapshot": students.school_roster_snapshot,
    "class_section_lists": students.class_section_lists,
    "class_roster_final": students.class_roster_final,
    "comment_profile_join": comments.comment_profile_join,
    "comment_thread_snapshot": comments.comment_thread_snapshot,
    "profile_lookup_latest": comments.profile_lookup_latest,
    "key_value_running_lists": kv.key_value_running_lists,
    "key_value_grouping": kv.key_value_grouping,
    "changelog_compaction": kv.changelog_compaction,
    "changelog_get_lookup": kv.changelog_get_lookup,
    "running_state_probe": kv.running_state_probe,
    "dimension_map_patching": kv.dimension_map_patching,
    "device_log_cleaning": devices.device_log_cleaning,
    "credential_cache_enrichment": credentials.credential_cache_enrichment,
    "click_purchase_matching": events.click_purchase_matching,
    "event_ttl_lookup": events.event_ttl_lookup,
    "name_code_assignment": staff.name_code_assignment,
    "feed_ingest_validation": quality.feed_ingest_validation,
    "late_arrival_profile": quality.late_arrival_profile,
    "hot_key_report": quality.hot_key_report,
}

# Feeds whose rows without key or event time a job sets aside.
SET_ASIDE = {
    "order_shipment_matching": ["order_feed", "shipment_feed"],
    "order_payment_matching": ["order_feed", "payment_feed"],
    "unpaid_order_alerts": ["order_feed", "payment_feed"],
}


def run(spark: SparkSession, job: str, input_dir: str, output_dir: str, mode: str = "overwrite") -> dict:
    """Run ``job`` and write its outputs under ``output_dir``; returns a small report."""
    report: dict = {"job": job}
    JOBS[job](spark, input_dir).write.mode(mode).parquet(os.path.join(output_dir, job))
    for feed in SET_ASIDE.get(job, []):
        raw = read_table(spark, input_dir, feed).dropDuplicates(["event_id"])
        quarantine(raw, FEED_KEYS[feed]).write.mode(mode).parquet(
            os.path.join(output_dir, f"{job}_quarantine", feed))
    if job == "device_log_cleaning":
        report["unparseable_raw_time"] = devices.unparseable_count(read_table(spark, input_dir, "device_log"))
    if job == "feed_ingest_validation":
        for feed in quality.VALIDATED_FEEDS:
            clean, held = quality.split_feed(read_table(spark, input_dir, feed), feed)
            clean.write.mode(mode).parquet(os.path.join(output_dir, "clean", feed))
            held.write.mode(mode).parquet(os.path.join(output_dir, "quarantine", feed))
    report["rows"] = spark.read.parquet(os.path.join(output_dir, job)).agg(F.count(F.lit(1))).first()[0]
    return report


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m keyline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("--input", help="folder with one Parquet table per feed")
    parser.add_argument("--output", help="folder for the results")
    parser.add_argument("--mode", default="errorifexists", choices=["overwrite", "errorifexists"])
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if not args.input or not args.output:
        parser.error("--input and --output are required")
    spark = SparkSession.builder.appName(f"keyline-{args.job}").getOrCreate()
    print(json.dumps(run(spark, args.job, args.input, args.output, args.mode)))
    return 0


if __name__ == "__main__":
    sys.exit(main())
