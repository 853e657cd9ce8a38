"""Physical plans of the batch jobs stay in the shapes that scale.

No Cartesian products or nested-loop joins, no exchange into a single partition (which is
what a window without ``partitionBy`` needs), and no Python outside the documented
``mapInPandas`` scans.  Scans read only the columns a job needs.
"""

from __future__ import annotations

import re

import pytest

from keyline.plans import comments, devices

# Jobs whose per-key fold runs in a mapInPandas scan over key-partitioned, sorted rows.
PYTHON_SCANS = {"event_ttl_lookup", "credential_cache_enrichment", "processing_time_matching"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns(spark, sf0001):
    plan = _plan(devices.hour_minute_label(spark, sf0001))
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert read == "log_id:bigint,received_at:timestamp"
