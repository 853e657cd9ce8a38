"""Matching driven by arrival time with timers that are never cancelled.

This is the order/payment match as a processing-time job behaves: every row that starts
waiting registers a timer one timeout after its arrival; timers are never cancelled, and a
firing timer clears whatever is waiting at that moment (reporting an order, dropping a
payment), even when that row arrived later than the row that set the timer.  So a stale timer
can expire a newer order early.  The event-time jobs in ``keyline.operators.matching`` give
each row its own full timeout instead.

The clock is the arrival time, which makes a replay repeatable.  The pending timers of a key
form a heap; the rows are hash-partitioned by key, sorted by arrival within partitions and
scanned by ``mapInPandas`` (the state is one waiting row per side plus the timers set in the
last timeout, per key).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from keyline.session import ship_by_value

SCAN_OUT = StructType([
    StructField("outcome", StringType()), StructField("key", StringType()),
    StructField("left_id", LongType()), StructField("right_id", LongType()),
    StructField("right_ref", StringType()), StructField("at_us", LongType()),
])


def _stale_timer_scan(timeout_us: int):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = None
        left = right = None
        timers: list[int] = []
        out: list[tuple] = []

        def fire_until(limit):
            nonlocal left, right
            while timers and (limit is None or timers[0] <= limit):
                at = heapq.heappop(timers)
                if left is not None:
                    out.append(("timeout", key, left, None, None, at))
                left = right = None

        for pdf in batches:
            for k, us, side, eid, ref in zip(pdf["k"], pdf["us"], pdf["side"], pdf["eid"], pdf["ref"]):
                if k != key:
                    fire_until(None)
                    key, left, right, timers = k, None, None, []
                fire_until(int(us))
                if side == 0:
                    if right is not None:
                        out.append(("matched", key, int(eid), right[0], right[1], int(us)))
                        right = None
                    else:
                        left = int(eid)
                        heapq.heappush(timers, int(us) + timeout_us)
                else:
                    if left is not None:
                        out.append(("matched", key, left, int(eid), ref, int(us)))
                        left = None
                    else:
                        right = (int(eid), ref)
                        heapq.heappush(timers, int(us) + timeout_us)
            if out:
                yield pd.DataFrame(out, columns=SCAN_OUT.fieldNames())
                out = []
        fire_until(None)
        if out:
            yield pd.DataFrame(out, columns=SCAN_OUT.fieldNames())

    return scan


def stale_timer_matches(arrivals: DataFrame, timeout_s: float = 60.0) -> DataFrame:
    """Outcomes of the processing-time match.

    ``arrivals`` has ``k`` (key text), ``us`` (arrival time in microseconds), ``side``
    (0 orders, 1 payments), ``eid`` (event id) and ``ref`` (the payment's id, null for orders).
    At equal arrival times orders come first, then lower event ids; a timer due at a row's
    arrival fires before the row.
    """
    ship_by_value()
    return (
        arrivals.repartition("k")
        .sortWithinPartitions("k", "us", "side", "eid")
        .mapInPandas(_stale_timer_scan(int(round(timeout_s * 1_000_000))), SCAN_OUT)
        .withColumn("at", F.timestamp_micros("at_us"))
        .drop("at_us")
    )
