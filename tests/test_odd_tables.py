"""The jobs on the small copy of the tables with nulls, repeated rows and repeated keys,
stored in shuffled order."""

from __future__ import annotations

import os

import pytest

from keyline.__main__ import JOBS
from keyline.plans import comments, orders
from keyline.streaming import jobs


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("name", sorted(JOBS))
def test_batch_job_runs(spark, odd, name):
    df = JOBS[name](spark, odd)
    assert df.count() >= 0


def _rows(df, cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("stream, batch", [
    (jobs.order_payment_matching_stream, orders.order_payment_matching),
    (jobs.comment_profile_stream, comments.comment_profile_join),
])
def test_streams_with_a_wide_lateness_bound(spark, odd, stream, batch):
    # Rows in these tables arrive up to four weeks late, so the bound is widened.
    got = stream(spark, odd, lateness="40 days")
    want = batch(spark, odd)
    cols = [c for c in want.columns if c != "comments"]
    assert _rows(got, cols) == _rows(want, cols)
