"""Session helpers shared by the jobs."""

from __future__ import annotations

import sys
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession

_SHIPPED = False


def ship_by_value() -> None:
    """Pickle keyline's classes and functions by value when Spark sends them to Python workers.

    Stateful processors and ``mapInPandas`` scans are keyline objects; shipped by value they
    run on executors that do not have the package installed.
    """
    global _SHIPPED
    if not _SHIPPED:
        cloudpickle.register_pickle_by_value(sys.modules["keyline"])
        _SHIPPED = True


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    When none is set, a local session gets a fresh temporary folder.  On a cluster the executors
    could not see such a folder, so there a missing ``spark.checkpoint.dir`` is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            root = tempfile.mkdtemp(prefix="keyline-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows`` for several writes: the first one computes them, the others read them from the executors' disks.

    Adaptive execution merges their small partitions, as it does when they are written straight away.
    """
    conf, key = rows.sparkSession.conf, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = conf.get(key)
    conf.set(key, "true")
    try:
        rows = rows.persist(StorageLevel.DISK_ONLY)
    finally:
        conf.set(key, before)
    try:
        yield rows
    finally:
        rows.unpersist()
