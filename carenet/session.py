"""Spark session settings suited to the health network jobs.

The reports are join-and-aggregate plans over a few large fact tables
(treatment, claim, prescription, contain, keep) and small dimensions.  The
settings below let Catalyst and adaptive execution pick broadcast joins for
dimensions whose measured size is small, split skewed shuffle partitions
(one mail-order pharmacy and one common product hold a large share of rows)
and coalesce small post-shuffle partitions.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "carenet",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the library's defaults.

    On a cluster leave ``master`` unset so the launcher decides; locally pass
    ``local[N]``.  ``shuffle_partitions`` should be sized so a post-shuffle
    partition holds roughly 128-256 MB at the target data size; adaptive
    execution coalesces it down when the data is smaller.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def side_by_side(job: Callable, items: Iterable, at_once: int = 4) -> list:
    """``job`` of each item, in order, a few at a time: others use the cores that a job's planning and last tasks leave idle.

    After a failure no further job is started.
    """
    pool = ThreadPoolExecutor(at_once)
    try:
        return [done.result() for done in [pool.submit(job, item) for item in items]]
    finally:
        pool.shutdown(cancel_futures=True)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session (the cluster names a
    shared, fault-tolerant folder there).  Only when it is unset, as in local
    runs and tests, a fresh local folder is created and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder; "
                               "checkpoints must survive the loss of any executor")
        configured = tempfile.mkdtemp(prefix="carenet-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, f"{name}-{uuid.uuid4().hex}")
