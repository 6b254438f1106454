"""Session settings and the shared folder jobs write to.

Every job formats timestamps as UTC text (record ids, fingerprints, JSON
messages), so :func:`use_utc` pins the session time zone.  Output of jobs
(tables, stream checkpoints, state) goes under the folder the cluster names
in ``spark.checkpoint.dir``; a local session without one gets a fresh local folder,
and on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

#: Steps that :func:`at_once` has running at a time.
SIDE_BY_SIDE = 8


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; timestamp text is part of the output."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, set to a new local one if unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
    elif not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/ledgerline/{job}-{uuid.uuid4().hex[:12]}"


def at_once(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run steps that don't need each other side by side; returns their results in order.

    Executors so have work while another step is being planned or waits for its last
    task.  All steps have ended when this returns or raises the first failure.
    """
    with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(copy_context().run), step) for step in steps]
    return [step.result() for step in running]


def builder(app: str = "ledgerline", master: str | None = None, shuffle_partitions: int = 8):
    """A session builder with the settings the jobs expect (AQE on, UTC, UI off)."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    return (
        b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
