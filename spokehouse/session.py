"""Spark session settings and shared scratch locations."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins from measured
# sizes (broadcast only what turned out small), splits skewed join partitions
# and coalesces small shuffle partitions.  Streams keep one record for each key
# they have seen; RocksDB holds them on disk, not on the executors' heap.
SESSION_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app: str = "spokehouse", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = dict(SESSION_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir`` when set.  A session whose
    executors run inside the driver may do without and gets a private folder
    under the system temp directory; on a cluster that folder would be another
    one on each machine, so the setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="spokehouse-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder path inside the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage that the session can read."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def run_together(spark: SparkSession, tasks: dict[str, tuple[tuple[str, ...], Callable]], at_once: int = 4) -> dict:
    """Call each function once those it waits for have returned, up to ``at_once`` side by side; return all results.

    ``tasks`` maps a name to (names to wait for, function) and lists no task
    before one it waits for; names that aren't listed are ignored.  Small jobs
    leave most of a cluster idle, so independent ones share it.  If a function
    fails, those that have not begun are left out and its error is raised.
    """
    results: dict = {}
    failed: list[Exception] = []

    def run(name: str, parents: tuple[str, ...], function: Callable) -> None:
        for parent in parents:
            if parent in running:
                running[parent].result()
        if not failed:
            try:
                results[name] = function()
            except Exception as error:
                failed.append(error)

    with ThreadPoolExecutor(at_once) as pool:
        running: dict = {}
        for name, (parents, function) in tasks.items():
            running[name] = pool.submit(inheritable_thread_target(spark)(run), name, parents, function)
    for task in running.values():
        task.result()
    if failed:
        raise failed[0]
    return results
