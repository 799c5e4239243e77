"""Session helpers: a local session for tests and a shared workspace folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "reelrank") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _checkpoint_base(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster "
            "(HDFS, object store) before running jobs that write tables"
        )
    base = tempfile.mkdtemp(prefix="reelrank-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint folder.

    Jobs write their tables, markers and models here.  The base is read from
    ``spark.checkpoint.dir``; only a local session without that setting gets a
    fresh temporary folder.
    """
    base = _checkpoint_base(spark)
    return "/".join([base, "reelrank", *[p.strip("/") for p in parts if p]])


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never overwrite each other."""
    return workspace(spark, "runs", job, uuid.uuid4().hex[:12])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(workspace(spark, "checkpoints"))
    return spark.sparkContext.getCheckpointDir()


@contextmanager
def rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs started inside hand at most ``rows`` rows at a time to Python, for tables with very large rows."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, min(rows, int(before)) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of a local session.

    Operators that run pandas code in tasks call this.  In local mode the
    workers run beside the driver but need not share its working folder, so
    the package is zipped and handed to ``SparkContext.addPyFile`` (once per
    application).  On a cluster the package is deployed with the job
    (``spark-submit --py-files`` or installed on the executors) and nothing is
    done here.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or not (sc.master or "").startswith("local"):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package)
    archive = os.path.join(tempfile.mkdtemp(prefix="reelrank-pkg-"), "reelrank.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    z.write(path, os.path.relpath(path, root))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
