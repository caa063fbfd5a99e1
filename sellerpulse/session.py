"""Spark session settings and the shared work folder of a run.

Jobs that write tables, checkpoints or stream state put them under the folder
the cluster names in ``spark.checkpoint.dir``, which every executor can reach.
Only a session in local mode may do without one; the library then creates a
private folder.
"""

from __future__ import annotations

import os
import re
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHIPPED = "sellerpulse_package.zip"
_shipping = threading.Lock()

# Settings every job relies on: UTC dates, adaptive execution with skew handling.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "sellerpulse", **conf: str) -> SparkSession:
    """A session with the library's defaults; ``conf`` adds or overrides settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for this session's outputs and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set, local mode gets a new private folder and a cluster an error.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="sellerpulse-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def job_dir(spark: SparkSession, job: str, *parts: str) -> str:
    """Stable location of one job's output under the work folder: ``<work>/<job>/<parts...>``."""
    return os.path.join(work_dir(spark), "sellerpulse", job, *parts)


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A location no earlier run used, for scratch output of one run of ``job``."""
    return job_dir(spark, job, "run-" + uuid.uuid4().hex[:12])


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per application, so their Python workers can import it.

    Jobs that start at the same time in several threads wait for the first to have sent it.
    """
    with _shipping:
        context = spark.sparkContext
        if any(os.path.basename(path) == SHIPPED for path in context._python_includes):
            return
        root = os.path.dirname(os.path.abspath(__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="sellerpulse-code-"), SHIPPED)
        with zipfile.ZipFile(archive, "w") as out:
            for folder, _, files in os.walk(root):
                for name in files:
                    if name.endswith(".py"):
                        path = os.path.join(folder, name)
                        out.write(path, os.path.relpath(path, os.path.dirname(root)))
        context.addPyFile(archive)
