"""Spark session settings and the shared scratch location.

Jobs that cut lineage or stage rows write under ``spark.checkpoint.dir``,
which on a cluster names a shared, fault-tolerant folder.  The value is read
from the session; a local default is only set when nothing is configured
(tests and single-machine runs).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


PACKAGE_ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "bourse", conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and the UI off.

    Python workers get this package's folder on their path, so grouped
    pandas steps can import it wherever the driver was started.  On a cluster
    the package is shipped with ``--py-files`` or installed on the executors.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    worker_path = os.pathsep.join(p for p in (PACKAGE_ROOT, os.environ.get("PYTHONPATH")) if p)
    builder = builder.config("spark.executorEnv.PYTHONPATH", worker_path)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    Where none is configured, a local session gets a temporary one; on a
    cluster executors could not see it, so that is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not configured:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="bourse-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint location for one job run."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex[:12]}")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers of any local session.

    Grouped pandas steps run functions defined here in Python workers.  The
    package folder is added to the ``PYTHONPATH`` the context passes to
    workers it starts for Python functions created from now on, so sessions
    started elsewhere (notebooks, schedulers) need no setup.  On a cluster
    the folder is not on the executors: ship the package with
    ``--py-files`` or install it there.
    """
    env = spark.sparkContext.environment
    current = env.get("PYTHONPATH", "")
    if PACKAGE_ROOT not in current.split(os.pathsep):
        env["PYTHONPATH"] = os.pathsep.join(p for p in (PACKAGE_ROOT, current) if p)
