"""Session helpers: where jobs keep their tables, and a recommended session.

Jobs never write to a machine-local temporary folder.  Their tables live under
the shared folder the cluster names in ``spark.checkpoint.dir``.  Only a session that
runs in one local process may name none; it uses its catalog warehouse folder
(``spark.sql.warehouse.dir``).
"""

from __future__ import annotations

import contextlib
import re
import uuid

from pyspark.sql import SparkSession


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def workspace_root(spark: SparkSession) -> str:
    """The shared folder under which jobs create their warehouses."""
    root = _conf(spark, "spark.checkpoint.dir")
    if root is None:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root is None and re.match(r"local(\[|$)", _conf(spark, "spark.master") or ""):
        root = _conf(spark, "spark.sql.warehouse.dir")
    if root is None:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for warehouse tables")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point it at the workspace if unset."""
    try:
        sc = spark.sparkContext
    except Exception:
        return
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(workspace_root(spark) + "/checkpoints")


def unique_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def session_conf(spark: SparkSession, **settings: str):
    """Temporarily set SQL settings (dots written as ``__``), restoring them after."""
    keys = {k.replace("__", "."): v for k, v in settings.items()}
    old = {k: _conf(spark, k) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def build_session(master: str | None = None, app_name: str = "ridewell", **extra: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution coalesces small shuffle partitions, splits skewed join
    partitions (a single driver can hold a large share of all rides) and turns
    joins into broadcasts only after measuring the small side at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    settings.update({k.replace("__", "."): v for k, v in extra.items()})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
