"""Session and workspace helpers.

Jobs that persist tables (core orders, dimensions, quarantine, run logs)
write below a *workspace* folder.  The workspace is taken from the session
setting ``harbor.workspace.dir``; when that is unset it lives inside the
shared checkpoint folder named by ``spark.checkpoint.dir``.  Only a local
session (tests, a laptop) gets a fresh scratch checkpoint folder when the
setting is missing; a cluster session must name a shared folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

WORKSPACE_CONF = "harbor.workspace.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "harbor", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    AQE on (coalescing and skew-join splitting), UTC session time zone,
    Arrow for pandas exchange and the UI off.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the folder already set on the
    context).  A local session without one gets a new scratch folder; any
    other session must be configured with a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set: a cluster job needs a shared checkpoint folder")
        configured = tempfile.mkdtemp(prefix="harbor-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def workspace_dir(spark: SparkSession) -> str:
    """Root folder for tables written by the jobs."""
    root = spark.conf.get(WORKSPACE_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark) + "/harbor-workspace"


def state_dir(spark: SparkSession, name: str, source: str) -> str:
    """Stable folder of a persistent table built from ``source``.

    Reruns over the same source find the same folder, so incremental loads
    resume and stable surrogate keys are kept.
    """
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{workspace_dir(spark)}/{name}/{tag}"


def run_dir(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run of a job."""
    return f"{workspace_dir(spark)}/runs/{name}/{uuid.uuid4().hex}"


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package: str = "harbor") -> None:
    """Make a package importable by the Python workers of the session.

    Operators that run Python on the executors (pandas UDFs, grouped and
    partition maps) call this; it zips the package once per application and
    adds it with ``addPyFile``, as ``--py-files`` would.
    """
    import importlib
    import os
    import zipfile

    sc = spark.sparkContext
    if (sc.applicationId, package) in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(importlib.import_module(package).__file__))
    root = os.path.dirname(pkg)
    target = os.path.join(tempfile.mkdtemp(prefix=f"{package}-pyfiles-"), f"{package}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(target)
    _SHIPPED.add((sc.applicationId, package))
