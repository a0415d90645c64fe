"""Session helpers: recommended settings and the shared state folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for.  AQE re-plans shuffles at run time and
# splits skewed join partitions; the time zone keeps timestamps comparable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended runtime settings on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def state_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that must survive a restart (ingest, upsert, streams) keep their
    progress there.  The setting must name storage every executor can reach;
    a folder given to ``SparkContext.setCheckpointDir`` is used when the
    setting is absent.  Spark in local mode has one machine, so there a new
    temporary folder does.
    """
    sc = spark.sparkContext
    if not spark.conf.get("spark.checkpoint.dir", None) and not sc.getCheckpointDir() and re.match(r"local(\[|$)", sc.master):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tierframe-state-"))
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder)"
        )
    return root.rstrip("/")


def new_state_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the state root for one run of job ``name``."""
    return f"{state_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers.

    Steps that run Python on executors (``applyInPandas``, ``mapInPandas``,
    stateful streams) pickle functions of this package by reference.  The
    package is zipped once per application and added with ``addPyFile``,
    as ``--py-files`` would at submit time.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="tierframe-"), "tierframe.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Save ``df`` in the shared checkpoint folder and go on from the saved rows.

    Used where one intermediate result feeds several branches of a job.  A
    plan is a tree, so without the cut every branch repeats the work (and its
    planning) that made the result; after it, the branches read the saved rows,
    and a lost executor no longer sends the job back to the sources.  The rows
    keep their partitioning, so joins on the same keys add no exchange.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{state_root(df.sparkSession)}/checkpoints")
    return df.checkpoint(eager=True)
