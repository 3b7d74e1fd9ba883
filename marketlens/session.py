"""Session helpers: the shared work folder and session settings the jobs rely on."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


WORK_DIR_CONF = "spark.marketlens.workDir"
# Layout version of stored tables and stream state. A release that changes
# what a job stores bumps it, so new code never resumes from state that older
# code wrote.
STATE_VERSION = "4"


def work_root(spark: SparkSession) -> str:
    """Return the shared folder that stored tables and stream checkpoints live in.

    The folder is ``spark.marketlens.workDir`` when set, else the cluster's
    ``spark.checkpoint.dir`` (or the directory set with
    ``SparkContext.setCheckpointDir``). On a cluster every executor must see
    the same path, so only a local session gets a temporary folder by default.
    """
    root = spark.conf.get(WORK_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if root:
            # setCheckpointDir appends a per-application folder; store beside it.
            root = os.path.dirname(root.rstrip("/"))
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        root = tempfile.mkdtemp(prefix="marketlens-")
        spark.conf.set(WORK_DIR_CONF, root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def scoped_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for ``job`` run over ``inputs``.

    The same job over the same input folders always resolves to the same place,
    so a rerun finds its earlier tables and checkpoints and replaces rather than
    appends.
    """
    names = [p if "://" in p else os.path.abspath(p) for p in inputs]
    digest = hashlib.sha1("|".join(names).encode()).hexdigest()[:12]
    return f"{work_root(spark)}/marketlens/v{STATE_VERSION}/{job}-{digest}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared checkpoint folder, so that lost executors don't mean computing it again."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{work_root(df.sparkSession)}/checkpoints")
    return df.checkpoint()


def ensure_utc(spark: SparkSession) -> None:
    """All time columns are UTC; epoch conversions depend on the session zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
