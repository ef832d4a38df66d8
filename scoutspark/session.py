"""Spark session defaults and the shared working folder.

Jobs that cut lineage (``checkpoint``), keep streaming progress or publish
curated tables write under the folder the cluster names in
``spark.checkpoint.dir``.  That folder must be shared storage on a cluster;
only a local-mode session without the setting gets a scratch folder.
"""

from __future__ import annotations

import posixpath
import tempfile

from pyspark.sql import SparkSession

# Session settings the jobs are written for: ANSI semantics, UTC, adaptive
# execution with partition coalescing and skew-join splitting.
# Session key remembering the resolved working folder.
WORK_DIR_KEY = "spark.scoutspark.workDir"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove checkpoint files of this application's checkpointed data once
    # nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "scoutspark",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    ``SparkContext.setCheckpointDir`` is honoured too, since it is the other
    public way to name that folder.  A local-mode session without either
    gets a scratch folder of its own; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(WORK_DIR_KEY, None)
    if not root:
        named = spark.sparkContext.getCheckpointDir()
        if named:
            # getCheckpointDir returns a per-application subfolder of the
            # folder the user named.
            root = posixpath.dirname(named.rstrip("/"))
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for "
                "checkpoints, streaming progress and curated tables"
            )
        root = tempfile.mkdtemp(prefix="scoutspark-")
    root = root.rstrip("/")
    spark.conf.set(WORK_DIR_KEY, root)
    ensure_checkpoint_dir(spark, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession, root: str) -> None:
    """Make ``DataFrame.checkpoint`` write under ``root``."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(posixpath.join(root, "rdd-checkpoints"))


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared working folder."""
    return posixpath.join(checkpoint_root(spark), "scoutspark", *parts)
