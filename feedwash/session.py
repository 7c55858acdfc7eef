"""Session helpers: the shared scratch folder and a session for command-line runs.

Jobs that write intermediate tables, stream checkpoints or snapshots for
read-back place them under the folder the cluster names in
``spark.checkpoint.dir``. That folder is on shared, reliable storage, so the
files survive the loss of any executor. Only a local-mode session without the
setting gets a fresh local temporary folder; a cluster session without it is
refused, because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_base(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set for local runs when missing."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage before running this job")
    base = tempfile.mkdtemp(prefix="feedwash-")
    sc.setCheckpointDir(base)
    return base


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point it at the shared folder."""
    base = checkpoint_base(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_base(spark)}/feedwash/{name}-{uuid.uuid4().hex}"


def build_session(app_name: str = "feedwash", master: str | None = None) -> SparkSession:
    """A session for command-line runs; the cluster's own settings take precedence."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.sql.adaptive.enabled", "true").config("spark.sql.session.timeZone", "UTC")
    return builder.getOrCreate()
