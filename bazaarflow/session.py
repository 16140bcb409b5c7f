"""Spark session settings and the shared working folder.

Jobs that publish files or keep state (KPI files, the mart, the
incremental fact, the streaming checkpoint) write below the folder named
by ``spark.checkpoint.dir``.  On a cluster that setting points to shared
storage every executor can reach; the library only reads it and never
falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Settings every job relies on; callers may override any of them.
DEFAULT_SETTINGS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "bazaarflow", master: str | None = None, settings: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_SETTINGS, **(settings or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``).

    An error when neither is set: the library never guesses a folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getConf().get(CHECKPOINT_SETTING, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder on shared storage")


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of a job below the shared root; a fresh one unless run_id is given.

    Passing the run_id of an interrupted run lets a job resume into the
    same folder.
    """
    return f"{shared_root(spark)}/bazaarflow/{job}/{run_id or uuid.uuid4().hex}"
