"""Session helpers: building a session and locating the shared work folder.

Jobs write intermediate tables (the catalogue snapshot, frequency tables, word
tables, index batches) under one shared folder so that a later job, or a restarted
one, reads them back instead of recomputing them. That folder is the cluster's
``spark.checkpoint.dir``; a session without one (a laptop, a test) gets a fresh
folder only when it runs in local mode.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_SUBDIR = "zilex"


def local_session(cores: int = 8, app_name: str = "zilex", **conf: str) -> SparkSession:
    """A local session tuned for small inputs; clusters build their own session."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent, a local-mode session gets a new folder of its own
    (and the setting is filled in); any other session must be configured.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = spark.sparkContext.getCheckpointDir()
    if root is None:
        root = tempfile.mkdtemp(prefix="zilex-checkpoint-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_root(spark: SparkSession) -> str:
    """Where jobs keep their outputs: ``spark.zilex.work.dir`` when set, else a
    folder inside the shared checkpoint folder."""
    configured = spark.conf.get("spark.zilex.work.dir", None)
    if configured:
        checkpoint_root(spark)
        return configured.rstrip("/")
    return f"{checkpoint_root(spark)}/{WORK_SUBDIR}"


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the work root, e.g. ``work_dir(spark, 'lexicon', key)``."""
    return "/".join([work_root(spark), *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return work_dir(spark, *parts, uuid.uuid4().hex)


def job_dir(spark: SparkSession, job: str, tables: str) -> str:
    """Where ``job`` keeps its output or its state for the tables in a folder: the same
    place in every run, so that a run replaces or continues what the last one left."""
    return work_dir(spark, job, hashlib.sha256(tables.rstrip("/").encode()).hexdigest()[:16])


def input_key(spark: SparkSession, *paths: str) -> str:
    """A short key that changes when any file under the given paths changes.

    Used to name the output folder of a resumable build, so that a rerun over the
    same inputs finds its finished steps and a run over new inputs starts afresh.
    Each path is summed up by its store, whatever the number of its files.
    """
    from zilex.sources.fs import summary

    digest = hashlib.sha256()
    for path in paths:
        digest.update(path.encode())
        digest.update(repr(summary(spark, path)).encode())
    return digest.hexdigest()[:16]
