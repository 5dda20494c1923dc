"""Session settings and the shared folders jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "tripflow.work.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tripflow",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session with the settings the library relies on.

    Time zone UTC so zone-less timestamps never shift, adaptive execution for
    runtime coalescing and skew splitting, and the web UI off.  `checkpoint_dir`
    sets `spark.checkpoint.dir` when the caller has a shared folder to give.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    The cluster setting wins.  Failing that, a checkpoint folder already set on
    the context is used.  When nothing is configured and Spark runs in local mode
    (tests, a laptop) a private temporary folder is made and set as the checkpoint
    folder; on a cluster the setting is required, because executors must share it.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if not current.isDefined():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if current.isDefined():
        return current.get().rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tripflow-")
        sc.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job `name`, under the configured work folder.

    `tripflow.work.dir` names the root when set; otherwise the checkpoint root is
    used.  Each call gets its own sub-folder so concurrent runs never collide.
    """
    return f"{_work_root(spark)}/{name}/{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, name: str) -> str:
    """The folder of the lasting table `name`, the same on every run."""
    return f"{_work_root(spark)}/tables/{name}"


def _work_root(spark: SparkSession) -> str:
    return (spark.conf.get(WORK_DIR_CONF, None) or f"{checkpoint_root(spark)}/tripflow").rstrip("/")
