"""Session helpers and the shared working folder of a job.

Jobs that write intermediate tables, checkpoints or stores put them under the
folder the cluster names in ``spark.checkpoint.dir``.  That folder must be on
shared storage on a cluster; only a local-mode session without the setting gets
a private folder made for it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOT: dict[str, str] = {}


def build_session(app_name: str = "logscope", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured the way the jobs expect.

    Adaptive execution stays on so skewed joins and small shuffles are re-planned
    at run time.  The UI is off: batch jobs have no use for a web server.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local-mode session without one gets a fresh private folder; a cluster session
    without one is an error, because a machine-local folder would not survive the
    loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running logscope jobs")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOT:
        _LOCAL_ROOT[app] = tempfile.mkdtemp(prefix="logscope-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOT[app])
    return _LOCAL_ROOT[app]


def job_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/logscope/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` once to a new folder, by default under the checkpoint root, and read it back.

    Cuts the lineage like a reliable checkpoint, but computes ``df`` only once
    (an RDD checkpoint recomputes its input unless it is also cached), and the
    result survives the loss of any executor.
    """
    path = path or job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
