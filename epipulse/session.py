"""Session helpers: a tuned builder and job output folders under the checkpoint dir."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for batch jobs over these tables.  Adaptive execution coalesces
# small shuffle partitions, splits skewed join partitions and turns joins
# with a small side into broadcasts after measuring that side at run time.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "epipulse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with :data:`DEFAULT_CONF` plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Read from ``SparkContext.getCheckpointDir()`` or the
    ``spark.checkpoint.dir`` setting.  Only a local-mode session without one
    gets a fresh local folder; on a cluster a job that needs durable scratch
    space fails clearly when neither is set.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not d and sc.master.startswith("local"):
        # A single-machine session (tests, a laptop) may use a fresh local
        # folder; a cluster must name a shared one.
        d = tempfile.mkdtemp(prefix="epipulse-checkpoints-")
        sc.setCheckpointDir(d)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir (a shared folder) before running this job")
    return d


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run: ``<checkpoint root>/epipulse/<name>/<unique id>``."""
    return os.path.join(checkpoint_root(spark), "epipulse", name, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def files_in(spark: SparkSession, folder: str) -> set[str]:
    """Data files right in ``folder``, none if it does not exist."""
    if not path_exists(spark, folder):
        return set()
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    return {str(f.getPath()) for f in found if not f.getPath().getName().startswith(("_", "."))}
