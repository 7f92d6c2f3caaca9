"""Session settings the jobs rely on, and where they keep their tables."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", app_name: str = "orderlake", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume (UTC, adaptive execution
    with skew-join splitting). Extra settings override the defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, taken from ``spark.checkpoint.dir``.

    Jobs that need a durable table without being given a path (and the
    lineage cuts of iterative jobs) write below it; it must be on storage
    every executor can reach. When it is unset and Spark runs in local mode,
    where the machine's own disk is the shared storage, a new local folder
    is made and recorded in the setting; on a cluster it must be set.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder (for example on HDFS or object storage)")
        base = tempfile.mkdtemp(prefix="orderlake-")
        spark.conf.set("spark.checkpoint.dir", base)
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext`` checkpoints at :func:`shared_dir` if not set."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base + "/rdd-checkpoints")
    return base


def stable_table_dir(spark: SparkSession, job: str, *keys: str) -> str:
    """A folder below the shared folder named after ``job`` and its inputs,
    the same on every run, so reruns replace rather than add."""
    digest = hashlib.sha1("|".join(keys).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/orderlake/{job}/{digest}"
