"""Session settings and the shared scratch location.

Jobs that cut lineage or stage files write below the folder the cluster names in
``spark.checkpoint.dir``: a location every executor can reach, so that a lost executor never
takes staged data with it. The setting is read from the session; callers without a cluster
(tests, a laptop) set it themselves.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job-market session runs with. Timestamps are zone-less (UTC wall time) throughout,
# ANSI mode makes bad casts fail instead of turning into NULL, and AQE re-plans joins, coalesces
# small shuffles and splits skewed partitions at runtime.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "hirescope", master: str | None = None, **conf: str) -> SparkSession:
    """A session with :data:`SESSION_CONF` plus ``conf`` (keys with dots passed as a dict)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**SESSION_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/hirescope/{purpose}-{uuid.uuid4().hex}"
