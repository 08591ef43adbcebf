"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that write tables, checkpoints or streaming state put them under one
shared folder.  It is read from the session: ``spark.checkpoint.dir`` if the
cluster names one.  Without it a cluster session is refused; a session on one
machine uses its warehouse folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "kirana",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    AQE stays on so joins against dimension tables become broadcasts only when
    their runtime size is under the broadcast threshold, and skewed join
    partitions (one vendor holds a large share of lines) are split.  The
    runtime threshold is 64 MB: the projected vendor master (code and owner
    address) of a few million vendors still broadcasts, so the snapshot is not
    shuffled for the enrichment join; a larger side falls back to a
    sort-merge join.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Split the hot vendor's partition even where an aggregate would reuse the join's partitioning.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job outputs, checkpoints and state."""
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("Name a folder that all executors share in spark.checkpoint.dir")
        path = spark.conf.get("spark.sql.warehouse.dir")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder when it is unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark) + "/kirana/checkpoints")


def workspace(spark: SparkSession, job: str, key: str | None = None) -> str:
    """A folder for one job under the shared folder.

    ``key`` (for example the input location) keeps the state of different
    inputs apart; without a key every call gets a new folder.
    """
    tag = hashlib.sha1(key.encode()).hexdigest()[:12] if key else uuid.uuid4().hex[:12]
    return f"{shared_dir(spark)}/kirana/{job}/{tag}"
