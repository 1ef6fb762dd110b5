"""Session settings and the shared folder that jobs write to.

Jobs write their outputs (accepted tables, quarantines, updated tables) and cut
lineage in iterative loops under a shared folder that every executor can reach: the
one the cluster names in ``spark.checkpoint.dir``, or ``spark.wardflow.output.dir``
when set. Each run takes a fresh sub-folder, so a job never writes into a path it is
reading and never removes anything it did not create.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.wardflow.output.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None,
    app_name: str = "wardflow",
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs are designed for.

    ``checkpoint_dir`` is applied only when the cluster has not named one already.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.conf.get(CHECKPOINT_DIR_CONF, None):
        spark.conf.set(CHECKPOINT_DIR_CONF, checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for outputs and lineage cuts, read from the session's settings."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} (or {OUTPUT_DIR_CONF}) to a folder shared by all executors"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable when only the SQL setting names the folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/wardflow-checkpoints")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/wardflow-runs/{job}/{uuid.uuid4().hex}"
