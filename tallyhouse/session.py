"""Session settings every job relies on.

All times in the warehouse are UTC wall-clock values (``timestamp_ntz``), and
money is exact decimal, so the jobs pin the session time zone to UTC and run
with ANSI casts. Shuffle sizing is left to adaptive execution.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job needs to give the same answer on any cluster.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Broadcast a join side only when its size is known: never from plan
    # estimates, only from the measured output of a finished stage (adaptive
    # execution).
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    # Every load rewrites staging and marts: store them small.
    "spark.sql.parquet.compression.codec": "zstd",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings of ``REQUIRED_CONF`` to a session handed to us."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tallyhouse") -> SparkSession:
    """A local session for tests and single-machine runs (web UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return prepare(spark)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir``. Only when the session names
    none (a local run or a test) is a folder created and set.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        import tempfile

        configured = tempfile.mkdtemp(prefix="tallyhouse-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the shared folder for one run's output."""
    base = shared_dir(spark)
    return f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"
