"""Session helpers: a local session for tests and the shared folder used for checkpoints and job output."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "encore") -> SparkSession:
    """A local session with AQE on and the web UI off, as used by tests and benchmarks."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output.

    It is the checkpoint directory named by ``spark.checkpoint.dir`` (or set on the context).
    On a local master with no such setting, a fresh folder under the system temp directory is
    taken and registered; on a cluster the setting is required, since a machine-local folder
    would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if current is None and conf_dir:
        sc.setCheckpointDir(conf_dir)
        current = sc.getCheckpointDir()
    if current is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="encore-", dir=os.environ.get("TMPDIR", "/tmp"))
        sc.setCheckpointDir(os.path.join(base, "checkpoints"))
        current = sc.getCheckpointDir()
    # getCheckpointDir returns <dir>/<uuid>; job output goes next to it
    return current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one job's output."""
    return f"{shared_dir(spark).rstrip('/')}/out/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: materialises ``df`` in the shared folder and cuts its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
