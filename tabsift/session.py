"""Session helpers shared by the command line, the jobs and the tests."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "tabsift",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Adaptive execution stays on so that joins against small derived tables
    become broadcasts only after their real size is known, and skewed shuffle
    partitions are split at run time.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir`` as the cluster sets it; without
    it a ``RuntimeError`` is raised, since executors don't share local folders.
    Only a local session (one process) takes a fresh folder under the system's
    temporary directory and records it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="tabsift-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    if "://" in root:
        return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    return os.path.join(root, f"{name}-{uuid.uuid4().hex}")


#: Writer options for rows of megabytes. By default Parquet gathers 100 rows before it looks at their size, keeps the
#: least and greatest value of each row group until a file ends, and readers take up a row group at once: all of that
#: would need memory for most of a file.
LARGE_ROWS = {"parquet.block.size": 4 << 20, "parquet.page.size.row.check.min": 1, "parquet.column.statistics.enabled": False}


def stored(df: DataFrame, name: str, **options) -> DataFrame:
    """Write ``df`` as a table to a new folder below the checkpoint root and return what is read back."""
    path = scratch_path(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
