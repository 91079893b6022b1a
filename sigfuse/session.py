"""Session helpers: building a session, locating shared storage, reading tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(master: str | None = None, app_name: str = "sigfuse",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or return) a session configured for this library.

    Session time zone is UTC because every event time in the data model is
    UTC; AQE is on so joins and skewed partitions are re-planned at runtime.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables.

    Uses the folder the cluster names in ``spark.checkpoint.dir`` (or one set
    on the context).  Only when neither is set does it pick its own: a fresh
    temporary folder in local mode, else a folder beneath the warehouse
    directory, which on a cluster is shared storage.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="sigfuse-ckpt-")
    else:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_sigfuse_checkpoints"
    sc.setCheckpointDir(root)
    return root


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``folder``, ``file`` or None for a path in whatever store it names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(place):
        return None
    return "folder" if store.getFileStatus(place).isDirectory() else "file"


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder beneath the shared root for one job's tables."""
    return f"{checkpoint_root(spark)}/sigfuse-{name}-{uuid.uuid4().hex[:12]}"


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return os.path.join(base_dir, f"{name}.parquet") if "://" not in base_dir else f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, schema=None) -> DataFrame:
    """Read one Parquet table, with an explicit schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """A table without rows, made by Spark alone: no Python worker has to start for it."""
    return spark.range(0).select(F.from_json(F.lit("{}"), schema).alias("row")).select("row.*")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None,
                   mode: str = "overwrite") -> DataFrame:
    """Write a table as Parquet and return a DataFrame reading it back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
