"""Session helpers: time zone, shared scratch space and table access."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Load stamps are UTC instants; every job reads and writes them in a UTC session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


#: Most bytes of stored files that one task reads. Staged trips are text that Parquet keeps in a
#: thirtieth of its size in memory, so that Spark's usual 128 MB would unfold to several GB in a task.
SCAN_BYTES = 16 << 20


def limit_scans(spark: SparkSession) -> None:
    """Deal stored tables to tasks in parts of at most ``SCAN_BYTES``; a smaller setting is kept."""
    setting = "spark.sql.files.maxPartitionBytes"
    as_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if as_bytes(spark.conf.get(setting)) > SCAN_BYTES:
        spark.conf.set(setting, str(SCAN_BYTES))


@contextmanager
def stamp_statistics(spark: SparkSession) -> Iterator[None]:
    """Parquet files written meanwhile keep the least and greatest load stamp of each row group.

    A filter on stamps then skips what it can't match. Spark's usual timestamp format has no such
    statistics, so every filter on stamps would read the whole table.
    """
    setting = "spark.sql.parquet.outputTimestampType"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        spark.conf.set(setting, usual)


def shared_scratch(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage cuts and job scratch tables live there, so they survive the loss of an executor.
    A local-mode session without the setting gets a fresh folder of its own; any other session
    must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterline-ckpt-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared scratch space."""
    return f"{shared_scratch(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it with a short lineage.

    Used where a plan must not be recomputed differently after a failure (range-partition
    bucket ids) and inside iterations, where lineage would otherwise grow without bound.
    """
    shared_scratch(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the path's own file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_table(spark: SparkSession, tables_dir, name: str) -> DataFrame:
    """Read one input table, stored as ``<tables_dir>/<name>.parquet``.

    ``tables_dir`` may also be a warehouse (anything with ``read_input``), whose staged tables
    then stand in for the input tables.
    """
    if hasattr(tables_dir, "read_input"):
        return tables_dir.read_input(name)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
