"""Session settings and shared storage locations used by every job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: The library parses and formats UTC text; a UTC session keeps that exact.
SESSION_TIME_ZONE = "UTC"


def prepare(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC and make sure a checkpoint folder exists.

    Date text in the feeds is UTC, and ``date_format`` on a timestamp renders
    it in the session zone, so every entry point runs in a UTC session.
    """
    if spark.conf.get("spark.sql.session.timeZone") != SESSION_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The cluster names it in ``spark.checkpoint.dir``. When nothing is configured the library
    uses a folder of its own under ``/tmp`` of the default file system. On a cluster whose default
    file system is each machine's own disk there is no such folder, so that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        configured = qualified_path(spark, f"/tmp/homegrid-{uuid.uuid4().hex}")
        if configured.startswith("file:") and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/homegrid/{name}-{uuid.uuid4().hex}"


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Used when one result feeds several sinks: the plan runs once, lineage is
    cut, and a lost executor only costs re-reading files, not recomputing
    shuffles.
    """
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of what lies directly under ``path``; none when it does not exist."""
    if not path_exists(spark, path):
        return []
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` unless it exists."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop_path)


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` as the fully qualified URI Spark reports in ``_metadata.file_path``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hadoop_path).toString())


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a folder."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())
