"""Session-level helpers: the shared work folder, job folders and staged tables."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that store tables, stream state or checkpoints keep them below this
    folder so every executor sees the same files. It is never chosen here: the
    cluster (or a test) sets it.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return folder.rstrip("/")


# Version of the on-disk layout of job folders (stream checkpoints, staged and
# committed tables); a change of layout gets fresh folders instead of resuming
# from incompatible ones. Raise it whenever a job changes what it keeps there.
LAYOUT_VERSION = "v4"


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A stable folder for one job's tables below the shared folder."""
    return "/".join([shared_folder(spark), "tessera", LAYOUT_VERSION, *parts])


def new_run_id() -> str:
    """A unique id for one run of a job."""
    return uuid.uuid4().hex


def stage_table(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet to a fresh folder below the shared folder and return
    a plan that reads it back.

    Used where several steps read the same intermediate result: it is computed
    once, later steps read columns from the staged copy, and a lost executor
    recomputes from there rather than from the start.
    """
    spark = df.sparkSession
    path = job_folder(spark, name, new_run_id())
    try:
        df.write.parquet(path)
    finally:
        delete_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Have the folder ``path``, which this run has made, deleted when the application ends:
    results are lazy, so their staged parts are needed until then."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    file_system.deleteOnExit(hadoop_path)


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has made under a name of its own."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def folder_key(path: str) -> str:
    """A short stable name for an input folder (targets of repeated runs)."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]


def shuffle_pieces(spark: SparkSession) -> int:
    """Number of pieces for explicit range partitioning: the shuffle partition count,
    or the default parallelism when that setting is not a number."""
    try:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    except (TypeError, ValueError):
        return max(1, spark.sparkContext.defaultParallelism)
