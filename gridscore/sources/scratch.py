"""Shared folders for written intermediate tables, exports and stream state.

Jobs that write (exports, round trips, streaming sinks and checkpoints) put
their files under the shared folder the cluster names in
``spark.checkpoint.dir``, so that every executor sees them and they survive
the loss of an executor.  A fresh sub-folder is taken for every run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: jobs that write need a shared "
                           "folder that every executor can reach")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/gridscore/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Writes `df` as Parquet to a fresh shared folder and returns it read back.

    Used where a job reads an expensive intermediate result more than once
    (scores need global bounds, ranks several passes): the lineage is cut,
    the work is done once, and the written table survives the loss of an
    executor.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that `fresh_folder` named in this run, once nothing reads it."""
    if not path.startswith(f"{shared_root(spark)}/gridscore/"):
        raise ValueError(f"not a scratch folder: {path}")
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
