"""Removing tables that a job wrote for its own use."""

from __future__ import annotations

from pyspark.sql import SparkSession


def remove_own_table(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job itself wrote in this run."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
