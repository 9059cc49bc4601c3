"""Intermediate tables of one run, in the shared state folder.

A written table fixes rows that several later steps read and cuts their
lineage, so a lost executor costs one step at most.  Each run writes to a new
folder and removes only what it wrote there itself.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from payweek.session import state_dir

#: Lets Spark delete the shuffle files of a query once it has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class RunTables:
    """Tables of one run of ``job``, under a folder of its own."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = os.path.join(state_dir(spark), job, uuid.uuid4().hex)
        self.written: set[str] = set()

    def fixed(self, df: DataFrame, name: str) -> DataFrame:
        """Write the rows once and return the table that holds them.

        Nothing reads the write's shuffle files again, so they go at once and
        the executors' disks hold those of one step at a time."""
        path = os.path.join(self.folder, name)
        before = self.spark.conf.get(SHUFFLE_CLEANUP, "false")
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        self.written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove the named tables, if this run wrote them."""
        jvm = self.spark.sparkContext._jvm
        for name in names:
            if name in self.written:
                path = jvm.org.apache.hadoop.fs.Path(os.path.join(self.folder, name))
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
                self.written.discard(name)
