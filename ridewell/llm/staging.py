"""Intermediate tables in the cluster's shared folder.

A staged table cuts lineage: it is written once, survives lost executors, and is
read back as plain parquet, so later steps never repeat the work behind it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ridewell.session import workspace_root


class Staging:
    """Tables of one operator run, each in its own new folder under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = f"{workspace_root(spark)}/{label}-{uuid.uuid4().hex}"
        self._made: list[str] = []

    def path(self) -> str:
        """A new folder name of this run."""
        made = f"{self.root}/{len(self._made)}"
        self._made.append(made)
        return made

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once and return it as read back."""
        path = self.path()
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *kept: DataFrame) -> None:
        """Remove this run's tables, but for those that the ``kept`` DataFrames read."""
        files = [f for df in kept for f in df.inputFiles()]
        jvm = self.spark._jvm
        conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        for made in self._made:
            if not any(f"/{made.split('/', 3)[-1].lstrip('/')}/" in f for f in files):
                path = jvm.org.apache.hadoop.fs.Path(made)
                path.getFileSystem(conf).delete(path, True)
        self._made = []
