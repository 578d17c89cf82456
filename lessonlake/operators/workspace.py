"""Intermediate tables of iterative jobs, written to the shared storage root."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lessonlake.operators.writes import hadoop_path
from lessonlake.session import shared_root


class Workspace:
    """A fresh folder for the intermediate tables of one run.

    Written tables cut the lineage: a lost executor costs a re-read, not a recomputation
    from the source. ``drop`` removes a table this workspace wrote and no later step reads.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"
        self.written: set[str] = set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self.written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        if name in self.written:
            path, fs = hadoop_path(self.spark, f"{self.root}/{name}")
            fs.delete(path, True)
            self.written.discard(name)
