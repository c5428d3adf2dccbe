"""Tables that a stream writes batch by batch, each batch once.

Every micro-batch gets a folder of its own, named after its number. A batch that
Spark repeats after a crash finds its folder complete and writes nothing; what a
killed run left incomplete is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class BatchTable:
    """A table below `path` with the given schema; `keep` limits how many folders of this run stay."""

    def __init__(self, spark: SparkSession, path: str, schema: str, keep: int | None = None):
        self.spark, self.path, self.schema, self.keep = spark, path, schema, keep
        self.own: list[str] = []

    def _at(self, *path: object):
        """A Hadoop path, and the file system it lies in."""
        place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(*path)
        return place, place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def batches(self) -> list[tuple[int, str]]:
        """Number and folder of every complete batch, in order."""
        root, fs = self._at(self.path)
        folders = [s.getPath() for s in fs.listStatus(root)] if fs.exists(root) else []
        return sorted((int(p.getName().split("-")[1]), p.toString()) for p in folders
                      if p.getName().startswith("batch-") and fs.exists(self._at(p, "_SUCCESS")[0]))

    def has(self, batch: int) -> bool:
        return any(b >= batch for b, _ in self.batches())

    def write(self, rows: DataFrame, batch: int) -> None:
        """Write the rows of a batch, unless the table has them."""
        if self.has(batch):
            return
        folder = f"{self.path}/batch-{batch}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(folder)
        self.own.append(folder)
        while self.keep and len(self.own) > self.keep:
            old, fs = self._at(self.own.pop(0))  # made by this run
            fs.delete(old, True)

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read(self) -> DataFrame:
        """The rows of all batches."""
        return self._read([folder for _, folder in self.batches()])

    def latest(self, before: int | None = None) -> DataFrame:
        """The rows of the last batch, or of the last one before a given number."""
        return self._read([folder for b, folder in self.batches() if before is None or b < before][-1:])
