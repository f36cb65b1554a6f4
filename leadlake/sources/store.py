"""Folder tables with batch commits, for exactly-once writes without a table format.

A table is a folder holding one sub-folder per committed batch, ``batch=<id>``. A batch is
written by Spark's file committer, which leaves ``_SUCCESS`` only after every task committed;
readers take only folders that have it. Writing a batch that is already committed is skipped,
so a rerun or a replayed micro-batch writes nothing twice, and a half-written folder from a lost
run is overwritten by the retry.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BATCH_DIR = re.compile(r"^batch=(.+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def input_id(rows: DataFrame) -> str:
    """A batch id that a table as it lies in its files keeps, and a grown or changed one does not.

    It counts the rows and sums up hashes of their files' names, lengths and times, so no column is read.
    """
    file = [F.col(f"_metadata.{field}") for field in ("file_name", "file_size", "file_modification_time")]
    found = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*file).cast("decimal(38,0)")).alias("h")).first()
    return f"{found.n}-{int(found.h or 0) % (1 << 64):016x}"


class FolderTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def batch_path(self, batch_id: str) -> str:
        return f"{self.path}/batch={batch_id}"

    def has_batch(self, batch_id: str) -> bool:
        fs, _, jvm = _fs(self.spark, self.path)
        return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.batch_path(batch_id)}/_SUCCESS")))

    def committed_batches(self) -> list[str]:
        """Ids of committed batches, from a listing of the table folder (metadata only)."""
        fs, hpath, jvm = _fs(self.spark, self.path)
        if not fs.exists(hpath):
            return []
        found = []
        for status in fs.listStatus(hpath):
            m = _BATCH_DIR.match(status.getPath().getName())
            if status.isDirectory() and m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(m.group(1))
        return sorted(found)

    def read(self, batches: list[str] | None = None, exclude: str | None = None) -> DataFrame:
        ids = [b for b in (self.committed_batches() if batches is None else batches) if b != exclude]
        if not ids:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[self.batch_path(b) for b in ids])

    def write_batch(self, df: DataFrame, batch_id: str, replace: bool = False) -> bool:
        """Write ``df`` as batch ``batch_id`` unless it is already committed; True if written.

        ``replace`` writes it anyway, for a table whose batches count only once another one has them too.
        """
        if self.has_batch(batch_id) and not replace:
            return False
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(self.batch_path(batch_id))
        return True
