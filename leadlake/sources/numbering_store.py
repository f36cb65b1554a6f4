"""Versioned state of the numbering job: lead changes, rejects, per-request results and the counter.

Each batch writes its changes, rejects and results under its batch id, then its counter row;
a batch is committed once its counter row is. The current leads are the base leads overlaid by
the changes of committed batches (latest version per id), and the current counter is the one
of the latest committed batch, or the stored settings value before any batch. Every so many
batches the changes so far are merged into a snapshot, so a batch reads one snapshot and the few
batches after it, however many there were.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlake.sources.store import FolderTable

CHANGES = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("client_copy_number", T.IntegerType()),
        T.StructField("client_copy_group", T.StringType()),
        T.StructField("client_copy_assigned_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)
REJECTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("lead_id", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
    ]
)
VERSIONED_CHANGES = T.StructType([*CHANGES.fields, T.StructField("seq", T.LongType())])
RESULTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("lead_id", T.StringType()),
        T.StructField("found", T.BooleanType()),
        T.StructField("client_copy_number", T.IntegerType()),
        T.StructField("client_copy_assigned_at", T.TimestampNTZType()),
        T.StructField("next_number", T.IntegerType()),
    ]
)
COUNTER = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("counter_before", T.IntegerType()),
        T.StructField("new_numbers", T.LongType()),
        T.StructField("counter_after", T.IntegerType()),
    ]
)
SNAPSHOT_EVERY = 20


class NumberingStore:
    def __init__(self, spark: SparkSession, path: str, base_leads: DataFrame, base_counter):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base_leads = base_leads
        self.base_counter = base_counter
        self.changes = FolderTable(spark, f"{self.path}/lead_changes", VERSIONED_CHANGES)
        self.snapshots = FolderTable(spark, f"{self.path}/change_snapshots", VERSIONED_CHANGES)
        self.rejects = FolderTable(spark, f"{self.path}/rejects", REJECTS)
        self.results = FolderTable(spark, f"{self.path}/results", RESULTS)
        self.counter = FolderTable(spark, f"{self.path}/counter", COUNTER)

    def is_committed(self, batch_id: str) -> bool:
        return self.counter.has_batch(batch_id)

    def _claims(self, name: str = ""):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/claims/{name}".rstrip("/"))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path, jvm

    def batch_of(self, seq: int) -> str:
        """The batch that claimed counter version ``seq``."""
        fs, path, jvm = self._claims(f"{seq:012d}")
        claim = fs.open(path)
        try:
            return jvm.org.apache.commons.io.IOUtils.toString(claim, "UTF-8")
        finally:
            claim.close()

    def last_version(self) -> int:
        """The latest committed counter version, 0 before any. Only the last claim can be uncommitted."""
        fs, path, _ = self._claims()
        seq = max((int(s.getPath().getName()) for s in fs.listStatus(path)), default=0) if fs.exists(path) else 0
        return seq if not seq or self.is_committed(self.batch_of(seq)) else seq - 1

    def current_counter(self):
        last = self.last_version()
        return self.counter.read([self.batch_of(last)]).first()["counter_after"] if last else self.base_counter

    def claim_next(self, batch_id: str) -> int:
        """The sequence number of the next counter version, for this batch alone.

        The claim is a file that is created only if it is absent. Another batch that wants the same version fails and
        may run again once the first is committed; a retry of the batch that was lost finds its own claim.
        """
        seq = self.last_version() + 1
        fs, path, _ = self._claims(f"{seq:012d}")
        try:
            claim = fs.create(path, False)
        except Py4JJavaError:
            if not fs.exists(path):
                raise
            owner = self.batch_of(seq)
            if owner != batch_id:
                raise RuntimeError(f"batch {owner!r} is handing out numbers; run {batch_id!r} again after it") from None
        else:
            claim.write(batch_id.encode())
            claim.close()
        return seq

    def changes_of(self, batch_id: str) -> DataFrame:
        return self.changes.read([batch_id]).drop("seq")

    def commit_counter(self, counter_row: DataFrame, batch_id: str, seq: int) -> None:
        row = counter_row.withColumn("seq", F.lit(seq).cast("long")).withColumn("batch_id", F.lit(batch_id))
        self.counter.write_batch(row, batch_id)

    def _changes_until(self, last: int) -> DataFrame:
        """The latest change of each lead up to version ``last``, from the newest snapshot and the batches after it."""
        base = (last - 1) // SNAPSHOT_EVERY * SNAPSHOT_EVERY
        if base and not self.snapshots.has_batch(f"{base:012d}"):
            self.snapshots.write_batch(self._changes_until(base), f"{base:012d}")
        later = self.changes.read([self.batch_of(seq) for seq in range(base + 1, last + 1)])
        rows = later.unionByName(self.snapshots.read([f"{base:012d}"])) if base else later
        return rows.groupBy("id").agg(F.max_by(F.struct(*VERSIONED_CHANGES.names), "seq").alias("_last")).select("_last.*")

    def current_leads(self) -> DataFrame:
        """Base leads with the numbering columns of committed batches applied (latest per id)."""
        last = self.last_version()
        if not last:
            return self.base_leads
        latest = self._changes_until(last).withColumn("_c", F.struct(*[c for c in CHANGES.fieldNames() if c != "id"])).select("id", "_c")
        over = self.base_leads.join(latest, "id", "left")
        cols = []
        for c in self.base_leads.columns:
            if c in CHANGES.fieldNames() and c != "id":
                cols.append(F.when(F.col("_c").isNotNull(), F.col(f"_c.{c}")).otherwise(F.col(c)).alias(c))
            else:
                cols.append(F.col(c))
        return over.select(*cols)
