"""Numbering over arriving requests: each micro-batch is one numbering batch of the versioned store.

The stored H leads are copied when the stream begins and arrive in its first micro-batch. From then on its state, a plain
streaming aggregate, holds them: a micro-batch gets its own leads from there and overlays the numbers handed out since, so
the leads table is read once and not again. ``foreachBatch`` runs batches one after another on
the driver, which makes the query the single writer of the counter; a replayed micro-batch finds its version committed and
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlake.plans.numbering import apply_numbering_batch
from leadlake.sources import read_stream
from leadlake.sources.numbering_store import CHANGES, NumberingStore
from leadlake.sources.store import FolderTable
from leadlake.streaming.common import run_to_end, state_on_disk

#: What a number request needs to know of its lead.
KNOWN = T.StructType([T.StructField("lead_id", T.StringType()), T.StructField("lead", T.StructType([f for f in CHANGES if f.name != "id"]))])


def stored_leads(spark: SparkSession, store: NumberingStore) -> DataFrame:
    """A stream of the stored H leads as they are when it begins."""
    table = FolderTable(spark, f"{store.path}/stored_leads", KNOWN)
    leads = store.base_leads.where(F.upper("landing_variant") == "H")
    table.write_batch(leads.select(F.col("id").alias("lead_id"), F.struct(*KNOWN["lead"].dataType.names).alias("lead")), "start")
    return spark.readStream.schema(KNOWN).parquet(table.batch_path("start"))


def start_number_stream(spark: SparkSession, source_dir: str, store: NumberingStore, max_files_per_trigger: int | None = None, now=None):
    requests = read_stream(spark, source_dir, "number_requests", max_files_per_trigger)
    named = stored_leads(spark, store).unionByName(requests.select("lead_id"), allowMissingColumns=True)
    known = named.groupBy("lead_id").agg(F.max("lead").alias("lead"))  # in a micro-batch: of the leads that it names
    asked = requests.withColumn("asked", F.lit(True)).unionByName(known, allowMissingColumns=True)

    def each(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.checkpoint()  # the state is asked once, also by a batch that was stored before
        leads = batch.where("lead is not null").select(F.col("lead_id").alias("id"), F.lit("H").alias("landing_variant"), "lead.*")
        own = NumberingStore(spark, store.path, leads, store.base_counter)
        apply_numbering_batch(own, batch.where("asked").select("request_id", "requested_at", "lead_id"), f"{epoch_id:012d}", now)

    with state_on_disk(spark):
        return (
            asked.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", f"{store.path}/_progress")
            .trigger(availableNow=True).start()
        )


def run_number_stream(spark: SparkSession, source_dir: str, store: NumberingStore, max_files_per_trigger: int | None = None, now=None) -> DataFrame:
    """Run over everything available; returns one row per request numbered so far."""
    run_to_end(start_number_stream(spark, source_dir, store, max_files_per_trigger, now))
    return store.results.read()
