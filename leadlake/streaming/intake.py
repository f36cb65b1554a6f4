"""Intake and event outbox over arriving form posts.

The stream's state counts the posts of each lead id, a plain streaming aggregate, so no micro-batch reads
what earlier ones wrote: an id with more posts than the micro-batch has was decided before. Most ids have one post
and are new. Only the others are looked up: their posts are grouped to find the one that is judged, while
all others go straight from the files of the micro-batch to the output, without a shuffle. Each
micro-batch (id ``e``) is handled as batch ``e`` of batch-committed
tables: ids with more posts or stored before, further posts of lead ids decided before, decisions of the others, accepted new leads,
rejects with keyed codes, and optionally the outbox events of newly accepted leads. A replayed
micro-batch starts from the same state, finds its batches committed and writes nothing twice; a
batch lost half-way is completed with the same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlake.functions.crypto import session_key
from leadlake.operators.posts import judged_posts, with_decision
from leadlake.plans.events import OUTBOX, fanout, outbox_rows
from leadlake.plans.intake import DECISION_COLUMNS, PERSON_FIELDS, IntakeStore, coded, merged_rows, reject_rows
from leadlake.session import checkpoint_root
from leadlake.sources import read_stream
from leadlake.sources.store import FolderTable
from leadlake.sources.tables import file_paths, read_files
from leadlake.streaming.common import run_to_end, state_on_disk

DECISIONS = T.StructType(
    [
        T.StructField("lead_id", T.StringType()),
        T.StructField("form_variant", T.StringType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("already_stored", T.BooleanType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("errors", T.ArrayType(T.StringType())),
    ]
)
COUNTS = T.StructType([T.StructField("lead_id", T.StringType()), T.StructField("rows", T.LongType())])
#: Lead ids of a micro-batch that have several posts so far or are stored, and its files in rows of their own.
SPECIAL = T.StructType(
    [T.StructField("lead_id", T.StringType()), T.StructField("file_path", T.StringType()), T.StructField("n_so_far", T.LongType()), T.StructField("already_stored", T.BooleanType())]
)


class StreamIntakeStore(IntakeStore):
    def __init__(self, spark: SparkSession, path: str, base_leads: DataFrame):
        super().__init__(spark, path, base_leads)
        self.special = FolderTable(spark, f"{self.path}/special_ids", SPECIAL)
        self.decisions = FolderTable(spark, f"{self.path}/decisions", DECISIONS)
        self.counts = FolderTable(spark, f"{self.path}/later_posts", COUNTS)
        self.outbox = FolderTable(spark, f"{self.path}/outbox", OUTBOX)


def with_counts(posts: DataFrame) -> DataFrame:
    """A row per lead id of a micro-batch with ``n_so_far``, its posts since the stream began, and beside them a row per file."""
    return posts.groupBy("lead_id").agg(F.count(F.lit(1)).alias("n_so_far")).unionByName(file_paths(posts), allowMissingColumns=True)


def special_ids(batch: DataFrame, leads: DataFrame) -> DataFrame:
    """What ``SPECIAL`` says of a micro-batch of ``with_counts``."""
    stored = leads.select(F.col("id").alias("lead_id"), F.lit(True).alias("already_stored"))
    ids = batch.unionByName(stored, allowMissingColumns=True).groupBy("lead_id", "file_path")
    known = ids.agg(F.max("n_so_far").alias("n_so_far"), F.coalesce(F.max("already_stored"), F.lit(False)).alias("already_stored"))
    return known.where("file_path is not null or n_so_far > 1 or (n_so_far = 1 and already_stored)")


def with_repeats(posts: DataFrame, special: DataFrame) -> DataFrame:
    """The posts of a micro-batch, each the judged one of its lead id. Those of ``special`` ids, still to be judged, leave
    their columns empty and stand whole in the column ``repeat``, so that the files are read once for both."""
    joined = posts.join(special.withColumnRenamed("lead_id", "_id"), F.col("lead_id").eqNullSafe(F.col("_id")), "left")
    alone = F.col("n_so_far").isNull()
    return joined.select(
        *[F.when(alone, F.col(c)).alias(c) for c in posts.columns],
        F.when(~alone, F.struct(*posts.columns, "n_so_far", "already_stored")).alias("repeat"),
        F.lit(1).cast("long").alias("n_rows"), F.lit(False).alias("already_stored"), F.lit(False).alias("known"),
    )


def judged_once(repeats: DataFrame) -> DataFrame:
    """The judged post of each ``special`` lead id, with ``n_rows``, ``already_stored`` and whether it was ``known``, that is decided before."""
    judged = judged_posts(repeats, F.max("n_so_far").alias("n_so_far"), F.max("already_stored").alias("already_stored"))
    return judged.withColumn("known", F.col("n_so_far") > F.col("n_rows")).drop("n_so_far")


def decided(judged: DataFrame, key: bytes) -> DataFrame:
    """Decisions on judged posts, without what is not written. Only rejects keep codes of their person fields."""
    judged = with_decision(judged)
    judged = judged.withColumns({c: F.when(~F.col("accepted"), F.col(c)) for c in PERSON_FIELDS})
    return coded(judged, key).drop("submitted_at", "view_id", "session_id", "source_url", "user_agent")


def handle_batch(store: StreamIntakeStore, batch: DataFrame, batch_id: str, key: bytes, settings: DataFrame | None) -> None:
    """Write one micro-batch of ``with_counts``. It is read once, and always: that also saves its state."""
    store.special.write_batch(special_ids(batch, store.base_leads), batch_id, replace=True)
    special = store.special.read([batch_id])
    paths = [r.file_path for r in special.where("file_path is not null").select("file_path").collect()]
    if not paths:
        return
    posts = decided(with_repeats(read_files(store.spark, "submissions", paths), special.where("file_path is null")), key).persist()
    repeats = decided(judged_once(posts.where("repeat is not null").select("repeat.*")), key).persist()
    # written first: it needs the repeats only, so the posts are kept before several stages want them at once
    store.counts.write_batch(repeats.where("known").select("lead_id", F.col("n_rows").alias("rows")), batch_id)
    decisions = posts.where("repeat is null").drop("repeat").unionByName(repeats.where("not known"))
    store.leads.write_batch(merged_rows(decisions), batch_id)
    store.rejects.write_batch(reject_rows(decisions), batch_id)
    if settings is not None:
        events = fanout(decisions.where(F.col("accepted") & ~F.col("already_stored")), settings)
        store.outbox.write_batch(outbox_rows(events), batch_id)
    store.decisions.write_batch(decisions, batch_id)
    posts.unpersist()
    repeats.unpersist()


def start_intake_stream(
    spark: SparkSession,
    source_dir: str,
    store: StreamIntakeStore,
    settings: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the intake stream over the ``submissions`` files of ``source_dir``."""
    key = session_key(spark)
    checkpoint_root(spark)
    posts = with_counts(read_stream(spark, source_dir, "submissions", max_files_per_trigger))

    def each(batch: DataFrame, epoch_id: int) -> None:
        handle_batch(store, batch, f"{epoch_id:012d}", key, settings)

    writer = posts.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", f"{store.path}/_progress")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with state_on_disk(spark):
        return writer.start()


def intake_stream_result(store: StreamIntakeStore) -> DataFrame:
    """Decisions so far, one row per lead id, with n_rows over every batch read."""
    later = store.counts.read().groupBy(F.col("lead_id").alias("_id")).agg(F.sum("rows").alias("later"))
    decided = store.decisions.read().join(later, F.col("lead_id").eqNullSafe(F.col("_id")), "left")
    return decided.withColumn("n_rows", F.col("n_rows") + F.coalesce("later", F.lit(0))).select(*DECISION_COLUMNS)


def run_intake_stream(spark: SparkSession, source_dir: str, base_leads: DataFrame, store_dir: str, settings: DataFrame | None = None, max_files_per_trigger: int | None = None) -> StreamIntakeStore:
    store = StreamIntakeStore(spark, store_dir, base_leads)
    run_to_end(start_intake_stream(spark, source_dir, store, settings, max_files_per_trigger))
    return store
