"""Measurement events and chat clicks: the event fan-out of accepted leads into an outbox (nothing
is sent anywhere), first page views per destination, and click marks of leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlake.functions import rules
from leadlake.operators.posts import decide
from leadlake.operators.settings import site_config
from leadlake.plans.settings import _settings
from leadlake.session import new_work_dir
from leadlake.plans.sql_parts import DECIDED, JUDGED
from leadlake.sources import read_table
from leadlake.sources.store import FolderTable, input_id

OUTBOX = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("lead_id", T.StringType()),
        T.StructField("destination_id", T.StringType()),
        T.StructField("event_order", T.IntegerType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    ]
)


def site_destinations(settings: DataFrame) -> DataFrame:
    """(site_id, variant, destinations): the resolved list per settings row and variant."""
    return site_config(settings).select(F.col("settings_id").alias("site_id"), "variant", "destinations")


def with_destinations(df: DataFrame, variant, settings: DataFrame) -> DataFrame:
    """``df`` plus one row per destination of its (site_id, variant); defaults for unknown sites."""
    defaults = F.array(*[F.lit(d) for d in rules.DEFAULT_DESTINATIONS])
    joined = df.withColumn("variant", variant).join(site_destinations(settings), ["site_id", "variant"], "left")
    return joined.withColumn("destination_id", F.explode(F.array_distinct(F.coalesce("destinations", defaults)))).drop("destinations")


def fanout(accepted: DataFrame, settings: DataFrame) -> DataFrame:
    """Two events per (accepted lead, destination): registration, then lead."""
    variant = F.when(F.col("form_variant") == "H", F.lit("H")).otherwise(F.lit("C"))
    per_dest = with_destinations(accepted.select("lead_id", "site_id", "form_variant"), variant, settings)
    name = F.when(F.col("variant") == "H", F.lit(rules.EVENT_CONTENT_NAMES["H"])).otherwise(F.lit(rules.EVENT_CONTENT_NAMES["C"]))
    registration = F.struct(
        F.lit(1).alias("event_order"),
        F.lit("CompleteRegistration").alias("event_name"),
        F.create_map(F.lit("content_name"), name, F.lit("status"), F.lit("submitted")).alias("params"),
    )
    lead = F.struct(
        F.lit(2).alias("event_order"),
        F.lit("Lead").alias("event_name"),
        F.create_map(
            F.lit("content_name"), name, F.lit("content_category"), F.lit(rules.EVENT_CONTENT_CATEGORY),
            F.lit("value"), F.lit("0"), F.lit("currency"), F.lit(rules.EVENT_CURRENCY),
        ).alias("params"),
    )
    events = per_dest.select("lead_id", "destination_id", F.explode(F.array(registration, lead)).alias("e"))
    return events.select("lead_id", "destination_id", F.col("e.event_order").cast("int").alias("event_order"), "e.event_name", "e.params")


def event_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    decisions = decide(read_table(spark, data_dir, "submissions"), read_table(spark, data_dir, "leads"))
    return fanout(decisions.where("accepted"), _settings(spark, data_dir))


def outbox_rows(events: DataFrame) -> DataFrame:
    event_id = F.concat_ws(":", "lead_id", "destination_id", F.col("event_order").cast("string"))
    return events.select(event_id.alias("event_id"), "lead_id", "destination_id", "event_order", "event_name", "params")


def write_outbox(outbox: FolderTable, events: DataFrame, batch_id: str) -> DataFrame:
    """Append events not yet in the outbox under ``batch_id``; returns that batch's rows."""
    if not outbox.has_batch(batch_id):
        fresh = outbox_rows(events).join(outbox.read(exclude=batch_id).select("event_id"), "event_id", "left_anti")
        outbox.write_batch(fresh, batch_id)
    return outbox.read([batch_id])


def event_outbox(spark: SparkSession, data_dir: str, outbox_dir: str | None = None, batch_id: str | None = None) -> DataFrame:
    """Outbox rows written for leads accepted and not already stored; each event once."""
    posts = read_table(spark, data_dir, "submissions")
    decisions = decide(posts, read_table(spark, data_dir, "leads"))
    events = fanout(decisions.where(F.col("accepted") & ~F.col("already_stored")), _settings(spark, data_dir))
    outbox = FolderTable(spark, outbox_dir or new_work_dir(spark, "outbox"), OUTBOX)
    return write_outbox(outbox, events, batch_id or input_id(posts))


def view_destinations(page_views: DataFrame, settings: DataFrame) -> DataFrame:
    """Page loads expanded to the destinations of their site and form ('h' page is H, else C)."""
    variant = F.when(F.col("page") == "h", F.lit("H")).otherwise(F.lit("C"))
    return with_destinations(page_views.select("view_id", "session_id", "site_id", "page", "loaded_at"), variant, settings)


def first_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest load per (session, destination) by (loaded_at, view_id): one page-view event each."""
    views = read_table(spark, data_dir, "page_views").withColumn("page", F.when(F.col("page") == "h", "h").otherwise("c"))
    # only the first load of a session, site and form can be the first one of a destination
    earliest = views.groupBy("session_id", "site_id", "page").agg(F.min(F.struct("loaded_at", "view_id")).alias("_f")).select("session_id", "site_id", "page", "_f.*")
    loads = view_destinations(earliest, _settings(spark, data_dir))
    first = loads.groupBy("session_id", "destination_id").agg(F.min(F.struct("loaded_at", "view_id")).alias("_f"))
    return first.select("session_id", "destination_id", "_f.view_id", "_f.loaded_at")


def click_marks(accepted: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per accepted lead: clicked, click count and first click time (exact id match).

    Clicks are counted per lead id first (combined map-side), so a much-clicked id never lands
    whole in one task, then joined to the leads."""
    per_lead = clicks.groupBy("lead_id").agg(F.count(F.lit(1)).alias("n_clicks"), F.min("clicked_at").alias("first_clicked_at"))
    joined = accepted.select("lead_id").join(per_lead, "lead_id", "left")
    n = F.coalesce("n_clicks", F.lit(0)).cast("long")
    return joined.select("lead_id", (n > 0).alias("clicked"), n.alias("n_clicks"), "first_clicked_at")


def accepted_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return decide(read_table(spark, data_dir, "submissions"), read_table(spark, data_dir, "leads")).where("accepted")


def click_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    return click_marks(accepted_leads(spark, data_dir), read_table(spark, data_dir, "chat_clicks"))


def orphan_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks naming no post and no stored lead."""
    clicks = read_table(spark, data_dir, "chat_clicks")
    known = (
        read_table(spark, data_dir, "submissions").select("lead_id")
        .unionByName(read_table(spark, data_dir, "leads").select(F.col("id").alias("lead_id")))
        .distinct()
    )
    return clicks.join(known, "lead_id", "left_anti").select("click_id", "lead_id", "clicked_at")


def mark_clicked(leads: DataFrame, clicks: DataFrame) -> DataFrame:
    """Leads rows with click columns recorded: clicked, click count and first click time.

    The server-side counterpart of a chat click: any number of clicks per lead is allowed, clicks
    naming no lead change nothing."""
    per_lead = clicks.groupBy("lead_id").agg(F.count(F.lit(1)).alias("line_clicks"), F.min("clicked_at").alias("line_clicked_at"))
    out = leads.join(per_lead.withColumnRenamed("lead_id", "id"), "id", "left")
    return out.withColumn("line_clicked", F.col("line_clicks").isNotNull()).withColumn("line_clicks", F.coalesce("line_clicks", F.lit(0)))


def mark_line_clicked_rpc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads, those of newly accepted posts included, with the chat clicks naming them recorded on the row."""
    from leadlake.plans.intake import merged_rows

    stored = read_table(spark, data_dir, "leads")
    fresh = merged_rows(decide(read_table(spark, data_dir, "submissions"), stored))
    leads = stored.unionByName(fresh).select("id", "created_at", "site_id", "landing_variant")
    return mark_clicked(leads, read_table(spark, data_dir, "chat_clicks"))


# Statements of the results above in DuckDB SQL, over the raw tables as views (used by tests).
CLICK_MARK_SQL = f"""WITH {JUDGED}, {DECIDED}, c AS (SELECT lead_id, count(*) AS n, min(clicked_at) AS first_at FROM chat_clicks GROUP BY lead_id)
SELECT d.lead_id, c.n IS NOT NULL AS clicked, coalesce(c.n, 0) AS n_clicks, c.first_at AS first_clicked_at FROM decided d LEFT JOIN c USING (lead_id) WHERE d.accepted"""
ORPHAN_CLICKS_SQL = """SELECT click_id, lead_id, clicked_at FROM chat_clicks c
WHERE NOT EXISTS (SELECT 1 FROM submissions s WHERE s.lead_id = c.lead_id) AND NOT EXISTS (SELECT 1 FROM leads l WHERE l.id = c.lead_id)"""
