"""Reports over the intake: funnel by traffic source, device and browser mix, amount mix, lookup
coverage and delay, session journeys, approximate distinct sessions, and duplicate applicants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions import rules
from leadlake.functions.classify import browser_class, device_class
from leadlake.functions.crypto import hmac_sha256_hex, session_key
from leadlake.functions.text import ascii_digits, js_trim, or_empty
from leadlake.functions.urls import query_pairs, traffic_source
from leadlake.operators.components import connected_groups
from leadlake.operators.posts import decide, judged_posts
from leadlake.plans.sql_parts import BROWSER, DECIDED, DEVICE, JUDGED
from leadlake.plans.sql_parts import query_pairs as sql_query_pairs
from leadlake.plans.sql_parts import traffic_source as sql_traffic_source
from leadlake.sources import read_table


def _decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return decide(read_table(spark, data_dir, "submissions"), read_table(spark, data_dir, "leads"))


def _lead_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lead id: judged post fields, accepted, and clicked (accepted and clicked through)."""
    named = read_table(spark, data_dir, "chat_clicks").groupBy("lead_id").agg(F.count(F.lit(1)).alias("_clicks"))
    return _decisions(spark, data_dir).join(named, "lead_id", "left").withColumn("clicked", F.col("accepted") & F.col("_clicks").isNotNull()).drop("_clicks")


def funnel_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads, sessions, posts, accepted and clicked-through leads per (site, traffic source)."""
    views = read_table(spark, data_dir, "page_views").select("site_id", "session_id", query_pairs("url").alias("_pairs"))
    views = views.select("site_id", "session_id", traffic_source(F.col("_pairs")).alias("source"))
    loads = views.groupBy("site_id", "source").agg(F.count(F.lit(1)).alias("loads"), F.count_distinct("session_id").alias("sessions"))
    leads = _lead_outcomes(spark, data_dir).select("site_id", query_pairs("source_url").alias("_pairs"), "lead_id", "accepted", "clicked")
    leads = leads.select("site_id", traffic_source(F.col("_pairs")).alias("source"), "lead_id", "accepted", "clicked")
    posts = leads.groupBy("site_id", "source").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if("accepted").alias("accepted"), F.count_if(F.col("accepted") & F.col("clicked")).alias("clicked")
    )
    zero = F.lit(0).cast("long")
    both = loads.select("site_id", "source", "loads", "sessions", zero.alias("posts"), zero.alias("accepted"), zero.alias("clicked")).unionByName(
        posts.select("site_id", "source", zero.alias("loads"), zero.alias("sessions"), "posts", "accepted", "clicked")
    )
    return both.groupBy("site_id", "source").agg(*[F.sum(c).cast("long").alias(c) for c in ("loads", "sessions", "posts", "accepted", "clicked")])


def device_browser_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and accepted leads per (form, device class, browser class)."""
    d = _decisions(spark, data_dir).select(
        "form_variant", device_class("user_agent").alias("device_type"), browser_class("user_agent").alias("browser_name"), "accepted"
    )
    return d.groupBy("form_variant", "device_type", "browser_name").agg(F.count(F.lit(1)).alias("posts"), F.count_if("accepted").alias("accepted"))


def amount_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted leads per (day of receipt, form, amount label)."""
    d = _decisions(spark, data_dir).where("accepted")
    return d.groupBy(F.to_date("received_at").alias("day"), "form_variant", F.col("q3_amount_needed").alias("amount")).agg(
        F.count(F.lit(1)).alias("leads")
    )


def _answer_flags(page_views: DataFrame, answers: DataFrame, bound_ms: int) -> DataFrame:
    """Per page load: any answer in time, any answer after the bound, earliest answer at or after the load."""
    loads = page_views.select("view_id", "site_id", "loaded_at")
    bound = F.expr(f"INTERVAL {int(bound_ms)} MILLISECONDS")
    timed = answers.select("view_id", "answered_at", "answer_id").join(loads.select("view_id", "loaded_at"), "view_id")
    after = F.col("answered_at") >= F.col("loaded_at")
    per_view = timed.groupBy("view_id").agg(
        F.max(after & (F.col("answered_at") <= F.col("loaded_at") + bound)).alias("in_time"),
        F.max(F.col("answered_at") > F.col("loaded_at") + bound).alias("late"),
        F.min(F.when(after, F.struct("answered_at", "answer_id"))).alias("first_after"),
    )
    return loads.join(per_view, "view_id", "left")


def lookup_coverage(spark: SparkSession, data_dir: str, bound_ms: int = rules.LOOKUP_BOUND_MS) -> DataFrame:
    """Per (site, day of load): loads answered in time, late, or never."""
    flags = _answer_flags(read_table(spark, data_dir, "page_views"), read_table(spark, data_dir, "lookup_answers"), bound_ms)
    in_time = F.coalesce("in_time", F.lit(False))
    late = ~in_time & F.coalesce("late", F.lit(False))
    return flags.groupBy("site_id", F.to_date("loaded_at").alias("day")).agg(
        F.count(F.lit(1)).alias("loads"), F.count_if(in_time).alias("in_time"), F.count_if(late).alias("late"),
        F.count_if(~in_time & ~late).alias("none"),
    )


def approx_lookup_delay(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of the lookup delay (ms) per site, over loads with an answer at or after the load."""
    flags = _answer_flags(read_table(spark, data_dir, "page_views"), read_table(spark, data_dir, "lookup_answers"), rules.LOOKUP_BOUND_MS)
    answered = flags.where(F.col("first_after").isNotNull()).select(
        "site_id", (F.expr("timestampdiff(MICROSECOND, loaded_at, first_after.answered_at)") / F.lit(1000.0)).alias("delay_ms")
    )
    q = F.percentile_approx("delay_ms", [0.5, 0.9, 0.99], accuracy)
    out = answered.groupBy("site_id").agg(F.count(F.lit(1)).alias("answered"), q.alias("_q"))
    return out.select("site_id", "answered", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"), F.col("_q")[2].alias("p99_ms"))


def approx_sessions_by_source(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sessions (HyperLogLog++) and exact loads per (week, traffic source)."""
    views = read_table(spark, data_dir, "page_views").select(
        F.to_date(F.date_trunc("week", "loaded_at")).alias("week"), query_pairs("url").alias("_pairs"), "session_id"
    ).select("week", traffic_source(F.col("_pairs")).alias("source"), "session_id")
    return views.groupBy("week", "source").agg(
        F.approx_count_distinct("session_id", rsd).cast("double").alias("sessions"), F.count(F.lit(1)).alias("loads")
    )


def session_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: loads and their time span, pages seen, posts, accepted and clicked-through leads."""
    views = read_table(spark, data_dir, "page_views").groupBy("session_id").agg(
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"), F.count(F.lit(1)).alias("loads"),
        F.sort_array(F.collect_set("page")).alias("pages"),
    )
    outcomes = _lead_outcomes(spark, data_dir).select("lead_id", "accepted", "clicked")
    session_leads = read_table(spark, data_dir, "submissions").select("session_id", "lead_id").distinct().join(outcomes, "lead_id", "left")
    posts = session_leads.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if("accepted").alias("accepted"), F.count_if(F.col("accepted") & F.col("clicked")).alias("clicked")
    )
    joined = views.join(posts, "session_id", "full")
    zero = F.lit(0).cast("long")
    return joined.select(
        "session_id", "first_loaded_at", "last_loaded_at", F.coalesce("loads", zero).alias("loads"),
        F.coalesce("pages", F.array().cast("array<string>")).alias("pages"),
        *[F.coalesce(c, zero).alias(c) for c in ("posts", "accepted", "clicked")],
    )


def duplicate_applicant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """H posts linked through a shared phone (8+ digits) or chat handle, as groups of two or more."""
    posts = judged_posts(read_table(spark, data_dir, "submissions")).where(F.col("form_variant") == "H")
    phone = ascii_digits(or_empty("phone"))
    handle = F.regexp_replace(F.lower(js_trim(or_empty("line_id"))), "^@", "")
    edges = posts.select(
        "lead_id",
        F.explode(F.array(
            F.when(F.length(phone) >= 8, F.concat(F.lit("p:"), phone)),
            F.when(handle != "", F.concat(F.lit("h:"), handle)),
        )).alias("key"),
    )
    coded = edges.withColumn("key", hmac_sha256_hex(F.col("key"), session_key(spark)))  # the keys are written between rounds
    groups = connected_groups(coded, node="lead_id", key="key")
    return groups.where(F.col("group_size") >= 2).select("lead_id", "group_id", F.col("group_size").cast("long"))


# Statements of the results above in DuckDB SQL, over the raw tables as views (used by tests).
_FLAGS = """f AS (SELECT v.view_id, v.site_id, v.loaded_at,
    bool_or(a.answered_at BETWEEN v.loaded_at AND v.loaded_at + INTERVAL 2500 MILLISECOND) AS in_time,
    bool_or(a.answered_at > v.loaded_at + INTERVAL 2500 MILLISECOND) AS late
  FROM page_views v LEFT JOIN lookup_answers a ON a.view_id = v.view_id GROUP BY ALL)"""
LOOKUP_COVERAGE_SQL = f"""WITH {_FLAGS}
SELECT site_id, CAST(loaded_at AS DATE) AS day, count(*) AS loads, count(*) FILTER (WHERE coalesce(in_time, false)) AS in_time,
  count(*) FILTER (WHERE NOT coalesce(in_time, false) AND coalesce(late, false)) AS late,
  count(*) FILTER (WHERE NOT coalesce(in_time, false) AND NOT coalesce(late, false)) AS none
FROM f GROUP BY ALL"""
AMOUNT_MIX_SQL = f"""WITH {JUDGED}, {DECIDED}
SELECT CAST(received_at AS DATE) AS day, form_variant, q3_amount_needed AS amount, count(*) AS leads FROM decided WHERE accepted GROUP BY ALL"""
DEVICE_BROWSER_MIX_SQL = f"""WITH {JUDGED}, {DECIDED}
SELECT form_variant, {DEVICE} AS device_type, {BROWSER} AS browser_name, count(*) AS posts, count(*) FILTER (WHERE accepted) AS accepted FROM decided GROUP BY ALL"""
_OUTCOMES = f"""o AS (SELECT d.lead_id, d.site_id, d.source_url, d.accepted,
    d.accepted AND EXISTS (SELECT 1 FROM chat_clicks c WHERE c.lead_id = d.lead_id) AS clicked FROM decided d)"""
SESSION_JOURNEY_SQL = f"""WITH {JUDGED}, {DECIDED}, {_OUTCOMES},
v AS (SELECT session_id, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at, count(*) AS loads, list_sort(list(DISTINCT page)) AS pages
      FROM page_views GROUP BY session_id),
p AS (SELECT s.session_id, count(*) AS posts, count(*) FILTER (WHERE o.accepted) AS accepted, count(*) FILTER (WHERE o.clicked) AS clicked
      FROM (SELECT DISTINCT session_id, lead_id FROM submissions) s JOIN o USING (lead_id) GROUP BY s.session_id)
SELECT coalesce(v.session_id, p.session_id) AS session_id, v.first_loaded_at, v.last_loaded_at, coalesce(v.loads, 0) AS loads,
  coalesce(v.pages, []) AS pages, coalesce(p.posts, 0) AS posts, coalesce(p.accepted, 0) AS accepted, coalesce(p.clicked, 0) AS clicked
FROM v FULL JOIN p ON p.session_id = v.session_id"""
FUNNEL_BY_SOURCE_SQL = f"""WITH {JUDGED}, {DECIDED}, {_OUTCOMES},
l AS (SELECT site_id, {sql_traffic_source(sql_query_pairs('url'))} AS source, count(*) AS loads, count(DISTINCT session_id) AS sessions FROM page_views GROUP BY ALL),
p AS (SELECT site_id, {sql_traffic_source(sql_query_pairs('source_url'))} AS source, count(*) AS posts, count(*) FILTER (WHERE accepted) AS accepted,
      count(*) FILTER (WHERE clicked) AS clicked FROM o GROUP BY ALL)
SELECT site_id, source, sum(loads)::BIGINT AS loads, sum(sessions)::BIGINT AS sessions, sum(posts)::BIGINT AS posts, sum(accepted)::BIGINT AS accepted, sum(clicked)::BIGINT AS clicked
FROM (SELECT site_id, source, loads, sessions, 0 AS posts, 0 AS accepted, 0 AS clicked FROM l
      UNION ALL SELECT site_id, source, 0, 0, posts, accepted, clicked FROM p) GROUP BY site_id, source"""
