"""Traffic attribution and page links: tracking parameters, traffic source, the amount page's
forward link, back links, amount precedence and restore, latest saved choices, timed lookup
enrichment and client metadata of posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions import rules
from leadlake.functions.classify import amount_in_domain, browser_class, device_class
from leadlake.functions.urls import encoded_tracking, first_value, form_encode, query_pairs, tracking_entries, traffic_source
from leadlake.operators.asof import asof_last
from leadlake.operators.enrich import timed_enrichment as timed_join
from leadlake.operators.posts import judged_posts
from leadlake.plans.sql_parts import AMOUNTS, BROWSER, DEVICE, JUDGED, TRACKING_KEYS, blank, first_value as sql_first_value, query_pairs as sql_query_pairs, trim
from leadlake.plans.sql_parts import traffic_source as sql_traffic_source
from leadlake.sources import read_table


def tracking_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form (view_id, key, first value, allow-list position) of each load's kept tracking parameters."""
    views = read_table(spark, data_dir, "page_views")
    pairs = views.select("view_id", query_pairs("url").alias("_pairs"))
    kept = pairs.select("view_id", F.explode(tracking_entries(F.col("_pairs"))).alias("e"))
    return kept.select("view_id", "e.param_key", "e.param_value", F.col("e.key_order").cast("int").alias("key_order"))


def post_traffic_source(posts: DataFrame, *others: str) -> DataFrame:
    """Traffic source of each post, with its id and the columns named in ``others``."""
    pairs = posts.select("lead_id", *others, query_pairs("source_url").alias("_pairs"))
    return pairs.select("lead_id", *others, traffic_source(F.col("_pairs")).alias("traffic_source"))


def traffic_source_of_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic source of each judged post from its page URL."""
    return post_traffic_source(judged_posts(read_table(spark, data_dir, "submissions")))


def back_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back link of each apply or H page load to the amount page, with the kept tracking parameters."""
    views = read_table(spark, data_dir, "page_views").where(F.col("page").isin("apply", "h")).select("view_id", query_pairs("url").alias("_pairs"))
    params = F.coalesce(encoded_tracking(F.col("_pairs")), F.lit(""))
    link = F.when(params == "", F.lit("index.html")).otherwise(F.concat(F.lit("index.html?"), params))
    return views.select("view_id", link.alias("link"))


def _c_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "amount_choices").where(F.col("storage_key") == rules.C_CHOICE_KEY)


def forward_url(spark: SparkSession, data_dir: str, bucket_seconds: int = 3600) -> DataFrame:
    """Apply-page link sent from the latest amount-page load at or before each valid C choice."""
    choices = _c_choices(spark, data_dir).where(amount_in_domain("amount")).select("choice_id", "session_id", "chosen_at", "amount")
    loads = read_table(spark, data_dir, "page_views").where(F.col("page") == "index").select("session_id", "loaded_at", "view_id", "url")
    matched = asof_last(choices, loads, ["session_id"], "chosen_at", "loaded_at", "view_id", ["view_id", "url"], bucket_seconds, prefix="load_")
    matched = matched.where(F.col("load_view_id").isNotNull()).withColumn("_pairs", query_pairs("load_url"))
    kept = F.coalesce(encoded_tracking(F.col("_pairs")), F.lit(""))
    tail = F.concat(F.lit("amount="), form_encode("amount"), F.lit("&v="), F.lit(rules.FORWARD_VERSION_TAG))
    link = F.concat(F.lit("apply.html?"), F.when(kept == "", tail).otherwise(F.concat(kept, F.lit("&"), tail)))
    return matched.select("choice_id", F.col("load_view_id").alias("view_id"), link.alias("link"))


def tracking_handover(spark: SparkSession, data_dir: str, bucket_seconds: int = 3600) -> DataFrame:
    """Per apply-page load, which tracking parameters of the session's amount-page load before it were lost, changed
    or added on the way. Loads without an amount page before them give no row."""
    views = read_table(spark, data_dir, "page_views").select("view_id", "session_id", "loaded_at", "url", "page")
    applies, index = views.where("page = 'apply'").drop("page"), views.where("page = 'index'").drop("page")
    matched = asof_last(applies, index, ["session_id"], "loaded_at", "loaded_at", "view_id", ["view_id", "url"], bucket_seconds, "from_", left_tie="view_id")
    both = matched.where("from_view_id is not null").select(
        "view_id", "from_view_id", tracking_entries(query_pairs("from_url")).alias("sent"), tracking_entries(query_pairs("url")).alias("arrived")
    )

    def keys(entries: str, others: str, differ) -> Column:
        return F.transform(F.filter(entries, lambda e: differ(e, F.col(others))), lambda e: e["param_key"])

    def absent(e: Column, others: Column) -> Column:
        return ~F.exists(others, lambda o: o["param_key"] == e["param_key"])

    def other_value(e: Column, others: Column) -> Column:
        return F.exists(others, lambda o: (o["param_key"] == e["param_key"]) & (o["param_value"] != e["param_value"]))

    compared = both.select(
        "view_id", "from_view_id", keys("sent", "arrived", absent).alias("lost"), keys("sent", "arrived", other_value).alias("changed"), keys("arrived", "sent", absent).alias("added")
    )
    return compared.withColumn("intact", F.size("lost") + F.size("changed") + F.size("added") == 0)


def _saved_choice(spark: SparkSession, data_dir: str, page: str, bucket_seconds: int) -> DataFrame:
    views = read_table(spark, data_dir, "page_views").where(F.col("page") == page).select("view_id", "session_id", "loaded_at", "url")
    choices = _c_choices(spark, data_dir).select("session_id", "chosen_at", "choice_id", "amount")
    return asof_last(views, choices, ["session_id"], "loaded_at", "chosen_at", "choice_id", ["amount"], bucket_seconds, prefix="saved_")


def amount_precedence(spark: SparkSession, data_dir: str, bucket_seconds: int = 3600) -> DataFrame:
    """Amount each apply page works with: the URL value if non-empty, else the session's saved choice."""
    views = _saved_choice(spark, data_dir, "apply", bucket_seconds).withColumn("_pairs", query_pairs("url"))
    url_amount = first_value(F.col("_pairs"), "amount")
    out = views.select("view_id", url_amount.alias("url_amount"), F.col("saved_amount"))
    selected = F.when(F.coalesce(F.col("url_amount"), F.lit("")) != "", F.col("url_amount")).otherwise(F.col("saved_amount"))
    return out.withColumn("selected", selected).withColumn("valid", amount_in_domain("selected"))


def amount_restore(spark: SparkSession, data_dir: str, bucket_seconds: int = 3600) -> DataFrame:
    """Amount selection restored on each amount-page load, only from an allowed saved label."""
    views = _saved_choice(spark, data_dir, "index", bucket_seconds)
    restored = F.when(amount_in_domain("saved_amount"), F.col("saved_amount")).otherwise(F.lit(""))
    return views.select("view_id", F.col("saved_amount").alias("saved"), restored.alias("restored")).withColumn(
        "can_continue", F.col("restored") != ""
    )


def latest_choices(choices: DataFrame) -> DataFrame:
    """Last saved amount per (session, storage key) by (chosen_at, choice_id), with the write count."""
    last = choices.groupBy("session_id", "storage_key").agg(
        F.max(F.struct("chosen_at", "choice_id", "amount")).alias("_last"), F.count(F.lit(1)).alias("writes")
    )
    return last.select("session_id", "storage_key", "_last.amount", "_last.chosen_at", "_last.choice_id", "writes")


def latest_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_choices(read_table(spark, data_dir, "amount_choices"))


def timed_enrichment(spark: SparkSession, data_dir: str, bound_ms: int = rules.LOOKUP_BOUND_MS) -> DataFrame:
    """Every page load with the lookup answer that arrived within the bound, or none."""
    return timed_join(read_table(spark, data_dir, "page_views"), read_table(spark, data_dir, "lookup_answers"), bound_ms)


def post_metadata(posts: DataFrame, enriched: DataFrame) -> DataFrame:
    """Client metadata of judged posts: in-time address of the post's page load, device and browser class."""
    ip = enriched.select("view_id", "ip_address")
    # posts without a page load have nothing to look up, and would all meet in one task
    found = posts.where("view_id is not null").join(ip, "view_id", "left")
    return found.unionByName(posts.where("view_id is null").withColumn("ip_address", F.lit(None).cast("string"))).select(
        "lead_id",
        F.coalesce("ip_address", F.lit("")).alias("ip_address"),
        device_class("user_agent").alias("device_type"),
        browser_class("user_agent").alias("browser_name"),
    )


def client_metadata(spark: SparkSession, data_dir: str, bound_ms: int = rules.LOOKUP_BOUND_MS) -> DataFrame:
    posts = judged_posts(read_table(spark, data_dir, "submissions"))
    return post_metadata(posts, timed_enrichment(spark, data_dir, bound_ms))


# Statements of the results above in DuckDB SQL, over the raw tables as views (used by tests).
def _encode(x: str) -> str:
    """Form encoding in DuckDB: its url_encode writes %20 for space, keeps '~' and escapes '*'."""
    return f"replace(replace(replace(url_encode({x}), '%20', '+'), '~', '%7E'), '%2A', '*')"


_KEPT = " || ".join(
    f"CASE WHEN coalesce({sql_first_value('pairs', k)}, '') <> '' THEN '&{k}=' || {_encode(sql_first_value('pairs', k))} ELSE '' END"
    for k in TRACKING_KEYS
)
_KEPT_ENCODED = f"ltrim({_KEPT}, '&')"
_LAST_C_CHOICE = """(SELECT c.amount FROM amount_choices c WHERE c.session_id = v.session_id AND c.storage_key = 'form_c_selected_amount'
    AND c.chosen_at <= v.loaded_at ORDER BY c.chosen_at DESC, c.choice_id DESC LIMIT 1)"""

TRACKING_PARAMS_SQL = f"""WITH p AS (SELECT view_id, {sql_query_pairs('url')} AS pairs FROM page_views)
SELECT * FROM (""" + " UNION ALL ".join(
    f"SELECT view_id, '{k}' AS param_key, {sql_first_value('pairs', k)} AS param_value, {i} AS key_order FROM p"
    for i, k in enumerate(TRACKING_KEYS, start=1)
) + ") WHERE coalesce(param_value, '') <> ''"
TRACKING_HANDOVER_SQL = f"""WITH t AS ({TRACKING_PARAMS_SQL}),
a AS (SELECT v.view_id, max_by(i.view_id, (i.loaded_at, i.view_id)) AS from_view_id FROM page_views v JOIN page_views i ON i.session_id = v.session_id
      AND i.page = 'index' AND (i.loaded_at < v.loaded_at OR i.loaded_at = v.loaded_at AND i.view_id < v.view_id) WHERE v.page = 'apply' GROUP BY v.view_id),
k AS (SELECT view_id, param_key, key_order, max(sent) AS sent, max(arrived) AS arrived FROM (
      SELECT a.view_id, param_key, key_order, param_value AS sent, NULL AS arrived FROM a JOIN t ON t.view_id = a.from_view_id UNION ALL
      SELECT a.view_id, param_key, key_order, NULL, param_value FROM a JOIN t ON t.view_id = a.view_id) GROUP BY ALL),
d AS (SELECT view_id, list(param_key ORDER BY key_order) FILTER (WHERE arrived IS NULL) AS lost,
      list(param_key ORDER BY key_order) FILTER (WHERE sent <> arrived) AS changed, list(param_key ORDER BY key_order) FILTER (WHERE sent IS NULL) AS added FROM k GROUP BY view_id)
SELECT view_id, from_view_id, coalesce(lost, []) AS lost, coalesce(changed, []) AS changed, coalesce(added, []) AS added,
  coalesce(lost, changed, added) IS NULL AS intact FROM a LEFT JOIN d USING (view_id)"""
TRAFFIC_SOURCE_SQL = f"WITH {JUDGED}, p AS (SELECT lead_id, {sql_query_pairs('source_url')} AS pairs FROM judged) SELECT lead_id, {sql_traffic_source('pairs')} AS traffic_source FROM p"
BACK_URL_SQL = f"""WITH p AS (SELECT view_id, {sql_query_pairs('url')} AS pairs FROM page_views WHERE page IN ('apply', 'h')), k AS (SELECT view_id, coalesce({_KEPT_ENCODED}, '') AS kept FROM p)
SELECT view_id, CASE WHEN kept = '' THEN 'index.html' ELSE 'index.html?' || kept END AS link FROM k"""
FORWARD_URL_SQL = f"""WITH c AS (SELECT * FROM amount_choices WHERE storage_key = 'form_c_selected_amount' AND amount IN {AMOUNTS}),
m AS (SELECT c.choice_id, c.amount, v.view_id, v.url, row_number() OVER (PARTITION BY c.choice_id ORDER BY v.loaded_at DESC, v.view_id DESC) AS rn
      FROM c JOIN page_views v ON v.session_id = c.session_id AND v.page = 'index' AND v.loaded_at <= c.chosen_at),
p AS (SELECT choice_id, amount, view_id, {sql_query_pairs('url')} AS pairs FROM m WHERE rn = 1),
k AS (SELECT choice_id, view_id, amount, coalesce({_KEPT_ENCODED}, '') AS kept FROM p)
SELECT choice_id, view_id, 'apply.html?' || CASE WHEN kept = '' THEN '' ELSE kept || '&' END || 'amount=' || {_encode('amount')} || '&v=2026072703' AS link FROM k"""
AMOUNT_RESTORE_SQL = f"""WITH s AS (SELECT v.view_id, {_LAST_C_CHOICE} AS saved FROM page_views v WHERE v.page = 'index')
SELECT view_id, saved, CASE WHEN saved IN {AMOUNTS} THEN saved ELSE '' END AS restored, coalesce(saved IN {AMOUNTS}, false) AS can_continue FROM s"""
AMOUNT_PRECEDENCE_SQL = f"""WITH s AS (SELECT v.view_id, {sql_first_value(sql_query_pairs('v.url'), 'amount')} AS url_amount, {_LAST_C_CHOICE} AS saved_amount FROM page_views v WHERE v.page = 'apply'),
t AS (SELECT *, CASE WHEN coalesce(url_amount, '') <> '' THEN url_amount ELSE saved_amount END AS selected FROM s)
SELECT view_id, url_amount, saved_amount, selected, coalesce(selected IN {AMOUNTS}, false) AS valid FROM t"""
LATEST_CHOICE_SQL = """SELECT session_id, storage_key, arg_max(amount, (chosen_at, choice_id)) AS amount, max(chosen_at) AS chosen_at,
  arg_max(choice_id, (chosen_at, choice_id)) AS choice_id, count(*) AS writes FROM amount_choices GROUP BY session_id, storage_key"""
_IN_TIME = f"""in_time AS (SELECT view_id, answer_id, {trim(blank('ip_address'))} AS ip_address FROM (
  SELECT a.*, row_number() OVER (PARTITION BY a.view_id ORDER BY a.answered_at, a.answer_id) AS rn
  FROM lookup_answers a JOIN page_views v ON v.view_id = a.view_id
  WHERE a.answered_at BETWEEN v.loaded_at AND v.loaded_at + INTERVAL 2500 MILLISECOND) WHERE rn = 1)"""
TIMED_ENRICHMENT_SQL = f"WITH {_IN_TIME} SELECT v.view_id, t.answer_id, coalesce(t.ip_address, '') AS ip_address FROM page_views v LEFT JOIN in_time t USING (view_id)"
CLIENT_METADATA_SQL = f"""WITH {JUDGED}, {_IN_TIME}
SELECT j.lead_id, coalesce(t.ip_address, '') AS ip_address, {DEVICE} AS device_type, {BROWSER} AS browser_name FROM judged j LEFT JOIN in_time t ON t.view_id = j.view_id"""
