"""Settings jobs: the reads a page makes, schema drift, the H migration (new columns with
defaults, backfill), contact links, destination lists and the resolved configuration per site
and form variant, plus the join of posts to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions import rules
from leadlake.operators import settings as ops
from leadlake.operators.posts import judged_posts
from leadlake.plans.sql_parts import blank, trim
from leadlake.session import new_work_dir
from leadlake.sources import read_table, replace_table

# Columns a page asks for, in order, with their types; a stored table may lack some.
WANTED_SETTINGS = {
    "settings_id": "int",
    "h_line_url": "string",
    "line_url": "string",
    "line_id": "string",
    "pixel_ids": "string",
}


def read_settings_as_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings with whatever columns the stored files have (no declared schema), for drift checks."""
    return read_table(spark, data_dir, "site_settings", as_stored=True)


def settings_read(spark: SparkSession, data_dir: str, sid: int = 1) -> DataFrame:
    """Exactly one row: whether settings row ``sid`` exists, and its link, handle and id list."""
    row = read_table(spark, data_dir, "site_settings").where(F.col("settings_id") == sid)
    return row.agg(
        (F.count(F.lit(1)) > 0).alias("found"),
        F.first("line_url").alias("line_url"),
        F.first("line_id").alias("line_id"),
        F.first("pixel_ids").alias("pixel_ids"),
    )


def drift_read(stored: DataFrame) -> DataFrame:
    aligned, missing = ops.align_columns(stored, WANTED_SETTINGS)
    return aligned.withColumn("missing", F.array(*[F.lit(m) for m in missing]).cast("array<string>"))


def settings_drift_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings read by the wanted column list; missing columns are null and named in ``missing``."""
    return drift_read(read_settings_as_stored(spark, data_dir))


def widen_settings(stored: DataFrame) -> DataFrame:
    """Add h_line_url (null) and client_copy_next_number_h (1) where absent; existing values stay."""
    out = stored
    if "h_line_url" not in out.columns:
        out = out.withColumn("h_line_url", F.lit(None).cast("string"))
    if "client_copy_next_number_h" not in out.columns:
        out = out.withColumn("client_copy_next_number_h", F.lit(1).cast("int"))
    return out


def add_columns_with_default(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """The settings table brought to the H schema, in place of the one in ``target_dir``.

    Give ``data_dir`` as target to migrate the table itself; without a target a new folder takes the result.
    """
    widened = replace_table(spark, target_dir or new_work_dir(spark, "settings"), "site_settings", widen_settings(read_settings_as_stored(spark, data_dir)))
    return widened.select("settings_id", "h_line_url", F.col("client_copy_next_number_h").cast("int"))


def backfill(settings: DataFrame, row_id: int = 1) -> DataFrame:
    """On row ``row_id`` only: H link from the older link columns, H counter clamped to at least 1."""
    target = F.col("settings_id") == row_id
    link = F.coalesce("h_line_url", "e_line_url", "line_url") if "e_line_url" in settings.columns else F.coalesce("h_line_url", "line_url")
    counter = F.greatest(F.coalesce(F.col("client_copy_next_number_h"), F.lit(1)), F.lit(1))
    return settings.withColumn("h_line_url", F.when(target, link).otherwise(F.col("h_line_url"))).withColumn(
        "client_copy_next_number_h", F.when(target, counter).otherwise(F.col("client_copy_next_number_h")).cast("int")
    )


def settings_backfill(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Backfilled settings, in place of the table in ``target_dir`` or in a new folder. A second run changes nothing."""
    filled = backfill(widen_settings(read_settings_as_stored(spark, data_dir)))
    filled = replace_table(spark, target_dir or new_work_dir(spark, "settings"), "site_settings", filled)
    return filled.select("settings_id", "h_line_url", "client_copy_next_number_h")


def _settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings with the declared column list, tolerating a table written before the H columns."""
    stored = read_settings_as_stored(spark, data_dir)
    aligned, _ = ops.align_columns(stored, {f.name: f.dataType.simpleString() for f in read_table(spark, data_dir, "site_settings").schema})
    return aligned


def contact_link(spark: SparkSession, data_dir: str, default_url: str = rules.DEFAULT_CONTACT_URL, short_prefix: str = rules.DEFAULT_SHORT_LINK_PREFIX) -> DataFrame:
    return ops.contact_links(_settings(spark, data_dir), default_url, short_prefix)


def destination_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.destination_ids(_settings(spark, data_dir))


def destination_default(spark: SparkSession, data_dir: str, defaults=rules.DEFAULT_DESTINATIONS) -> DataFrame:
    return ops.destination_default(_settings(spark, data_dir), defaults)


def site_config_load(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Resolved configuration per settings row and variant, as the current ``site_config`` of ``target_dir`` or of a new folder."""
    config = replace_table(spark, target_dir or new_work_dir(spark, "settings"), "site_config", ops.site_config(_settings(spark, data_dir)))
    return config.select("settings_id", "variant", "url", "label", "destinations", "used_default")


def join_settings(posts: DataFrame, settings: DataFrame) -> DataFrame:
    """Each post with the resolved settings of (site_id, variant), or the defaults; no post dropped.

    The configuration has two rows per settings row, so the join is planned by its size at run time.
    """
    config = ops.site_config(settings).withColumnRenamed("settings_id", "site_id")
    variant = F.when(F.col("form_variant") == "H", F.lit("H")).otherwise(F.lit("C"))
    joined = posts.withColumn("variant", variant).join(config, ["site_id", "variant"], "left")
    defaults = F.array(*[F.lit(d) for d in rules.DEFAULT_DESTINATIONS])
    found = F.col("url").isNotNull()
    return joined.select(
        "lead_id",
        "site_id",
        "variant",
        found.alias("settings_found"),
        F.coalesce("url", F.lit(rules.DEFAULT_CONTACT_URL)).alias("url"),
        F.coalesce("label", F.lit("")).alias("label"),
        F.coalesce("destinations", defaults).alias("destinations"),
    )


def settings_join(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = judged_posts(read_table(spark, data_dir, "submissions"))
    return join_settings(posts, _settings(spark, data_dir)).drop("variant")


# Statements of the results above in DuckDB SQL, over the raw tables as views (used by tests).
SETTINGS_READ_SQL = """SELECT count(*) > 0 AS found, first(line_url) AS line_url, first(line_id) AS line_id, first(pixel_ids) AS pixel_ids
FROM site_settings WHERE settings_id = 1"""
SETTINGS_BACKFILL_SQL = """SELECT settings_id,
  CASE WHEN settings_id = 1 THEN coalesce(h_line_url, e_line_url, line_url) ELSE h_line_url END AS h_line_url,
  CASE WHEN settings_id = 1 THEN greatest(coalesce(client_copy_next_number_h, 1), 1) ELSE client_copy_next_number_h END AS client_copy_next_number_h
FROM site_settings"""
CONTACT_LINK_SQL = f"""WITH v AS (SELECT s.*, x.variant,
    CASE WHEN x.variant = 'H' THEN CASE WHEN coalesce(h_line_url, '') <> '' THEN h_line_url ELSE line_url END ELSE line_url END AS u
  FROM site_settings s CROSS JOIN (VALUES ('C'), ('H')) x(variant))
SELECT settings_id, variant,
  CASE WHEN coalesce(u, '') = '' THEN 'https://chat.example/default' ELSE {trim('u')} END AS url,
  CASE WHEN coalesce(u, '') = '' OR starts_with(lower({trim('u')}), 'https://short.example/') THEN '' ELSE {trim(blank('line_id'))} END AS label
FROM v"""
