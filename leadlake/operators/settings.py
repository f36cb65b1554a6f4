"""Site settings: destination ids from a mixed JSON list, contact links and defaults.

``pixel_ids`` holds JSON text whose items may be strings, numbers, nulls, booleans or objects
with alias keys. It is parsed into Spark's VARIANT type (a fixed struct schema cannot hold mixed
scalars and objects) and read item by item with the page's truthiness rules: null, false, 0 and
'' count as absent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlake.functions import rules
from leadlake.functions.text import js_trim, or_empty

VARIANTS = ("C", "H")
ID_KEYS = ("id", "pixel_id", "pixelId")
VARIANT_KEYS = ("variant", "landing_variant", "page_variant", "version")
PLATFORM_KEYS = ("platform", "type")
_NUMERIC = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_number(v: Column) -> Column:
    t = _vtype(v)
    return t.isin(*_NUMERIC) | t.startswith("DECIMAL")


def _number_text(v: Column) -> Column:
    """A JSON number as the page prints it: integral values without a fraction or exponent."""
    as_double = F.try_variant_get(v, "$", "double")
    integral = F.try_variant_get(v, "$", "decimal(38,0)").cast("string")
    return F.when(as_double == F.floor(as_double), integral).otherwise(F.try_variant_get(v, "$", "string"))


def variant_text(v: Column) -> Column:
    """Text of a JSON value the way the page turns it into a string."""
    t = _vtype(v)
    return (
        F.when(t == "STRING", F.try_variant_get(v, "$", "string"))
        .when(t == "BOOLEAN", F.try_variant_get(v, "$", "string"))
        .when(_is_number(v), _number_text(v))
        .otherwise(F.to_json(v))
    )


def truthy(v: Column) -> Column:
    """Present and not null, false, 0 or ''."""
    t = _vtype(v)
    return (
        v.isNotNull()
        & ~F.is_variant_null(v)
        & ~((t == "BOOLEAN") & (F.try_variant_get(v, "$", "boolean") == F.lit(False)))
        & ~(_is_number(v) & (F.try_variant_get(v, "$", "double") == 0))
        & ~((t == "STRING") & (F.try_variant_get(v, "$", "string") == ""))
    )


def first_truthy_text(item: Column, keys) -> Column:
    """Text of the first truthy value among the object's ``keys``, '' when none is."""
    picks = []
    for k in keys:
        v = F.try_variant_get(item, f"$.{k}", "variant")
        picks.append(F.when(truthy(v), variant_text(v)))
    return F.coalesce(*picks, F.lit(""))


def destination_ids(settings: DataFrame) -> DataFrame:
    """(settings_id, variant, destination_id, position): the valid distinct ids of each row and variant."""
    items_array = F.try_variant_get(F.try_parse_json("pixel_ids"), "$", "array<variant>")
    items = settings.select("settings_id", F.posexplode(items_array).alias("pos", "item"))
    kind = _vtype(F.col("item"))
    is_object = kind.startswith("OBJECT")
    enabled = F.try_variant_get(F.col("item"), "$.enabled", "variant")
    disabled = (_vtype(enabled) == "BOOLEAN") & (F.try_variant_get(enabled, "$", "boolean") == F.lit(False))
    platform = F.lower(first_truthy_text(F.col("item"), PLATFORM_KEYS))
    item_variant = F.regexp_replace(F.upper(js_trim(first_truthy_text(F.col("item"), VARIANT_KEYS))), "版\\z", "")
    described = items.select(
        "settings_id",
        "pos",
        F.when(is_object, ~F.coalesce(disabled, F.lit(False)) & ~F.coalesce(platform.contains("tiktok"), F.lit(False)))
        .otherwise(F.lit(False))
        .alias("usable_object"),
        F.when((kind == "STRING") | _is_number(F.col("item")), variant_text(F.col("item"))).alias("scalar_id"),
        F.when(is_object, js_trim(first_truthy_text(F.col("item"), ID_KEYS))).alias("object_id"),
        F.when(is_object, item_variant).alias("item_variant"),
    )
    per_variant = described.withColumn("variant", F.explode(F.array(*[F.lit(v) for v in VARIANTS])))
    role = (
        F.when(F.col("scalar_id").isNotNull(), F.lit("legacy"))
        .when(F.col("usable_object") & (F.col("item_variant") == F.col("variant")), F.lit("variant"))
        .when(F.col("usable_object") & (F.col("item_variant") == ""), F.lit("legacy"))
    )
    candidates = per_variant.select(
        "settings_id", "variant", "pos", role.alias("role"), js_trim(F.coalesce("scalar_id", "object_id")).alias("destination_id")
    ).where(F.col("role").isNotNull())
    w = Window.partitionBy("settings_id", "variant")
    chosen = candidates.withColumn("_has_variant", F.max((F.col("role") == "variant").cast("int")).over(w) == 1).where(
        F.when(F.col("_has_variant"), F.col("role") == "variant").otherwise(F.col("role") == "legacy")
        & F.col("destination_id").rlike(r"^[0-9]{8,20}\z")
    )
    return chosen.groupBy("settings_id", "variant", "destination_id").agg(F.min("pos").cast("int").alias("position"))


def settings_variants(settings: DataFrame) -> DataFrame:
    """One row per (settings row, variant C and H)."""
    return settings.withColumn("variant", F.explode(F.array(*[F.lit(v) for v in VARIANTS])))


def destination_default(settings: DataFrame, defaults=rules.DEFAULT_DESTINATIONS) -> DataFrame:
    """Extracted ids per (settings row, variant), or the default list where none survive."""
    found = destination_ids(settings).withColumn("used_default", F.lit(False))
    pairs = settings_variants(settings.select("settings_id"))
    default_rows = F.array(*[F.struct(F.lit(d).alias("destination_id"), F.lit(i).alias("position")) for i, d in enumerate(defaults)])
    missing = pairs.join(found.select("settings_id", "variant").distinct(), ["settings_id", "variant"], "left_anti")
    fallback = missing.select("settings_id", "variant", F.explode(default_rows).alias("d")).select(
        "settings_id", "variant", "d.destination_id", "d.position", F.lit(True).alias("used_default")
    )
    return found.unionByName(fallback)


def contact_links(settings: DataFrame, default_url: str = rules.DEFAULT_CONTACT_URL, short_prefix: str = rules.DEFAULT_SHORT_LINK_PREFIX) -> DataFrame:
    """(settings_id, variant, url, label): the chat link and the handle shown beside it."""
    pairs = settings_variants(settings)
    h_link = F.when(F.coalesce(F.col("h_line_url"), F.lit("")) != "", F.col("h_line_url")).otherwise(F.col("line_url"))
    configured = F.when(F.col("variant") == "H", h_link).otherwise(F.col("line_url"))
    url = js_trim(configured)
    unset = F.coalesce(configured, F.lit("")) == ""
    short = F.lower(url).startswith(short_prefix.lower())
    return pairs.select(
        "settings_id",
        "variant",
        F.when(unset, F.lit(default_url)).otherwise(url).alias("url"),
        F.when(unset | short, F.lit("")).otherwise(js_trim(or_empty("line_id"))).alias("label"),
    )


def site_config(
    settings: DataFrame,
    default_url: str = rules.DEFAULT_CONTACT_URL,
    short_prefix: str = rules.DEFAULT_SHORT_LINK_PREFIX,
    defaults=rules.DEFAULT_DESTINATIONS,
) -> DataFrame:
    """(settings_id, variant, url, label, destinations, used_default) per settings row and variant."""
    dests = destination_default(settings, defaults).groupBy("settings_id", "variant").agg(
        F.sort_array(F.collect_list(F.struct("position", "destination_id"))).alias("_d"), F.max("used_default").alias("used_default")
    )
    dests = dests.select("settings_id", "variant", F.transform("_d", lambda x: x["destination_id"]).alias("destinations"), "used_default")
    return contact_links(settings, default_url, short_prefix).join(dests, ["settings_id", "variant"], "left")


def align_columns(df: DataFrame, wanted: dict) -> tuple[DataFrame, list[str]]:
    """Select ``wanted`` (name -> type) in order; columns the frame lacks come as typed nulls.
    Returns the frame and the names that were missing."""
    missing = [c for c in wanted if c not in df.columns]
    cols = [F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c) for c, t in wanted.items()]
    return df.select(*cols), missing
