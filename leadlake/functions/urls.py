"""Query-string reading and form encoding of page URLs.

The query of a URL is the text after the first '?' of the part before the first '#'. It splits
into pairs on '&' (empty pairs skipped) and each pair at its first '='. Keys and values are
form-decoded: '+' is a space, percent escapes are UTF-8 bytes and a malformed escape is kept as
written. ``str_to_map`` and ``parse_url`` are not used: the first raises on repeated keys, the
second raises on bad URLs and does not decode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlake.functions.rules import TRACKING_KEYS
from leadlake.functions.text import col_of, js_trim


def url_query(url) -> Column:
    """Query text of a URL: '' when it has no '?', null when the URL is null."""
    base = F.split_part(col_of(url), F.lit("#"), F.lit(1))
    pos = F.instr(base, "?")
    return F.when(base.isNull(), F.lit(None)).when(pos > 0, base.substr(pos + 1, F.length(base))).otherwise(F.lit(""))


def form_decode(c) -> Column:
    """Decode one form-encoded key or value; a '%' not starting a valid escape stays as it is.
    Text without '%' or '+' is returned as it is, skipping the regex and decoder."""
    c = col_of(c)
    fixed = F.regexp_replace(c, "%(?![0-9A-Fa-f]{2})", "%25")
    plain = (F.instr(c, "%") == 0) & (F.instr(c, "+") == 0)
    return F.when(plain, c).otherwise(F.coalesce(F.try_url_decode(fixed), c))


def form_encode(c) -> Column:
    """Form-encode: ASCII letters, digits and * - . _ kept, space as '+', other UTF-8 bytes as %XX."""
    return F.url_encode(col_of(c))


def query_pairs(url) -> Column:
    """array<struct<k, v>> of the decoded pairs of the URL query, in order; null for a null URL."""
    parts = F.filter(F.split(url_query(url), "&"), lambda p: p != F.lit(""))

    def pair(p):
        eq = F.instr(p, "=")
        key = F.when(eq > 0, p.substr(F.lit(1), eq - 1)).otherwise(p)
        value = F.when(eq > 0, p.substr(eq + 1, F.length(p))).otherwise(F.lit(""))
        return F.struct(form_decode(key).alias("k"), form_decode(value).alias("v"))

    return F.transform(parts, pair)


def first_value(pairs: Column, key: str) -> Column:
    """First value of ``key`` (exact, case-sensitive), null when absent."""
    return F.get(F.filter(pairs, lambda x: x["k"] == F.lit(key)), 0)["v"]


def _first_values(pairs: Column, keys, finish):
    """One pass over the pairs collecting the first value of each of ``keys`` into a struct, then
    ``finish(struct)``; the struct is bound once, so nothing is recomputed per key."""
    init = F.struct(*[F.lit(None).cast("string").alias(k) for k in keys])

    def merge(acc, x):
        return F.struct(*[F.when(acc[k].isNull() & (x["k"] == F.lit(k)), x["v"]).otherwise(acc[k]).alias(k) for k in keys])

    return F.aggregate(pairs, init, merge, finish)


def tracking_entries(pairs: Column) -> Column:
    """array<struct<param_key, param_value, key_order>> of the allow-listed keys whose first value
    is not '', in allow-list order."""

    def entries(first):
        arr = F.array(
            *[
                F.struct(F.lit(k).alias("param_key"), first[k].alias("param_value"), F.lit(i).alias("key_order"))
                for i, k in enumerate(TRACKING_KEYS, start=1)
            ]
        )
        return F.filter(arr, lambda e: F.coalesce(e["param_value"], F.lit("")) != F.lit(""))

    return F.coalesce(_first_values(pairs, TRACKING_KEYS, entries), F.array().cast(
        "array<struct<param_key:string,param_value:string,key_order:int>>"))


def encoded_tracking(pairs: Column) -> Column:
    """'k=v&k=v' of the kept tracking parameters, form-encoded; '' when none are kept."""
    kept = F.transform(
        tracking_entries(pairs),
        lambda e: F.concat(form_encode(e["param_key"]), F.lit("="), form_encode(e["param_value"])),
    )
    return F.array_join(kept, "&")


def traffic_source(pairs: Column) -> Column:
    """Explicit source (utm_source if non-empty, else source), trimmed and cut to 80 characters;
    else 'FB' for a click id of fbclid, 'TikTok' for ttclid; else null."""

    def decide(first):
        explicit = F.coalesce(F.nullif(first["utm_source"], F.lit("")), first["source"], F.lit(""))
        trimmed = js_trim(explicit)
        return (
            F.when(trimmed != "", trimmed.substr(1, 80))
            .when(F.coalesce(first["fbclid"], F.lit("")) != "", F.lit("FB"))
            .when(F.coalesce(first["ttclid"], F.lit("")) != "", F.lit("TikTok"))
        )

    return _first_values(pairs, ("utm_source", "source", "fbclid", "ttclid"), decide)
