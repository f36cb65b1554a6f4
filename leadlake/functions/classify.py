"""Rule chains of the forms as single Spark expressions (one CASE each, inside codegen)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlake.functions import rules
from leadlake.functions.text import col_of, js_trim, or_empty


def _any_contains(text: Column, needles) -> Column:
    return reduce(lambda a, b: a | b, [text.contains(n) for n in needles])


def device_class(user_agent) -> Column:
    ua = F.lower(or_empty(user_agent))
    chain = None
    for needles, label in rules.DEVICE_RULES:
        value = (
            F.when(ua.contains("mobile"), F.lit(rules.ANDROID_MOBILE_LABEL)).otherwise(F.lit(rules.ANDROID_TABLET_LABEL))
            if label is None
            else F.lit(label)
        )
        cond = _any_contains(ua, needles)
        chain = F.when(cond, value) if chain is None else chain.when(cond, value)
    return chain.otherwise(F.lit(rules.OTHER_DEVICE_LABEL))


def browser_class(user_agent) -> Column:
    ua = F.lower(or_empty(user_agent))
    chain = None
    for needles, label in rules.BROWSER_RULES:
        cond = _any_contains(ua, needles)
        chain = F.when(cond, F.lit(label)) if chain is None else chain.when(cond, F.lit(label))
    return chain.otherwise(F.lit(rules.OTHER_BROWSER_LABEL))


def normalised_answer(answer) -> Column:
    return F.lower(js_trim(or_empty(answer)))


def is_blocked_answer(answer) -> Column:
    return normalised_answer(answer).isin(*[a.lower() for a in rules.BLOCKED_ANSWERS])


def is_clear_answer(answer) -> Column:
    return normalised_answer(answer).isin(*[a.lower() for a in rules.CLEAR_ANSWERS])


def answer_status(answer) -> Column:
    """'blocked', 'clear' or 'unknown' for a free-text warning-account answer."""
    return (
        F.when(is_blocked_answer(answer), F.lit("blocked"))
        .when(is_clear_answer(answer), F.lit("clear"))
        .otherwise(F.lit("unknown"))
    )


def amount_in_domain(amount) -> Column:
    """True only for one of the four labels exactly; null is false."""
    return F.coalesce(col_of(amount).isin(*rules.AMOUNT_LABELS), F.lit(False))
