"""Text rules of the web forms, written as Spark column expressions.

Spark's ``trim`` strips only U+0020, while the forms strip every white-space and line-terminator
character (tab, newline, no-break space, ideographic space, ...). ``js_trim`` uses that class.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space and line terminators removed by the forms' trim, as a regex class (Java and RE2 syntax).
WHITE_SPACE_CHARS = (
    r"\x{0009}\x{000A}\x{000B}\x{000C}\x{000D}\x{0020}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}"
)
WHITE_SPACE_CLASS = f"[{WHITE_SPACE_CHARS}]"
_TRIM_PATTERN = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def js_trim(c) -> Column:
    """Strip leading and trailing white space of any kind; null stays null."""
    return F.regexp_replace(col_of(c), _TRIM_PATTERN, "")


def or_empty(c) -> Column:
    """Null read as the empty string, as the forms read missing fields."""
    return F.coalesce(col_of(c), F.lit(""))


def ascii_digits(c) -> Column:
    """Only the ASCII digits of the text (full-width digits are dropped)."""
    return F.regexp_replace(col_of(c), "[^0-9]", "")
