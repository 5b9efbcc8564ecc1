"""Text expressions: white space, case, LIKE-style matching and URL encoding.

All of these are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_ASCII_FOLD = str.maketrans(_UPPER, _LOWER)

# Leading or trailing white space of any kind (Unicode white space plus the
# information separators U+001C..U+001F, which str.isspace also counts).
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"

# Zero-width split point between a non-letter and a following letter.
_WORD_EDGE = r"(?<=[^\p{L}])(?=\p{L})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind (tabs, newlines too)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def is_blank(c) -> Column:
    """True for empty or all-white-space text, NULL for NULL."""
    return strip_ws(c) == F.lit("")


def title_case(c) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter; lower-case the rest."""
    parts = F.split(_col(c), _WORD_EDGE)
    capped = F.transform(
        parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
    )
    return F.array_join(capped, "")


def ascii_lower(c) -> Column:
    """Lower-case ASCII letters only; every other character is left as is."""
    return F.translate(_col(c), _UPPER, _LOWER)


def ascii_lower_text(s: str) -> str:
    return s.translate(_ASCII_FOLD)


def is_unset(value) -> bool:
    """Filter arguments that mean "no filter": NULL and the empty string."""
    return value is None or value == ""


def contains_like(c, needle: str) -> Column:
    """``c`` contains ``needle`` ignoring ASCII case, ``%`` and ``_`` acting as wildcards.

    Backslashes in the needle are literal.  A NULL column never matches.
    """
    pattern = "%" + ascii_lower_text(needle).replace("\\", "\\\\") + "%"
    return ascii_lower(c).like(pattern)


def url_quote(c) -> Column:
    """Percent-encode UTF-8 bytes except ASCII letters, digits and ``_ . - ~ /``.

    Spark's ``url_encode`` writes form encoding (space as ``+``, keeps ``*``,
    escapes ``~`` and ``/``); its output is patched to path-style quoting.
    """
    enc = F.url_encode(_col(c))
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    enc = F.replace(enc, F.lit("%7E"), F.lit("~"))
    return F.replace(enc, F.lit("%2F"), F.lit("/"))


def with_city_norm(df: DataFrame, city_aliases: DataFrame) -> DataFrame:
    """``df`` with ``city_norm``: the city trimmed, title-cased and, where that is a known alias, replaced by its name.

    Null and empty cities give an empty text.
    """
    aliases = city_aliases.groupBy(F.col("alias").alias("_cased")).agg(F.min("city").alias("_known"))
    cased = F.when(F.col("city") != "", title_case(strip_ws("city")))
    known = df.withColumn("_cased", cased).join(aliases, "_cased", "left")
    return known.withColumn("city_norm", F.coalesce("_known", "_cased", F.lit(""))).drop("_known", "_cased")
