"""Text columns without Python: ASCII lower case and word counts."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words between blanks, tabs and line ends.
SPACED_WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case text in which ASCII letters come from A-Z alone.

    ``lower`` also turns the Kelvin sign and the dotted capital I into ASCII letters; texts with these are rare
    and take the slower way.
    """
    odd = text.contains("\u212a") | text.contains("\u0130")
    return F.when(odd, F.translate(text, string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.lower(text))


def count_words(text: Column) -> Column:
    """How many words a text has; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACED_WORD)), F.lit(0)).cast("long")
