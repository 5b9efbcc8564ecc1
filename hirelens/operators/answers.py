"""Checks of the assistant's replies against the stored postings."""

from __future__ import annotations

import re
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import with_city_norm
from hirelens.operators.careers import with_profile
from hirelens.operators.market import positional_percentiles, salaried_mids
from hirelens.sources.tables import Tables, collect_catalog

_WORD = r"[\p{L}\p{N}_]"
_NUMBER = r"\d+(?:,\d+)*(?:\.\d+)?"
#: An amount in lakhs a year, with the number before it if the two are a range.
_PAY = rf"(?<!{_WORD})(?<!\d[.,])(?:{_NUMBER}\s*(?:\p{{Pd}}|to)\s*)?{_NUMBER}\s*lpa(?!{_WORD})"


def _only(values: Column) -> Column:
    """The value that an array holds, however often; null if it holds none or several."""
    values = F.array_distinct(values)
    return F.when(F.size(values) == 1, F.get(values, F.lit(0)))


def _longest_names(text: Column, names: list[str]) -> Column:
    """Those of ``names`` that stand in lower-cased ``text`` as whole words and not inside a longer name."""
    spelled = {name.lower(): name for name in sorted(names, reverse=True) if name}
    if not spelled:
        return F.array().cast("array<string>")
    either = "|".join(re.escape(name) for name in sorted(spelled, key=len, reverse=True))
    found = F.regexp_extract_all(text, F.lit(f"(?<!{_WORD})(?:{either})(?!{_WORD})"), F.lit(0))
    known = F.create_map(*[F.lit(x) for pair in spelled.items() for x in pair])
    return F.transform(found, lambda name: F.try_element_at(known, name))


def _names(text: Column, names: list[str]) -> Column:
    """Those of ``names`` that stand in lower-cased ``text`` as whole words."""
    literal = {name: re.escape(name.lower()) for name in names if name}
    if not literal:
        return F.array().cast("array<string>")
    # the plain name comes first in the pattern, so texts without it are passed over fast
    return F.array_compact(F.array(*[F.when(text.rlike(f"{x}(?<!{_WORD}{x})(?!{_WORD})"), F.lit(name)) for name, x in literal.items()]))


def check_chat_pay(
    chat_log: DataFrame, posts: DataFrame, role_profiles: DataFrame, name_lists: DataFrame, city_aliases: DataFrame, margin: float = 0.1
) -> DataFrame:
    """For every reply of the assistant, the pay it quotes for a role in a city, and the median pay of such postings.

    ``verdict`` is ``right`` if the two differ by at most ``margin`` of the median, else ``wrong``; ``no data``
    if no such posting states its pay; and ``unclear`` if the reply doesn't name exactly one role, one city and
    one amount.  An amount given as a range counts as none.  Medians are computed once for each role and city.
    """
    profiles = sorted({r["profile"] for r in collect_catalog(role_profiles.select("profile"))})
    cities = sorted({r["name"] for r in collect_catalog(name_lists.where("list = 'city'").select("name"))})
    text = F.lower("message")
    amounts = F.regexp_extract_all("text", F.lit(_PAY), F.lit(0))
    plain = lambda amount: F.regexp_replace(amount, r"[,\s]|lpa", "")
    said = chat_log.where("role = 'assistant'").select("id", text.alias("text")).select(
        "id", _only(_names(F.col("text"), profiles)).alias("profile"), _only(_longest_names(F.col("text"), cities)).alias("city"), amounts.alias("amounts")
    )
    # a range isn't a number, so its cast gives null, which makes the whole reply unclear
    said = said.withColumn("quoted", _only(F.transform("amounts", lambda amount: plain(amount).try_cast("double")))).drop("amounts")
    placed = with_city_norm(with_profile(posts, role_profiles), city_aliases).where(F.col("city_norm").isin(cities))
    medians = positional_percentiles(salaried_mids(placed, "profile", "city_norm"), ["profile", "city_norm"])
    medians = medians.select("profile", F.col("city_norm").alias("city"), F.col("p50").alias("actual"))
    exact = lambda name: F.col(name).try_cast("decimal(28,8)")
    close = F.abs(exact("quoted") - exact("actual")) <= F.lit(Decimal(str(margin))) * F.col("actual").cast("decimal(12,1)")
    unclear = F.col("profile").isNull() | F.col("city").isNull() | F.col("quoted").isNull()
    verdict = F.when(unclear, "unclear").when(F.col("actual").isNull(), "no data").when(close, "right").otherwise("wrong")
    return said.join(medians, ["profile", "city"], "left").select("id", "profile", "city", "quoted", "actual", verdict.alias("verdict"))


def run_check_chat_pay(spark, root, margin=0.1):
    t = Tables(spark, root)
    return check_chat_pay(t.chat_log, t.job_posts, t.role_profiles, t.name_lists, t.city_aliases, margin)
