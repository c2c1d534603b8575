"""Display text for headline figures.

``format_number`` rounds the exact binary value half to even, which is how
Python's ``{:,.2f}`` behaves; ``format_string`` would round differently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def grouped_2dp(x: Column) -> Column:
    """Two decimals with comma thousands separators, e.g. -1,234.50."""
    return F.format_number(x, 2)


def plain_2dp(x: Column) -> Column:
    """Two decimals with no separators, e.g. 1234.50."""
    return F.regexp_replace(F.format_number(x, 2), ",", "")


def money(x: Column) -> Column:
    """A dollar sign then two decimals with separators, e.g. $43,125.12."""
    return F.concat(F.lit("$"), grouped_2dp(x))


def percent(x: Column) -> Column:
    """Two decimals with no separators and a percent sign, e.g. 12.34%."""
    return F.concat(plain_2dp(x), F.lit("%"))


def money_or_placeholder(x: Column, placeholder: str = "Calculating...") -> Column:
    """Like :func:`money`, with a placeholder text while the value is missing."""
    return F.when(x.isNotNull(), money(x)).otherwise(F.lit(placeholder))
