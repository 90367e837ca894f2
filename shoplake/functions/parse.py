"""Strict parsing of text typed at the tills.

Each parser returns NULL for text it rejects, so a caller can tell "absent" (NULL input) from
"invalid" (non-NULL input, NULL result).  Only ASCII digits are accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.text import trim_ws

_INT = r"^[+-]?[0-9]+$"
_UNSIGNED = r"^[+]?[0-9]+$"
_PRICE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_DATE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
_MONEY_LIMIT = "99999999.99"


def parse_int_text(c: Column, sql_type: str = "int", signed: bool = True) -> Column:
    """Optional sign and ASCII digits, within the range of ``sql_type``."""
    t = trim_ws(c)
    return F.when(t.rlike(_INT if signed else _UNSIGNED), t.try_cast(sql_type))


def parse_price_text(c: Column) -> Column:
    """Optional sign, digits and an optional '.' fraction, rounded half away from zero to cents
    and within DECIMAL(10,2).  Only the first three fraction digits can decide a half-up rounding
    to cents, so the fraction is cut there before the exact decimal cast."""
    t = trim_ws(c)
    cut = F.regexp_extract(t, r"^([+-]?[0-9]*(\.[0-9]{0,3})?)", 1)
    cut = F.when(cut.endswith("."), F.concat(cut, F.lit("0"))).otherwise(cut)
    cut = F.when(cut.startswith("."), F.concat(F.lit("0"), cut)) \
        .when(cut.startswith("+."), F.concat(F.lit("+0"), F.substring(cut, 2, 1 << 20))) \
        .when(cut.startswith("-."), F.concat(F.lit("-0"), F.substring(cut, 2, 1 << 20))) \
        .otherwise(cut)
    cents = F.round(cut.try_cast("decimal(38,3)"), 2)
    ok = t.rlike(_PRICE) & cents.isNotNull() & (F.abs(cents) <= F.lit(_MONEY_LIMIT).cast("decimal(10,2)"))
    return F.when(ok, cents.cast("decimal(10,2)"))


def parse_date_text(c: Column) -> Column:
    """Four-digit year, '-', one- or two-digit month, '-', one- or two-digit day, forming a real
    calendar date."""
    t = trim_ws(c)
    return F.when(t.rlike(_DATE), F.try_to_date(t, "yyyy-M-d"))
