"""Money held as decimal text.

Payment topics carry amounts as strings.  A valid amount is an optionally
signed decimal number with digits and at most one point, after trimming
white space; anything else (``""``, ``n/a``, ``12.3.4``, ``1,250.00``) is
not a number and reads as null rather than failing the job.

No decimal type holds both large amounts and many places.  So exact sums add
the whole units and the fractions apart and join them at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
#: Decimal text that has whole cents.
CENTS_PATTERN = r"^[+-]?([0-9]+(\.[0-9]{0,2}0*)?|\.[0-9]{1,2}0*)\z"
# Wide enough for any amount in the topics, with room for sub-cent digits.
MONEY_TYPE = "decimal(38,18)"
REPORT_TYPE = "decimal(38,2)"
#: Types of whole units and of fractions; digits beyond 20 places are cut.
UNITS_TYPE, FRACTION_TYPE = "decimal(36,0)", "decimal(21,20)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(s: Column | str) -> Column:
    """Trim leading and trailing white space (not only blanks)."""
    return F.regexp_replace(_col(s), r"^\s+|\s+\z", "")


def is_money_text(s: Column | str) -> Column:
    """True when the trimmed text is a decimal number; null for null."""
    return trim_space(s).rlike(MONEY_PATTERN)


def money(s: Column | str) -> Column:
    """Decimal value of money text, null when it is not a number or has more than 20 digits before the point."""
    t = trim_space(s)
    return F.when(t.rlike(MONEY_PATTERN), t.try_cast(MONEY_TYPE))


def money_parts(s: Column | str) -> tuple[Column, Column]:
    """The whole units and the fraction of money text, both with its sign; null when it is not a number.

    Amounts of more than 36 digits before the point are null too.
    """
    t = trim_space(s)
    sign = F.when(t.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    part = lambda pattern: F.concat(sign, F.lit("0"), F.regexp_extract(t, pattern, 1))
    units = F.when(t.rlike(MONEY_PATTERN), part(r"^[+-]?0*([0-9]*)").try_cast(UNITS_TYPE))
    return units, F.when(units.isNotNull(), part(r"(\.[0-9]{1,20})").try_cast(FRACTION_TYPE))


def money_sum(units: Column, fraction: Column) -> Column:
    """The sum of summed units and fractions, rounded half away from zero to two places.

    Null when the report type cannot hold it.
    """
    cents = F.floor(fraction * 100)
    rest = fraction * 100 - cents
    negative = F.try_add(units, F.floor(fraction)) < 0
    up = F.when(negative, rest > 0.5).otherwise(rest >= 0.5).cast("int")
    rounded = ((cents + up).cast("decimal(20,0)") / 100).cast("decimal(20,2)")
    return F.try_add(units.try_cast(REPORT_TYPE), rounded).try_cast(REPORT_TYPE)


def cents(s: Column | str) -> Column:
    """Money text times 100 as a bigint; null unless the result is whole, which its digits tell."""
    t = trim_space(s)
    return F.when(t.rlike(CENTS_PATTERN), (t.try_cast("decimal(19,2)") * 100).try_cast("bigint"))
