"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event names of the app log.
RECEIVED = "offer received"
VIEWED = "offer viewed"
COMPLETED = "offer completed"
TRANSACTION = "transaction"
EVENT_NAMES = (RECEIVED, VIEWED, COMPLETED, TRANSACTION)
OFFER_EVENTS = (RECEIVED, VIEWED, COMPLETED)

# Offer types of the catalog.
OFFER_TYPES = ("bogo", "discount", "informational")

# Sentinel the profile export uses for an unknown age.
AGE_SENTINEL = 118

# Money is summed exactly as decimals and only then turned back into doubles.
MONEY = "decimal(18,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def offer_id_of(payload: str | Column = "value") -> Column:
    """The offer id of a payload, which arrives spelled ``offer id`` or ``offer_id``."""
    p = col(payload)
    return F.coalesce(p.getField("offer id"), p.getField("offer_id"))


def parse_yyyymmdd(c: str | Column) -> Column:
    """An integer such as 20170212 as a date; values that are not real dates become null."""
    text = col(c).cast("string")
    return F.when(F.length(text) == 8, F.try_to_date(text, "yyyyMMdd"))


def year_label(c: str | Column) -> Column:
    """The calendar year of a date as a category label."""
    return F.year(col(c)).cast("string")


def days_to_hours(c: str | Column) -> Column:
    return col(c) * F.lit(24.0)


def stage_hour(time: str | Column) -> Column:
    """Event hour as used for attribution: hour 0 counts as 0.5 (so 0 never means absent)."""
    t = col(time)
    return F.when(t == 0, F.lit(0.5)).otherwise(t.cast("double"))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, with 0 for a zero or missing denominator."""
    return F.coalesce(F.try_divide(col(num).cast("double"), col(den).cast("double")),
                      F.lit(0.0))


def ratio_or_null(num: str | Column, den: str | Column) -> Column:
    """num / den, null for a zero denominator."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def round2(c: str | Column) -> Column:
    """Round to two decimals, ties to even, the way binary floating point rounds 0.125 to 0.12."""
    return F.rint(col(c) * F.lit(100.0)) / F.lit(100.0)


def rate_pct(num: str | Column, den: str | Column) -> Column:
    """100 x num / den rounded half to even at two decimals; 0 when den is 0."""
    return round2(safe_ratio(num, den) * F.lit(100.0))


def flag(cond: Column) -> Column:
    """A 0/1 integer flag that is 0, never null, when ``cond`` is null."""
    return F.coalesce(cond, F.lit(False)).cast("int")


def money_sum(c: str | Column) -> Column:
    """Exact sum of a money column (cents), returned as a double; 0 when nothing to sum."""
    return F.coalesce(F.sum(col(c).cast(MONEY)), F.lit(0).cast(MONEY)).cast("double")


def count_where(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def sum_long(c: str | Column) -> Column:
    """Sum of an integer measure as bigint, 0 when there is nothing to sum."""
    return F.coalesce(F.sum(col(c).cast("long")), F.lit(0).cast("long"))
