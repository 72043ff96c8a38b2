"""Column expressions shared by the operators: half-up rounding, safe ratios and percentages.

All of them stay inside Catalyst, so they are code-generated with the rest of the stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round half up as floor(x * 10^d + 0.5) / 10^d.

    Spark's ``round`` and other engines' rounding disagree on binary fractions such as 25.265;
    this form gives the same double everywhere.
    """
    scale = float(10 ** digits)
    return (F.floor(_col(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)).cast("double")


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pct(num: Column | str, den: Column | str, digits: int | None = 2) -> Column:
    """100 * num / den, rounded half up; NULL on a zero denominator."""
    value = F.try_divide(F.lit(100.0) * _col(num).cast("double"), _col(den).cast("double"))
    return value if digits is None else round_half_up(value, digits)


def count_where(cond: Column, weight: Column | None = None) -> Column:
    """Number of rows where cond is true, as a bigint (0 on an empty group); each row counts ``weight`` times."""
    one = F.lit(1) if weight is None else weight
    return F.coalesce(F.sum(F.when(cond, one).otherwise(F.lit(0))).cast("bigint"), F.lit(0).cast("bigint"))


def events_in_row(df: DataFrame) -> Column:
    """How many events a row stands for: ``n_events`` where events are counted up already, else one."""
    return F.col("n_events") if "n_events" in df.columns else F.lit(1)


def any_where(cond: Column) -> Column:
    """True when cond holds on some row of the group."""
    return F.coalesce(F.max(F.when(cond, F.lit(True)).otherwise(F.lit(False))), F.lit(False))


def with_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with the columns of ``one_row`` appended to every row.

    ``one_row`` holds exactly one row, such as an aggregate without grouping keys. It becomes one
    scalar subquery that returns a struct, so it runs once, no join or product is planned, and Spark
    fails the query rather than multiply rows if the frame ever held more than one row.
    """
    row = one_row.select(F.struct(*one_row.columns).alias("_row")).scalar()
    return df.select("*", row.alias("_row")).select(*df.columns, "_row.*")
