"""Shared column expressions: money sums, safe ratios, rounding and the report bands.

Numeric policy: money is summed as ``decimal(18,2)`` (exact, independent of partition order) and
cast to double only for output or before a division. Ratios use ``try_divide`` so that a zero or
null divisor yields null instead of an error. Rounding is half away from zero, applied once, in
the final projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sorted_small(df: DataFrame, *order: str | Column) -> DataFrame:
    """Sort a result whose size is bounded by the calendar or a small vocabulary (months, days,
    bands, categories, countries) in one task, without the sampling job and shuffle of a global
    ``orderBy``. Results that grow with the data must use ``orderBy`` instead."""
    return df.coalesce(1).sortWithinPartitions(*order)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dbl(c: str | Column) -> Column:
    return col(c).cast("double")


def round_half_away(c: str | Column, places: int) -> Column:
    """Round a double half away from zero: sign(x) * floor(|x| * 10^n + 0.5) / 10^n.

    For results of floating-point statistics; quotients of money and counts take :func:`rounded_ratio`.
    The ``+ 0.0`` turns a negative zero into zero.
    """
    x = dbl(c)
    scale = float(10 ** places)
    return F.signum(x) * F.floor(F.abs(x) * scale + 0.5) / scale + 0.0


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double; null when den is zero or null."""
    return F.try_divide(dbl(num), dbl(den))


def pct(num: str | Column, den: str | Column) -> Column:
    """num × 100 / den as double; null when den is zero or null."""
    return F.try_divide(dbl(num) * F.lit(100.0), dbl(den))


def _decimal(c: str | Column) -> Column:
    return col(c).cast("decimal(24,4)")


def rounded_ratio(num: str | Column, den: str | Column, places: int) -> Column:
    """num / den of decimals or whole numbers, rounded half away from zero; null when den is zero or null.

    The division is decimal, so a quotient that lies exactly between two results is seen as such.
    """
    return F.round(F.try_divide(_decimal(num), _decimal(den)), places).cast("double")


def rounded_pct(num: str | Column, den: str | Column, places: int) -> Column:
    """num × 100 / den like :func:`rounded_ratio`."""
    return F.round(F.try_divide(_decimal(num) * F.lit(100), _decimal(den)), places).cast("double")


def profit_sum() -> Column:
    """Σ (line_total − cost_total) over lines with a cost (the difference is null otherwise)."""
    return F.sum(F.col("line_total") - F.col("cost_total"))


def month_text(date_col: str | Column = "invoice_date") -> Column:
    """yyyy-MM of a date."""
    return F.date_format(col(date_col), "yyyy-MM")


# Discount bands in percentage points, first match wins; null and anything above 20 fall to the last.
DISCOUNT_BANDS = ("No Discount", "1-10%", "11-20%", "21%+")


def discount_band(c: str | Column = "discount_pct", low: float = 10, high: float = 20) -> Column:
    d = col(c)
    return (F.when(d == 0, DISCOUNT_BANDS[0])
            .when(d <= low, DISCOUNT_BANDS[1])
            .when(d <= high, DISCOUNT_BANDS[2])
            .otherwise(DISCOUNT_BANDS[3]))


def discount_band_order(c: str | Column = "discount_band") -> Column:
    """Position of a discount band, lowest discount first."""
    return F.array_position(F.array(*[F.lit(b) for b in DISCOUNT_BANDS]), col(c))


# Idle-time bands of the churn reports: upper bound in days (inclusive) and label; the rest is churned.
CHURN_BANDS = (
    (30, "Active (0-30 days)"),
    (90, "Warm (31-90 days)"),
    (180, "Cooling (91-180 days)"),
    (365, "At Risk (181-365 days)"),
)
CHURNED = "Churned (365+ days)"


def churn_band(idle_days: str | Column) -> Column:
    idle = col(idle_days)
    expr = None
    for bound, label in CHURN_BANDS:
        expr = F.when(idle <= bound, label) if expr is None else expr.when(idle <= bound, label)
    return expr.otherwise(CHURNED)


def churn_band_order(c: str | Column = "status") -> Column:
    labels = [label for _, label in CHURN_BANDS] + [CHURNED]
    return F.array_position(F.array(*[F.lit(x) for x in labels]), col(c))


def sql_round(expr: str, places: int) -> str:
    """The same half-away-from-zero rounding as :func:`round_half_away`, as SQL text for reference queries."""
    scale = 10 ** places
    return f"(sign({expr}) * floor(abs({expr}) * {scale}.0 + 0.5) / {scale}.0 + 0.0)"


def sql_pct(num: str, den: str) -> str:
    """num × 100 / den in double as SQL text, null on a zero divisor."""
    return f"(CAST({num} AS DOUBLE) * 100.0 / NULLIF(CAST({den} AS DOUBLE), 0))"


def sql_ratio(num: str, den: str) -> str:
    return f"(CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0))"


def sql_rounded_ratio(num: str, den: str, places: int) -> str:
    """num / den rounded half away from zero in whole-number arithmetic, as SQL text; null on a zero divisor."""
    n, d = (f"CAST(CAST({x} AS DECIMAL(30,4)) * 10000 AS HUGEINT)" for x in (num, den))
    return (f"(sign({n}) * sign({d}) * ((2 * abs({n}) * {10 ** places} + abs({d})) // NULLIF(2 * abs({d}), 0)) "
            f"/ {10 ** places}.0 + 0.0)")


def sql_rounded_pct(num: str, den: str, places: int) -> str:
    return sql_rounded_ratio(f"({num}) * 100", den, places)
