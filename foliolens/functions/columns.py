"""Column helpers shared by every operator.

All helpers return Spark ``Column`` expressions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded(c: str | Column, digits: int) -> Column:
    """Round a value as double, half away from zero, to ``digits`` places.

    The value is scaled by 10^digits in double arithmetic, rounded to the
    nearest integer with halves away from zero, and scaled back, like C's
    ``round(x * 10^n) / 10^n``. The fractional part is split off exactly, so
    the result depends only on IEEE arithmetic and not on how the value
    prints in decimal (Spark's ``round`` on doubles rounds the printed
    decimal). Adding ``0.0`` turns a negative zero into zero.
    """
    x = col(c).cast("double")
    scale = F.lit(float(10**digits))
    scaled = F.abs(x) * scale
    frac = scaled % F.lit(1.0)
    whole_part = scaled - frac + F.when(frac >= 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
    return F.signum(x) * whole_part / scale + F.lit(0.0)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double; NULL when den is zero or either side is NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def percent(c: str | Column, digits: int = 4) -> Column:
    """100 × value, rounded half away from zero."""
    return rounded(F.lit(100.0) * col(c).cast("double"), digits)


def label(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """Searched CASE: the first true condition wins; NULL falls to ``default``."""
    expr = None
    for cond, name in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def series(keys: Iterable[str], order: Sequence[str | Column]) -> WindowSpec:
    """Window over one entity's rows in time order."""
    return Window.partitionBy(*keys).orderBy(*order)


def trailing(window: WindowSpec, rows: int) -> WindowSpec:
    """The current row and up to ``rows - 1`` earlier rows."""
    return window.rowsBetween(-(rows - 1), Window.currentRow)


def running(window: WindowSpec) -> WindowSpec:
    """All rows from the start of the partition to the current one."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def exact_mean(c: str | Column) -> Column:
    """Mean of a decimal column from its exact sum, as double."""
    return ratio(F.sum(col(c)), F.count(col(c)))


def money(c: str | Column, precision: int = 18) -> Column:
    return col(c).cast(f"decimal({precision},2)")
