"""Exact rounding of integer ratios.

``round_ratio("s", "n", 1)`` is ``s / n`` rounded to one decimal with ties
away from zero, computed with integer division so that no floating-point or
fixed-scale decimal step can move a value across a rounding boundary, however
large ``n`` gets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(num: str, den: str, digits: int) -> Column:
    """``num / den`` rounded to ``digits`` decimals, halves away from zero; NULL when ``den`` is 0 or NULL.

    ``num`` and ``den`` name integer columns; ``den`` must be positive.
    """
    scale = 10**digits
    q = F.expr(f"(2 * abs(`{num}`) * {scale} + `{den}`) div (2 * `{den}`)")
    value = F.signum(F.col(num)) * q / F.lit(float(scale))
    return F.when(F.col(den) > 0, value.cast("double"))
