"""Money and rounding.

Nightly prices are stored as doubles with at most a few decimals. Sums are taken
as decimals so that they do not depend on the order in which partitions are
added, and are only turned back into doubles for output. Every rounding here is
"halves away from zero" (Spark ``round`` = HALF_UP), applied to exact decimal
values wherever the input allows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """A price as an exact decimal (6 decimals kept)."""
    return _col(c).cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Exact sum of prices; NULL when all are NULL."""
    return F.sum(money(c))


def round_half_away(c: Column | str, digits: int = 0) -> Column:
    """Round to ``digits`` decimals, ties away from zero."""
    return F.round(_col(c), digits)


def pct_of_counts(n: Column | str, total: Column | str, digits: int = 2) -> Column:
    """``100 * n / total`` for integer counts, rounded exactly (decimal arithmetic)."""
    num = (_col(n).cast("decimal(20,0)") * F.lit(100)).cast("decimal(22,0)")
    den = _col(total).cast("decimal(20,0)")
    return F.round(num / den, digits).cast("double")


def pct_of_money(part: Column | str, total: Column | str, digits: int = 2) -> Column:
    """``100 * part / total`` for decimal money amounts, rounded half away from zero."""
    num = _col(part).cast("decimal(30,6)") * F.lit(100)
    den = _col(total).cast("decimal(30,6)")
    return F.round(num / den, digits).cast("double")


def parse_price_text(c: Column | str, scale: int = 2) -> Column:
    """Listing price text -> decimal(12, scale).

    White space and the euro sign are removed, '.' is read as a thousands
    separator and ',' as the decimal separator: ``153€`` -> 153.00,
    ``1.234,50 €`` -> 1234.50. Empty or non-numeric text (``Consultar``) -> NULL.
    """
    t = F.regexp_replace(_col(c), "[\\s\\u00a0\\u202f€]", "")
    t = F.regexp_replace(F.regexp_replace(t, "\\.", ""), ",", ".")
    return F.when(t.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), t.try_cast(f"decimal(12,{scale})"))
