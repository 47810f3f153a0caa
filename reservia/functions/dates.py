"""Date and timestamp parsing that turns bad text into NULL instead of failing.

Spark runs with ANSI mode on by default, where a plain cast of bad text raises.
Every parser here first checks the exact text shape with a regular expression
and then uses ``try_cast``, which also rejects impossible days such as
``2025-02-30``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text shapes accepted by the parsers.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
EVENT_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}$"
DMY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text naming a real calendar day -> date; anything else -> NULL.

    Surrounding spaces, other separators and missing leading zeros are invalid.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def event_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with 1 to 6 fraction digits -> timestamp_ntz, else NULL."""
    c = _col(c)
    return F.when(c.rlike(EVENT_TS_PATTERN), c.try_cast("timestamp_ntz"))


def dmy_date(c: Column | str) -> Column:
    """``d/m/yyyy`` text (leading zeros optional) -> date, else NULL."""
    c = F.trim(_col(c))
    iso = F.concat(
        F.split_part(c, F.lit("/"), F.lit(3)),
        F.lit("-"),
        F.lpad(F.split_part(c, F.lit("/"), F.lit(2)), 2, "0"),
        F.lit("-"),
        F.lpad(F.split_part(c, F.lit("/"), F.lit(1)), 2, "0"),
    )
    return F.when(c.rlike(DMY_PATTERN), iso.try_cast("date"))


def day_code(d: Column | str) -> Column:
    """Two-letter weekday code of a date: MO, TU, WE, TH, FR, SA, SU."""
    return F.upper(F.substring(F.date_format(_col(d), "EEE"), 1, 2))
