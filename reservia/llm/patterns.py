"""Matches of a pattern in a column of texts, with what lies between them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches(text: Column, pattern: str) -> Column:
    """All matches from left to right, without overlaps."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def gaps(text: Column, pattern: str) -> Column:
    """The stretches before, between and after the matches: always one more than those."""
    return F.split(text, pattern, -1)


def let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]
