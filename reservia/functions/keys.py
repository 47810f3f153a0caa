"""Several texts in one key that splits back into exactly the same texts.

Parts are joined with ``|``. Inside a part, ``|`` and the backslash get a
backslash in front, and NULL is written as backslash and N, which no text gives.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NULL = r"\N"
_PART = r"(?s)^[^\\|]*+(?:\\.[^\\|]*+)*+"


def join_key(first: Column, second: Column) -> Column:
    """One text for the pair; never NULL, and different for different pairs."""

    def written(part: Column) -> Column:
        return F.coalesce(F.regexp_replace(part, r"([\\|])", r"\\$1"), F.lit(_NULL))

    return F.concat(written(first), F.lit("|"), written(second))


def split_key(key: Column) -> tuple[Column, Column]:
    """The two texts that :func:`join_key` was given."""

    def read(part: Column) -> Column:
        return F.when(part != _NULL, F.regexp_replace(part, r"(?s)\\(.)", "$1"))

    first = F.regexp_extract(key, _PART, 0)
    return read(first), read(F.substr(key, F.length(first) + 2))
