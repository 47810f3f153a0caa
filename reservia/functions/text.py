"""Text expressions: client name keys, capitalisation, first words, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label of the own/competitor flag used in reports.
OWN_LABEL = "Propios"
COMPETITOR_LABEL = "Competencia"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(first: Column | str, last: Column | str) -> Column:
    """``lower(first) + '.' + lower(last)``; NULL if either part is NULL. No trimming."""
    return F.concat(F.lower(_col(first)), F.lit("."), F.lower(_col(last)))


def initial(c: Column | str) -> Column:
    """First character of the lower-cased text; '' for an empty or NULL text."""
    return F.coalesce(F.substring(F.lower(_col(c)), 1, 1), F.lit(""))


def capitalize(c: Column | str) -> Column:
    """First character upper case, the rest lower case (``Castrelo De MAR`` -> ``Castrelo de mar``).

    Unlike ``initcap`` it does not capitalise every word.
    """
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def first_word(c: Column | str, default: str | None = None) -> Column:
    """First white-space separated word; ``default`` when NULL or blank."""
    w = F.nullif(F.regexp_extract(_col(c), r"^\s*(\S+)", 1), F.lit(""))
    return F.coalesce(w, F.lit(default)) if default is not None else w


def is_blank(c: Column | str) -> Column:
    """True for a non-NULL text that is empty after removing white space."""
    return _col(c).rlike(r"^\s*$")


def own_or_competitor_label(flag: Column | str) -> Column:
    """'Competencia' for competitor rows, 'Propios' for own rows, NULL for NULL."""
    flag = _col(flag)
    return F.when(flag, F.lit(COMPETITOR_LABEL)).when(~flag, F.lit(OWN_LABEL))
