"""City-event operators: current entry per event, stay-window filters, flattening.

The stay window starts at ``w0`` and ends at ``w1 = w0 + 2 days``; its days
are ``w0`` and ``w0 + 1 day``. Window days and their weekday codes are derived
from ``w0`` rather than written as literals, so the filters work for any stay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reservia.functions.dates import day_code, dmy_date
from reservia.functions.text import capitalize
from reservia.sources.event_graph import entry_fields, explode_graph

# Text used by the events dimension where the source has no value.
NO_INFO = "Sin información"

DEFAULT_WINDOW_START = dt.datetime(2025, 3, 1)

FLAT_COLUMNS = [
    "id",
    "descargado_en",
    "title",
    "link",
    "dtstart",
    "dtend",
    "time",
    "excluded_days",
    "recurrence_days",
    "frequency",
    "interval_weeks",
    "locality",
    "postal_code",
    "street_address",
    "organization_name",
]


def window_start(w0: dt.datetime | dt.date | Column | None) -> Column:
    """The window start as a timestamp_ntz column (a literal or a scalar column)."""
    if w0 is None:
        w0 = DEFAULT_WINDOW_START
    if isinstance(w0, Column):
        return w0.cast("timestamp_ntz")
    if not isinstance(w0, dt.datetime):
        w0 = dt.datetime(w0.year, w0.month, w0.day)
    return F.lit(w0.isoformat(sep=" ")).cast("timestamp_ntz")


def window_end(w0: Column) -> Column:
    return w0 + F.expr("INTERVAL 2 DAYS")


def window_days(w0: Column) -> Column:
    """Array of the two window dates."""
    d0 = F.to_date(w0)
    return F.array(d0, F.date_add(d0, 1))


def latest_entries(documents: DataFrame) -> DataFrame:
    """One raw entry per distinct event id, from the latest document holding it.

    Latest = largest ``descargado_en``, then larger ``doc_id`` (then earlier
    position). Adds ``n_documents`` = distinct documents holding the id. One
    grouped aggregate over the exploded entries.
    """
    exploded = explode_graph(documents)
    picked = exploded.where(F.col("e.id").isNotNull()).groupBy(F.col("e.id").alias("_id")).agg(
        F.max_by(
            F.struct("descargado_en", "e"),
            F.struct("descargado_en", "doc_id", (-F.col("position")).alias("_p")),
        ).alias("_pick"),
        F.count_distinct("doc_id").alias("n_documents"),
    )
    return picked.select(
        F.col("_pick.descargado_en").alias("descargado_en"),
        F.col("_pick.e").alias("e"),
        "n_documents",
    )


def flatten_entries(latest: DataFrame) -> DataFrame:
    """Typed, flat columns of the latest entries (see ``FLAT_COLUMNS``) plus ``n_documents``."""
    fields = entry_fields("e")
    cols = [F.col("descargado_en") if c == "descargado_en" else fields[c] for c in FLAT_COLUMNS]
    return latest.select(*cols, "n_documents")


def with_window(df: DataFrame, w0: Column) -> DataFrame:
    """Add the window start ``_w0``, its two days ``_wdays`` and their weekday codes ``_wcodes``.

    Keeping them as columns lets the array filters below refer to them from
    inside their lambda functions, also when ``w0`` is a scalar subquery.
    """
    out = df.withColumn("_w0", w0).withColumn("_wdays", window_days(F.col("_w0")))
    return out.withColumn("_wcodes", F.transform(F.col("_wdays"), lambda d: day_code(d)))


WINDOW_COLUMNS = ["_w0", "_wdays", "_wcodes"]


def touches_window(start: Column, end: Column) -> Column:
    """Span [start, end] touches [w0, w1], both ends inclusive; NULL bounds never match."""
    w0 = F.col("_w0")
    return start.isNotNull() & end.isNotNull() & (start <= window_end(w0)) & (end >= w0)


def recurs_in_window(days: Column, start: Column) -> Column:
    """Recurrent events must recur on a window weekday; others must start inside the window."""
    codes = F.transform(F.split(days, ","), lambda x: F.upper(F.trim(x)))
    recurrent = F.exists(codes, lambda c: F.array_contains(F.col("_wcodes"), c) & (c != F.lit("")))
    return F.when(days.isNotNull(), recurrent).otherwise(start >= F.col("_w0"))


def excluded_window_days(excluded: Column) -> Column:
    """Distinct window days named by the ';'-separated d/m/yyyy list, ascending.

    Tokens are matched as whole dates, so ``11/3/2025`` never matches
    ``1/3/2025``. NULL, '' and unreadable tokens match nothing.
    """
    tokens = F.split(F.coalesce(excluded, F.lit("")), ";")
    dates = F.transform(tokens, lambda t: dmy_date(t))
    hits = F.filter(dates, lambda d: d.isNotNull() & F.array_contains(F.col("_wdays"), d))
    return F.array_sort(F.array_distinct(hits))


def weekend_selection(flat: DataFrame, w0: Column) -> DataFrame:
    """Events in the window that recur on its days (or start in it) and are not excluded on them."""
    return (
        with_window(flat, w0)
        .where(
            touches_window(F.col("dtstart"), F.col("dtend"))
            & recurs_in_window(F.col("recurrence_days"), F.col("dtstart"))
            & (F.size(excluded_window_days(F.col("excluded_days"))) == 0)
        )
        .drop(*WINDOW_COLUMNS)
    )


def event_dates(events: DataFrame) -> DataFrame:
    """The dates on which each event takes place: one row per event and date, as ``dia``.

    Within the span from ``dtstart`` to ``dtend`` these are all dates or, where
    the event has recurrence days, the ones on those weekdays in the first week
    and every ``interval_weeks``-th after it. Excluded days drop out. Events
    without a start or an end have none.
    """
    codes = F.transform(F.split("recurrence_days", ","), lambda code: F.upper(F.trim(code)))
    excluded = F.transform(F.split(F.coalesce("excluded_days", F.lit("")), ";"), dmy_date)
    known = events.withColumns({"_codes": codes, "_out": excluded, "_first": F.to_date("dtstart"), "_last": F.to_date("dtend")})

    def takes_place(day: Column) -> Column:
        weeks = F.datediff(F.date_trunc("week", day), F.date_trunc("week", "_first")) / 7
        turn = weeks % F.greatest(F.coalesce("interval_weeks", F.lit(1)), F.lit(1)) == 0
        recurs = F.col("_codes").isNull() | (F.array_contains("_codes", day_code(day)) & turn)
        return recurs & ~F.coalesce(F.array_contains("_out", day), F.lit(False))

    span = F.when(F.col("_first") <= F.col("_last"), F.sequence("_first", "_last"))
    dated = known.withColumn("dia", F.explode(F.filter(span, takes_place)))
    return dated.drop("_codes", "_out", "_first", "_last")


def stage_event_columns(latest: DataFrame) -> list[Column | str]:
    """Columns of the selected-events stage table, from raw latest entries ``e`` with their ``ciudad``."""
    org = F.col("e.organization")
    area = F.col("e.address.area")
    return [
        F.col("e.id").alias("id_evento"),
        F.col("e.title").alias("nombre_evento"),
        F.col("e.link").alias("url_evento"),
        F.when(area.isNull(), F.lit(NO_INFO)).otherwise(area.getField("postal-code")).alias("codigo_postal"),
        F.when(area.isNull(), F.lit(NO_INFO)).otherwise(area.getField("street-address")).alias("direccion"),
        F.when(F.col("e.time") == F.lit(""), F.lit(NO_INFO)).otherwise(F.col("e.time")).alias("horario"),
        F.col("dtstart").alias("fecha_inicio"),
        F.col("dtend").alias("fecha_fin"),
        F.when(org.isNull(), F.lit(NO_INFO)).otherwise(org.getField("organization-name")).alias("organizacion"),
        "ciudad",
    ]


def event_dimension_columns() -> list[Column]:
    """Columns of the events dimension built from the stage table (before keys)."""
    return [
        capitalize(F.col("nombre_evento")).alias("nombre_evento"),
        "url_evento",
        "codigo_postal",
        "direccion",
        "horario",
        F.to_date("fecha_inicio").alias("fecha_inicio"),
        F.to_date("fecha_fin").alias("fecha_fin"),
        "organizacion",
    ]
