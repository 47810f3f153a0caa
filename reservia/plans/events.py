"""Jobs over the events API documents (``eventos_api``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reservia.operators import events as ev
from reservia.plans import raw_feed
from reservia.plans.cities import CITIES_SQL, EVENT_CITY_SQL, dim_city, with_event_city
from reservia.sinks import replace_table, write_table
from reservia.sources.event_graph import entry_fields, read_event_graph as graph_rows
from reservia.sources.event_json import json_event_rows, split_readable
from reservia.sources.tables import read_table

DOCUMENTS = "eventos_api"


def event_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DOCUMENTS)


def read_event_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per graph entry per document."""
    return graph_rows(event_documents(spark, data_dir))


def current_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest entry per event id with its raw struct ``e`` and parsed flat columns."""
    latest = ev.latest_entries(event_documents(spark, data_dir))
    fields = entry_fields("e")
    return latest.select("e", "descargado_en", "n_documents", *[fields[c] for c in ev.FLAT_COLUMNS if c != "descargado_en"])


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """All events, one wide row each from their latest document, with the document count."""
    return current_events(spark, data_dir).select(*ev.FLAT_COLUMNS, "n_documents")


def events_in_window(spark: SparkSession, data_dir: str, w0: dt.datetime | None = None) -> DataFrame:
    """Events whose [dtstart, dtend] touches the stay window (both ends inclusive)."""
    start = ev.window_start(w0)
    cur = current_events(spark, data_dir)
    return (
        ev.with_window(cur, start)
        .where(ev.touches_window(F.col("dtstart"), F.col("dtend")))
        .select("id", "dtstart", "dtend")
    )


def recurrence_filter(spark: SparkSession, data_dir: str, w0: dt.datetime | None = None) -> DataFrame:
    """Events in the window that recur on a window weekday or, if not recurrent, start in it."""
    start = ev.window_start(w0)
    cur = current_events(spark, data_dir)
    return (
        ev.with_window(cur, start)
        .where(
            ev.touches_window(F.col("dtstart"), F.col("dtend"))
            & ev.recurs_in_window(F.col("recurrence_days"), F.col("dtstart"))
        )
        .select("id", "dtstart", "dtend", "recurrence_days")
    )


def excluded_days_filter(spark: SparkSession, data_dir: str, w0: dt.datetime | None = None) -> DataFrame:
    """Events whose excluded-days list names a window day (whole-date matches only)."""
    start = ev.window_start(w0)
    cur = current_events(spark, data_dir)
    matched = ev.with_window(cur, start).select(
        "id", "excluded_days", ev.excluded_window_days(F.col("excluded_days")).alias("matched")
    )
    return matched.where(F.size("matched") > 0)


def stay_window_start(spark: SparkSession, data_dir: str) -> Column:
    """Window start taken from the booking feed: its single valid stay start date."""
    stays = raw_feed.constant_stay_dates(spark, data_dir)
    return stays.select(F.col("inicio_estancia").cast("timestamp_ntz")).scalar()


def weekend_events_from(current: DataFrame, w0: Column, cities: DataFrame) -> DataFrame:
    selected = with_event_city(ev.weekend_selection(current, w0), cities)
    return selected.select(*ev.stage_event_columns(selected))


def select_weekend_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """City events of the bookings' stay window, not excluded on its days, one flat row each."""
    return weekend_events_from(
        current_events(spark, data_dir), stay_window_start(spark, data_dir), dim_city(spark, data_dir)
    )


def run_select_weekend_events(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the selected events as a stage table (an earlier one is swapped out) and return it re-read."""
    replace_table(select_weekend_events(spark, data_dir), out_path)
    return spark.read.parquet(out_path)


def event_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every date on which each event takes place, with the number of events that day in its city."""
    located = with_event_city(flatten_events(spark, data_dir), dim_city(spark, data_dir))
    dated = ev.event_dates(located).select("id", "dia", "title", "ciudad", F.lower("ciudad").alias("city"))
    per_day = dated.groupBy("city", "dia").agg(F.count(F.lit(1)).alias("city_events"))
    return dated.join(per_day, ["city", "dia"]).select("id", "dia", "title", "ciudad", "city_events")


def run_load_event_json(documents: DataFrame, unreadable_path: str) -> DataFrame:
    """Typed event rows of raw JSON answers (``doc_id``, ``descargado_en``, ``json``).

    Answers that are no JSON are written to ``unreadable_path`` and stop nothing.
    """
    readable, unreadable = split_readable(documents)
    write_table(unreadable, unreadable_path)
    return json_event_rows(readable)


# ---------------------------------------------------------------- reference SQL
# Independent SQL statements of the same jobs, for DuckDB over the same tables.


def _ts_sql(c: str) -> str:
    return (
        f"(case when regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
        f"\\.[0-9]{{1,6}}') then try_cast({c} as timestamp) end)"
    )


def _dmy_sql(t: str) -> str:
    return (
        f"(case when regexp_full_match(trim({t}), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') then "
        f"try_cast(split_part(trim({t}), '/', 3) || '-' || lpad(split_part(trim({t}), '/', 2), 2, '0') || '-' || "
        f"lpad(split_part(trim({t}), '/', 1), 2, '0') as date) end)"
    )


_GRAPH = """
g as (select doc_id, descargado_en, unnest(graph) as e, generate_subscripts(graph, 1) as position from eventos_api)
"""

_FIELDS = f"""
       e.id as id, e.title as title, e.link as link, {_ts_sql('e.dtstart')} as dtstart, {_ts_sql('e.dtend')} as dtend,
       e."time" as "time", e."excluded-days" as excluded_days, e.recurrence."days" as recurrence_days,
       e.recurrence.frequency as frequency, cast(e.recurrence."interval" as int) as interval_weeks,
       e.address.area.locality as locality, e.address.area."postal-code" as postal_code,
       e.address.area."street-address" as street_address, e.organization."organization-name" as organization_name
"""

_CURRENT = "with " + _GRAPH + f"""
, cur as (
  select descargado_en, e, {_FIELDS}, count(distinct doc_id) over (partition by e.id) as n_documents
  from g where e.id is not null
  qualify row_number() over (partition by e.id order by descargado_en desc, doc_id desc, position) = 1)
"""

READ_EVENT_GRAPH_SQL = "with " + _GRAPH + f"""
select doc_id, cast(position as int) as position, descargado_en, {_FIELDS} from g
"""

FLATTEN_EVENTS_SQL = _CURRENT + """
select id, descargado_en, title, link, dtstart, dtend, "time", excluded_days, recurrence_days, frequency,
       interval_weeks, locality, postal_code, street_address, organization_name, n_documents
from cur
"""

_W0 = "timestamp '2025-03-01 00:00:00'"
_TOUCH = f"dtstart is not null and dtend is not null and dtstart <= {_W0} + interval 2 day and dtend >= {_W0}"
# Weekday codes of the default window days (2025-03-01 is a Saturday).
_CODES = "['SA', 'SU']"

EVENTS_IN_WINDOW_SQL = _CURRENT + f"select id, dtstart, dtend from cur where {_TOUCH}"

RECURRENCE_FILTER_SQL = _CURRENT + f"""
select id, dtstart, dtend, recurrence_days from cur
where {_TOUCH} and case when recurrence_days is not null
  then list_has_any(list_transform(string_split(recurrence_days, ','), lambda x: upper(trim(x))), {_CODES})
  else dtstart >= {_W0} end
"""

EXCLUDED_DAYS_FILTER_SQL = _CURRENT + f"""
, m as (select id, excluded_days, list_sort(list_distinct(list_filter(
          list_transform(string_split(coalesce(excluded_days, ''), ';'), lambda t: {_dmy_sql('t')}),
          lambda d: d is not null and d in (date '2025-03-01', date '2025-03-02')))) as matched
        from cur)
select id, excluded_days, matched from m where len(matched) > 0
"""


def weekend_events_sql() -> str:
    """SQL body ending in a CTE ``sel`` of the selected weekend events."""
    codes = "[upper(substr(strftime(d0, '%a'), 1, 2)), upper(substr(strftime(d0 + 1, '%a'), 1, 2))]"
    return _CURRENT + f""", {CITIES_SQL}
, w as (select cast(d0 as timestamp) as w0, d0, {codes} as codes
        from (select max(case when regexp_full_match(inicio_estancia, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                          then try_cast(inicio_estancia as date) end) as d0 from reservas_brutas)),
sel as (
  select id as id_evento, title as nombre_evento, link as url_evento,
         case when e.address.area is null then 'Sin información' else e.address.area."postal-code" end as codigo_postal,
         case when e.address.area is null then 'Sin información' else e.address.area."street-address" end as direccion,
         case when "time" = '' then 'Sin información' else "time" end as horario,
         dtstart as fecha_inicio, dtend as fecha_fin,
         case when e.organization is null then 'Sin información' else e.organization."organization-name" end as organizacion,
         {EVENT_CITY_SQL} as ciudad
  from cur, w
  where dtstart is not null and dtend is not null and dtstart <= w.w0 + interval 2 day and dtend >= w.w0
    and case when recurrence_days is not null
          then list_has_any(list_transform(string_split(recurrence_days, ','), lambda x: upper(trim(x))), w.codes)
          else dtstart >= w.w0 end
    and len(list_filter(list_transform(string_split(coalesce(excluded_days, ''), ';'), lambda t: {_dmy_sql('t')}),
              lambda d: d is not null and (d = w.d0 or d = w.d0 + 1))) = 0)
"""


SELECT_WEEKEND_EVENTS_SQL = weekend_events_sql() + " select * from sel"

EVENT_CALENDAR_SQL = _CURRENT + f""", {CITIES_SQL}
, d as (select *, unnest(generate_series(cast(dtstart as date), cast(dtend as date), interval 1 day))::date as dia from cur),
t as (select id, dia, title, {EVENT_CITY_SQL} as ciudad from d
  where (recurrence_days is null or (
      list_contains(list_transform(string_split(recurrence_days, ','), lambda x: upper(trim(x))), upper(substr(strftime(dia, '%a'), 1, 2)))
      and date_diff('day', date_trunc('week', dtstart)::date, date_trunc('week', dia)::date) // 7 % greatest(coalesce(interval_weeks, 1), 1) = 0))
    and not coalesce(list_contains(list_transform(string_split(excluded_days, ';'), lambda t: {_dmy_sql('t')}), dia), false))
select *, count(*) over (partition by lower(ciudad), dia) as city_events from t
"""
