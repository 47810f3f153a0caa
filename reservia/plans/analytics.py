"""Report jobs over the warehouse tables (``dw_*``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reservia.operators import profiling, reports
from reservia.operators.intervals import day_coverage, days_running, overlap_counts
from reservia.sources.tables import read_table


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct warehouse bookings joined to their hotels."""
    return reports.booking_facts(read_table(spark, data_dir, "dw_reservas"), read_table(spark, data_dir, "dw_hoteles"))


def count_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.count_rows(read_table(spark, data_dir, "dw_eventos"), F.col("id_evento").isNotNull(), "num_eventos")


def count_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.count_rows(read_table(spark, data_dir, "dw_hoteles"), F.col("id_hotel").isNotNull(), "num_hoteles")


def count_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    b = read_table(spark, data_dir, "dw_reservas").dropDuplicates()
    return reports.count_rows(b, F.col("id_reserva").isNotNull(), "num_reservas")


def top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_clients(read_table(spark, data_dir, "dw_reservas"), read_table(spark, data_dir, "dw_clientes"))


def top_competitor_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_hotel(facts(spark, data_dir), competitor=True)


def top_own_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_hotel(facts(spark, data_dir), competitor=False)


def busiest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.busiest_day(facts(spark, data_dir))


def hotel_day_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hotel_day_facts(facts(spark, data_dir))


def price_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_facts(facts(spark, data_dir))


def revenue_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_hotel(facts(spark, data_dir))


def flag_hotel_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.flag_hotel_shares(facts(spark, data_dir))


def flag_booking_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.flag_booking_shares(facts(spark, data_dir))


def hotel_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hotel_shares(facts(spark, data_dir))


def bookings_per_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.bookings_per_hotel(facts(spark, data_dir))


def price_range_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_range_by_hotel(facts(spark, data_dir))


def price_range_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_range_by_flag(facts(spark, data_dir))


def hotel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hotel_counts(facts(spark, data_dir))


def daily_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_bookings(facts(spark, data_dir))


def booking_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The booking calendar by month: bookings, booking days and revenue per side."""
    return reports.booking_months(facts(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_revenue(facts(spark, data_dir))


def daily_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_mean_price(facts(spark, data_dir))


def _own_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    f = facts(spark, data_dir)
    return f.where((F.col("competencia") == F.lit(False)) & F.col("precio_noche").isNotNull())


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own-hotel price outliers by the 1.5 x IQR rule with exact quartiles."""
    return profiling.iqr_outliers(_own_prices(spark, data_dir), ["id_hotel", "nombre_hotel"], "precio_noche")


def approx_iqr_outliers(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Own-hotel price outliers with approximate quartiles (rank error about n / accuracy)."""
    return profiling.iqr_outliers(
        _own_prices(spark, data_dir), ["id_hotel", "nombre_hotel"], "precio_noche",
        approx_accuracy=accuracy, round_pct=False,
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics: bookings per hotel by flag, price by flag, price by hotel."""
    f = facts(spark, data_dir)
    per_hotel = f.groupBy("competencia", "id_hotel").agg(F.count(F.lit(1)).alias("bookings"))
    flag_text = F.when(F.col("competencia"), F.lit("true")).when(~F.col("competencia"), F.lit("false"))
    return (
        profiling.box_stats(per_hotel, "bookings_by_flag", flag_text, F.col("bookings"))
        .unionByName(profiling.box_stats(f, "price_by_flag", flag_text, F.col("precio_noche")))
        .unionByName(profiling.box_stats(f, "price_by_hotel", F.col("id_hotel").cast("string"), F.col("precio_noche")))
    )


def _valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    e = read_table(spark, data_dir, "dw_eventos")
    return e.where(
        F.col("fecha_inicio").isNotNull() & F.col("fecha_fin").isNotNull() & (F.col("fecha_fin") >= F.col("fecha_inicio"))
    )


def events_per_city_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events running per city and calendar day (events without a city grouped apart)."""
    running = days_running(
        _valid_events(spark, data_dir).select("id_evento", "id_ciudad", "fecha_inicio", "fecha_fin"),
        "fecha_inicio", "fecha_fin",
    )
    counts = running.groupBy("id_ciudad", "dia").agg(F.count_distinct("id_evento").alias("n_events"))
    cities = read_table(spark, data_dir, "dw_ciudad").select(
        F.col("id_ciudad").alias("_cid"), "nombre_ciudad"
    ).dropDuplicates(["_cid"])
    return counts.join(cities, counts["id_ciudad"] == cities["_cid"], "left").select(
        "id_ciudad", "nombre_ciudad", "dia", "n_events"
    )


def _stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct warehouse booking rows with a valid stay at a hotel with a city."""
    hotels = read_table(spark, data_dir, "dw_hoteles").where(F.col("id_ciudad").isNotNull()).select(
        "id_hotel", "id_ciudad"
    )
    b = read_table(spark, data_dir, "dw_reservas").dropDuplicates().where(
        F.col("inicio_estancia").isNotNull()
        & F.col("final_estancia").isNotNull()
        & (F.col("final_estancia") >= F.col("inicio_estancia"))
    )
    return b.join(hotels, "id_hotel").select("id_reserva", "id_hotel", "id_ciudad", "inicio_estancia", "final_estancia")


def events_during_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per booking with a valid stay at a hotel with a city: events of that city overlapping the stay."""
    ev = (
        _valid_events(spark, data_dir)
        .where(F.col("id_ciudad").isNotNull())
        .select("id_evento", "id_ciudad", "fecha_inicio", "fecha_fin")
        .dropDuplicates(["id_evento", "id_ciudad"])
    )
    counted = overlap_counts(
        _stays(spark, data_dir), ev, "id_ciudad", "inicio_estancia", "final_estancia", "fecha_inicio", "fecha_fin"
    )
    return counted.select("id_reserva", "id_hotel", "id_ciudad", "inicio_estancia", "final_estancia", "n_events")


def city_day_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and day: bookings whose stay includes the day, and events running on it.

    The daily series behind the question of how hotel occupancy moves with
    city events. Stays and events are those of ``events_during_stay`` (events
    as distinct rows); days where both counts are 0 are left out.
    """
    ev = _valid_events(spark, data_dir).where(F.col("id_ciudad").isNotNull()).dropDuplicates()
    cov = day_coverage(
        [
            (_stays(spark, data_dir), "inicio_estancia", "final_estancia", "n_stays"),
            (ev, "fecha_inicio", "fecha_fin", "n_events"),
        ],
        "id_ciudad",
    )
    cities = read_table(spark, data_dir, "dw_ciudad").select(
        F.col("id_ciudad").alias("_cid"), "nombre_ciudad"
    ).dropDuplicates(["_cid"])
    return cov.join(cities, cov["id_ciudad"] == cities["_cid"], "left").select(
        "id_ciudad", "nombre_ciudad", "dia", "n_stays", "n_events"
    )


def occupancy_event_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: days of the daily series, mean stays and events per day, and their Pearson correlation.

    The correlation is NULL where either series is constant over the city's days.
    """
    occ = city_day_occupancy(spark, data_dir)
    x, y = F.col("n_stays").cast("double"), F.col("n_events").cast("double")
    per_city = occ.groupBy("id_ciudad", "nombre_ciudad").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(x).alias("mean_stays"),
        F.avg(y).alias("mean_events"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
        F.covar_pop(x, y).alias("_cxy"),
    )
    # Pearson's r = cov(x, y) / (sd(x) sd(y)), only evaluated where both spreads are positive.
    r = F.col("_cxy") / (F.sqrt("_vx") * F.sqrt("_vy"))
    return per_city.select(
        "id_ciudad",
        "nombre_ciudad",
        "days",
        "mean_stays",
        "mean_events",
        F.when((F.col("_vx") > 0) & (F.col("_vy") > 0), r).alias("correlation"),
    )


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of the same reports, written independently of the
# DataFrame code, for DuckDB over the same tables registered as views. Money
# is summed as decimals; shares of counts use integer arithmetic, so both
# sides round the same exact values.

_FACTS = """
with f as (
  select b.id_reserva, b.fecha_reserva, b.precio_noche, b.id_hotel, h.nombre_hotel, h.competencia
  from (select distinct * from dw_reservas) b join dw_hoteles h on b.id_hotel = h.id_hotel)
"""

COUNT_EVENTS_SQL = "select count(id_evento) as num_eventos from dw_eventos"

COUNT_HOTELS_SQL = "select count(id_hotel) as num_hoteles from dw_hoteles"

COUNT_BOOKINGS_SQL = "select count(id_reserva) as num_reservas from (select distinct * from dw_reservas)"

TOP_CLIENTS_SQL = """
with b as (select distinct * from dw_reservas),
s as (
  select c.id_cliente, c.nombre, c.apellido, sum(cast(b.precio_noche as decimal(20,6))) as t
  from b join dw_clientes c on b.id_cliente = c.id_cliente
  where b.precio_noche is not null
  group by c.id_cliente, c.nombre, c.apellido)
select cast(row_number() over (order by t desc, id_cliente) as int) as rank, id_cliente,
       coalesce(nombre, '') || ' ' || coalesce(apellido, '') as cliente, cast(t as double) as total_gastado
from s order by t desc, id_cliente limit 10
"""


def _top_hotel_sql(competitor: bool) -> str:
    return _FACTS + f"""
, s as (
  select id_hotel, nombre_hotel, competencia,
         cast(round(sum(cast(precio_noche as decimal(20,6))), 0) as bigint) as total_recaudado
  from f where competencia = {str(competitor).lower()}
  group by id_hotel, nombre_hotel, competencia having count(precio_noche) > 0)
select id_hotel, nombre_hotel, total_recaudado, competencia from s
order by total_recaudado desc, id_hotel limit 1
"""


TOP_COMPETITOR_HOTEL_SQL = _top_hotel_sql(True)
TOP_OWN_HOTEL_SQL = _top_hotel_sql(False)

BUSIEST_DAY_SQL = _FACTS + """
select fecha_reserva, count(*) as num_reservas from f
where competencia = false and fecha_reserva is not null
group by fecha_reserva order by num_reservas desc, fecha_reserva limit 1
"""

HOTEL_DAY_FACTS_SQL = _FACTS + """
select id_hotel, nombre_hotel, competencia, fecha_reserva, count(*) as num_reservas,
       cast(round(sum(cast(precio_noche as decimal(20,6))), 0) as bigint) as total_recaudado,
       avg(precio_noche) as precio_medio
from f group by id_hotel, nombre_hotel, competencia, fecha_reserva
"""

PRICE_FACTS_SQL = _FACTS + """
select id_reserva, id_hotel, nombre_hotel, competencia,
       case when competencia then 'Competencia' when not competencia then 'Propios' end as tipo,
       precio_noche
from f
"""

REVENUE_BY_HOTEL_SQL = _FACTS + """
select competencia, id_hotel, nombre_hotel,
       cast(coalesce(sum(cast(precio_noche as decimal(20,6))), 0) as double) as revenue, count(*) as n
from f group by competencia, id_hotel, nombre_hotel
"""

FLAG_HOTEL_SHARES_SQL = _FACTS + """
, ph as (select competencia, id_hotel, coalesce(sum(cast(precio_noche as decimal(20,6))), 0) as r
         from f group by competencia, id_hotel),
t as (select count(*) as th, sum(r) as tr from ph),
pf as (select competencia, count(*) as hotels, sum(r) as r from ph group by competencia)
select competencia, hotels, cast(r as double) as revenue,
       ((20000 * hotels + th) // (2 * th)) / 100.0 as hotel_share_pct,
       round(cast(100 * r as double) / cast(tr as double), 2) as revenue_share_pct
from pf, t
"""


def _priced_shares_sql(keys: str) -> str:
    return _FACTS + f"""
, t as (select count(precio_noche) as tn, sum(cast(precio_noche as decimal(20,6))) as tr from f),
g as (select {keys}, avg(precio_noche) as mean_price,
             coalesce(sum(cast(precio_noche as decimal(20,6))), 0) as r, count(precio_noche) as n
      from f group by {keys})
select {keys}, mean_price, cast(r as double) as revenue, n,
       ((20000 * n + tn) // (2 * tn)) / 100.0 as booking_share_pct,
       round(cast(100 * r as double) / cast(tr as double), 2) as revenue_share_pct
from g, t
"""


FLAG_BOOKING_SHARES_SQL = _priced_shares_sql("competencia")
HOTEL_SHARES_SQL = _priced_shares_sql("id_hotel, nombre_hotel, competencia")

BOOKINGS_PER_HOTEL_SQL = _FACTS + """
, ph as (select competencia, id_hotel, count(*) as b from f group by competencia, id_hotel)
select competencia, sum(b) as total_bookings, count(*) as hotels, sum(b) / count(*) as mean_bookings
from ph group by competencia
"""

# Mean rounded to cents with integer arithmetic: sign(s) * ((2|s| + n) // 2n) / 100.
_MEAN_CENTS = (
    "case when count(precio_noche) > 0 then sign(sum(cast(round(precio_noche * 100) as bigint))) * "
    "((2 * abs(sum(cast(round(precio_noche * 100) as bigint))) + count(precio_noche)) "
    "// (2 * count(precio_noche))) / 100.0 end"
)


def _price_range_sql(keys: str) -> str:
    return _FACTS + f"""
select {keys}, min(precio_noche) as min_price, max(precio_noche) as max_price,
       {_MEAN_CENTS} as mean_price
from f group by {keys}
"""


PRICE_RANGE_BY_HOTEL_SQL = _price_range_sql("competencia, id_hotel, nombre_hotel")
PRICE_RANGE_BY_FLAG_SQL = _price_range_sql("competencia")

HOTEL_COUNTS_SQL = _FACTS + """
select count(distinct id_hotel) as total,
       count(distinct id_hotel) filter (where competencia) as competitor,
       count(distinct id_hotel) filter (where not competencia) as own
from f
"""

DAILY_BOOKINGS_SQL = _FACTS + """
select fecha_reserva, competencia, cast(day(fecha_reserva) as int) as dia, cast(month(fecha_reserva) as int) as mes,
       case when competencia then 'Competencia' when not competencia then 'Propios' end as tipo,
       count(*) as num_reservas
from f where fecha_reserva is not null group by fecha_reserva, competencia
"""

BOOKING_MONTHS_SQL = _FACTS + """
select cast(year(fecha_reserva) as int) as anio, cast(month(fecha_reserva) as int) as mes, competencia,
       case when competencia then 'Competencia' when not competencia then 'Propios' end as tipo,
       count(*) as num_reservas, count(distinct fecha_reserva) as dias_con_reservas,
       cast(coalesce(sum(cast(precio_noche as decimal(20,6))), 0) as double) as revenue
from f where fecha_reserva is not null group by 1, 2, competencia
"""

DAILY_REVENUE_SQL = _FACTS + """
select fecha_reserva, competencia, cast(day(fecha_reserva) as int) as dia, cast(month(fecha_reserva) as int) as mes,
       cast(coalesce(sum(cast(precio_noche as decimal(20,6))), 0) as double) as revenue
from f where fecha_reserva is not null group by fecha_reserva, competencia
"""

DAILY_MEAN_PRICE_SQL = _FACTS + """
, hd as (select id_hotel, competencia, fecha_reserva, avg(cast(precio_noche as decimal(20,6))) as m
         from f where fecha_reserva is not null and precio_noche is not null
         group by id_hotel, competencia, fecha_reserva)
select fecha_reserva, competencia, round(avg(m), 2) as mean_price, count(*) as hotels
from hd group by fecha_reserva, competencia
"""

IQR_OUTLIERS_SQL = _FACTS + """
, p as (select id_hotel, nombre_hotel, precio_noche as v from f where competencia = false and precio_noche is not null),
q as (select id_hotel, nombre_hotel, count(*) as n, quantile_cont(v, 0.25) as q1, quantile_cont(v, 0.75) as q3
      from p group by id_hotel, nombre_hotel),
l as (select *, q1 - 1.5 * (q3 - q1) as lower, q3 + 1.5 * (q3 - q1) as upper from q)
select l.id_hotel, l.nombre_hotel, l.n, l.q1, l.q3, l.lower, l.upper,
       count(*) filter (where p.v < l.lower or p.v > l.upper) as outliers,
       ((20000 * count(*) filter (where p.v < l.lower or p.v > l.upper) + l.n) // (2 * l.n)) / 100.0 as pct_outliers
from l join p on p.id_hotel = l.id_hotel
group by l.id_hotel, l.nombre_hotel, l.n, l.q1, l.q3, l.lower, l.upper
"""

BOX_STATS_SQL = _FACTS + """
, vals as (
  select 'bookings_by_flag' as form, cast(competencia as varchar) as grp, cast(count(*) as double) as v
  from f group by competencia, id_hotel
  union all
  select 'price_by_flag', cast(competencia as varchar), precio_noche from f where precio_noche is not null
  union all
  select 'price_by_hotel', cast(id_hotel as varchar), precio_noche from f where precio_noche is not null),
q as (select form, grp, count(*) as n, quantile_cont(v, 0.25) as q1, quantile_cont(v, 0.5) as median,
             quantile_cont(v, 0.75) as q3
      from vals group by form, grp),
l as (select *, q1 - 1.5 * (q3 - q1) as lo, q3 + 1.5 * (q3 - q1) as hi from q)
select l.form, l.grp, l.n, l.q1, l.median, l.q3,
       min(v) filter (where v >= lo and v <= hi) as whisker_low,
       max(v) filter (where v >= lo and v <= hi) as whisker_high,
       count(*) filter (where v < lo or v > hi) as outliers
from l join vals using (form, grp)
group by l.form, l.grp, l.n, l.q1, l.median, l.q3
"""

EVENTS_PER_CITY_DAY_SQL = """
with e as (select id_evento, id_ciudad, fecha_inicio, fecha_fin from dw_eventos
           where fecha_inicio is not null and fecha_fin >= fecha_inicio),
d as (select id_evento, id_ciudad, cast(unnest(generate_series(fecha_inicio, fecha_fin, interval 1 day)) as date) as dia from e),
c as (select id_ciudad, dia, count(distinct id_evento) as n_events from d group by id_ciudad, dia)
select c.id_ciudad, k.nombre_ciudad, c.dia, c.n_events
from c left join (select distinct on (id_ciudad) id_ciudad, nombre_ciudad from dw_ciudad) k on c.id_ciudad = k.id_ciudad
"""

EVENTS_DURING_STAY_SQL = """
with b as (select distinct * from dw_reservas),
s as (select row_number() over () as rid, b.id_reserva, b.id_hotel, h.id_ciudad, b.inicio_estancia, b.final_estancia
      from b join dw_hoteles h on b.id_hotel = h.id_hotel
      where h.id_ciudad is not null and b.inicio_estancia is not null and b.final_estancia >= b.inicio_estancia),
e as (select id_evento, id_ciudad, fecha_inicio, fecha_fin from dw_eventos
      where fecha_inicio is not null and fecha_fin is not null and fecha_fin >= fecha_inicio),
m as (select s.rid, s.id_reserva, s.id_hotel, s.id_ciudad, s.inicio_estancia, s.final_estancia, e.id_evento
      from s left join e on e.id_ciudad = s.id_ciudad and e.fecha_inicio <= s.final_estancia
                         and e.fecha_fin >= s.inicio_estancia)
select id_reserva, id_hotel, id_ciudad, inicio_estancia, final_estancia, count(distinct id_evento) as n_events
from m group by rid, id_reserva, id_hotel, id_ciudad, inicio_estancia, final_estancia
"""

CITY_DAY_OCCUPANCY_SQL = """
with b as (select distinct * from dw_reservas),
s as (select h.id_ciudad, b.inicio_estancia, b.final_estancia
      from b join dw_hoteles h on b.id_hotel = h.id_hotel
      where h.id_ciudad is not null and b.inicio_estancia is not null and b.final_estancia >= b.inicio_estancia),
e as (select distinct * from dw_eventos
      where id_ciudad is not null and fecha_inicio is not null and fecha_fin is not null and fecha_fin >= fecha_inicio),
sd as (select id_ciudad, cast(unnest(generate_series(inicio_estancia, final_estancia, interval 1 day)) as date) as dia from s),
ed as (select id_ciudad, cast(unnest(generate_series(fecha_inicio, fecha_fin, interval 1 day)) as date) as dia from e),
sc as (select id_ciudad, dia, count(*) as n_stays from sd group by all),
ec as (select id_ciudad, dia, count(*) as n_events from ed group by all),
j as (select coalesce(sc.id_ciudad, ec.id_ciudad) as id_ciudad, coalesce(sc.dia, ec.dia) as dia,
             coalesce(sc.n_stays, 0) as n_stays, coalesce(ec.n_events, 0) as n_events
      from sc full join ec on sc.id_ciudad = ec.id_ciudad and sc.dia = ec.dia)
select j.id_ciudad, k.nombre_ciudad, j.dia, j.n_stays, j.n_events
from j left join (select distinct on (id_ciudad) id_ciudad, nombre_ciudad from dw_ciudad) k on j.id_ciudad = k.id_ciudad
"""

OCCUPANCY_EVENT_CORRELATION_SQL = (
    "with o as (" + CITY_DAY_OCCUPANCY_SQL + """)
select id_ciudad, nombre_ciudad, count(*) as days,
       avg(n_stays::double) as mean_stays, avg(n_events::double) as mean_events,
       case when var_pop(n_stays::double) > 0 and var_pop(n_events::double) > 0
            then corr(n_stays::double, n_events::double) end as correlation
from o group by id_ciudad, nombre_ciudad
"""
)
