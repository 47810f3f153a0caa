"""Jobs over the raw booking feed (``reservas_brutas``).

Each job reads the feed from a data folder and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reservia.functions.dates import strict_date
from reservia.functions.exact import round_ratio
from reservia.functions.text import name_key as name_key_expr
from reservia.operators import cleaning, entities, quality
from reservia.operators.components import mail_components
from reservia.operators.dependencies import minimal_dependencies
from reservia.operators.history import row_versions
from reservia.sinks import replace_table
from reservia.sources.tables import read_table

RAW = "reservas_brutas"
DATE_COLUMNS = ["fecha_reserva", "inicio_estancia", "final_estancia"]
STAY_COLUMNS = ["inicio_estancia", "final_estancia"]


def raw_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW)


def latest_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.latest_version(raw_bookings(spark, data_dir), "id_reserva", "fecha_carga")


def own_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("competencia") == F.lit(False))


def competitor_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("competencia") == F.lit(True))


def usable_text(c: str):
    return F.col(c).isNotNull() & (F.col(c) != F.lit(""))


# ---------------------------------------------------------------- duplicates


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of the raw feed."""
    return cleaning.dedup_rows(raw_bookings(spark, data_dir))


def dup_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows, duplicate rows, distinct ids, ids carried by several distinct rows."""
    raw = raw_bookings(spark, data_dir)
    per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_row.groupBy("id_reserva").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_versions")
    )
    return per_id.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        (F.coalesce(F.sum("_rows"), F.lit(0)) - F.coalesce(F.sum("_versions"), F.lit(0))).cast("bigint").alias("duplicate_rows"),
        F.count("id_reserva").cast("bigint").alias("distinct_ids"),
        F.count_if(F.col("id_reserva").isNotNull() & (F.col("_versions") > 1)).cast("bigint").alias("repeated_ids"),
    )


def latest_booking_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest landed version of each booking."""
    return latest_bookings(spark, data_dir)


# ---------------------------------------------------------------- dates


def parse_booking_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three text dates as strict dates, one row per (id_reserva, fecha_carga)."""
    raw = raw_bookings(spark, data_dir).select("id_reserva", "fecha_carga", *DATE_COLUMNS)
    return cleaning.parse_dates(raw.dropDuplicates(["id_reserva", "fecha_carga"]), DATE_COLUMNS)


def constant_stay_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single valid stay start and end date of the feed; fails if a column holds two."""
    return cleaning.constant_values(raw_bookings(spark, data_dir), STAY_COLUMNS)


# ---------------------------------------------------------------- clients


def name_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (nombre, apellido) pairs with their lower-case ``first.last`` key."""
    pairs = raw_bookings(spark, data_dir).select("nombre", "apellido").distinct()
    return pairs.withColumn("nombre_apellido", name_key_expr("nombre", "apellido"))


def client_ids(raw: DataFrame) -> DataFrame:
    with_key = raw.select("id_reserva", "nombre", "apellido", name_key_expr("nombre", "apellido").alias("nombre_apellido"))
    return entities.client_surrogate_ids(with_key)


def client_surrogate_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate client id per name key, from first-appearance rank and initials."""
    return client_ids(raw_bookings(spark, data_dir))


def client_identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client ids grouped into people by shared mail addresses (transitively)."""
    raw = raw_bookings(spark, data_dir).select("id_cliente", "mail")
    return mail_components(raw, "id_cliente", "mail", max_mails=5)


# ---------------------------------------------------------------- hotels


def hotel_pairs(raw: DataFrame) -> DataFrame:
    """Own hotel names paired with raw ids by first-appearance rank (rank, nombre_hotel, id_hotel)."""
    own = own_rows(raw)
    names = entities.ordered_distinct(own.where(usable_text("nombre_hotel")), "nombre_hotel", "id_reserva")
    ids = entities.ordered_distinct(own, "id_hotel", "id_reserva")
    return entities.pair_by_rank(names, ids, "rank", "inner").select("rank", "nombre_hotel", "id_hotel")


def pair_hotel_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """n-th distinct own hotel name paired with the n-th distinct own raw id."""
    return hotel_pairs(raw_bookings(spark, data_dir))


def unpaired_hotel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: own hotel names and raw ids left without a partner by the rank pairing."""
    own = own_rows(raw_bookings(spark, data_dir))
    names = entities.ordered_distinct(own.where(usable_text("nombre_hotel")), "nombre_hotel", "id_reserva")
    ids = entities.ordered_distinct(own, "id_hotel", "id_reserva")
    return entities.unpaired_counts(names, ids, "nombre_hotel", "id_hotel")


def hotel_ratings(latest: DataFrame) -> DataFrame:
    """Per own hotel name: mean stars to one decimal (exact, halves away from zero), n stars."""
    own = own_rows(latest).where(usable_text("nombre_hotel"))
    sums = own.groupBy("nombre_hotel").agg(
        F.sum("estrellas").alias("_s"), F.count("estrellas").alias("n")
    )
    return sums.select("nombre_hotel", round_ratio("_s", "n", 1).alias("valoracion"), "n")


def hotel_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotel_ratings(latest_bookings(spark, data_dir))


def hotel_main_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent raw id of each own hotel name, with its share of the hotel's rows."""
    own = own_rows(latest_bookings(spark, data_dir)).where(
        usable_text("nombre_hotel") & F.col("id_hotel").isNotNull()
    )
    modes = cleaning.mode_rows(own, "nombre_hotel", "id_hotel")
    return modes.select(
        "nombre_hotel",
        F.col("id_hotel").cast("bigint").alias("id_hotel"),
        F.col("n").cast("bigint").alias("n"),
        F.col("total").cast("bigint").alias("total"),
        (F.col("n") / F.col("total")).cast("double").alias("share"),
    )


# ---------------------------------------------------------------- prices


def imputed_prices(latest: DataFrame) -> DataFrame:
    """Own bookings with NULL prices filled from their (hotel, booking date) mean."""
    own = own_rows(latest).withColumn("_fecha", strict_date("fecha_reserva"))
    return cleaning.impute_group_mean(
        own, "precio_noche", ["nombre_hotel", "_fecha"], 2, require_non_null=["_fecha"], flag="imputed"
    )


def impute_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return imputed_prices(latest_bookings(spark, data_dir)).select("id_reserva", "precio_noche", "imputed")


# ---------------------------------------------------------------- dependencies


def fd_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers mapping to several names and names mapping to several identifiers."""
    raw = raw_bookings(spark, data_dir).withColumn("_key", name_key_expr("nombre", "apellido"))
    own = own_rows(raw)
    checks = [
        entities.many_to_one_violations(raw, F.col("id_cliente"), F.col("_key"), "names_per_client_id"),
        entities.many_to_one_violations(raw, F.col("_key"), F.col("id_cliente"), "client_ids_per_name"),
        entities.many_to_one_violations(own, F.col("id_hotel"), F.col("nombre_hotel"), "names_per_hotel_id"),
        entities.many_to_one_violations(own, F.col("nombre_hotel"), F.col("id_hotel"), "hotel_ids_per_name"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def _cardinality_measures() -> dict:
    key = name_key_expr("nombre", "apellido")
    own = F.col("competencia") == F.lit(False)
    comp = F.col("competencia") == F.lit(True)
    return {
        "client_ids": F.col("id_cliente"),
        "mails": F.col("mail"),
        "name_keys": key,
        "id_name_pairs": entities.pair_if(F.lit(True), F.col("id_cliente"), key),
        "own_hotel_names": F.when(own & (F.col("nombre_hotel") != F.lit("")), F.col("nombre_hotel")),
        "own_hotel_ids": F.when(own, F.col("id_hotel")),
        "competitor_hotel_ids": F.when(comp, F.col("id_hotel")),
    }


def cardinality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct counts of client ids, mails, name keys, id-name pairs and hotel names and ids."""
    return entities.distinct_counts(raw_bookings(spark, data_dir), _cardinality_measures())


def approx_cardinality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimates (1.5% relative standard deviation, so 5% is beyond 3 deviations) of the cardinality report."""
    return entities.distinct_counts(raw_bookings(spark, data_dir), _cardinality_measures(), approx_rsd=0.015)


# ---------------------------------------------------------------- validity


def quarantine_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(valid raw rows, unchanged; invalid raw rows with their reasons)."""
    return quality.split_valid(raw_bookings(spark, data_dir), quality.booking_reasons(DATE_COLUMNS))


def quarantine_bad_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows breaking validity rules, each with its sorted reasons."""
    _, bad = quarantine_split(spark, data_dir)
    return bad.select("id_reserva", "fecha_carga", "reasons")


def write_quarantine(spark: SparkSession, data_dir: str, valid_path: str, quarantine_path: str) -> None:
    """Write the valid raw rows and, apart from them, the invalid ones with their reasons.

    Both tables replace those of an earlier run.
    """
    valid, bad = quarantine_split(spark, data_dir)
    replace_table(bad, quarantine_path)
    replace_table(valid, valid_path)


# ---------------------------------------------------------------- history and structure


def booking_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each booking, with the time it was valid and what changed."""
    return row_versions(raw_bookings(spark, data_dir), "id_reserva", "fecha_carga")


def find_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of the raw feed determine which others, by up to three together."""
    return minimal_dependencies(raw_bookings(spark, data_dir))


# ---------------------------------------------------------------- reference SQL
# Independent SQL statements of the same jobs, for DuckDB over the same tables.


def strict_date_sql(c: str) -> str:
    """SQL text of the strict yyyy-MM-dd date parse."""
    return f"(case when regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') then try_cast({c} as date) end)"


LATEST_SQL = """
latest as (select * from reservas_brutas
           qualify row_number() over (partition by id_reserva order by fecha_carga desc) = 1)
"""

DEDUP_ROWS_SQL = "select distinct * from reservas_brutas"

LATEST_BOOKING_VERSION_SQL = "with " + LATEST_SQL + " select * from latest"

DUP_ROW_COUNT_SQL = """
with d as (select *, count(*) as c from reservas_brutas group by all),
i as (select id_reserva, count(*) as v from d group by id_reserva)
select (select sum(c) from d) as rows, (select count(*) from d) as distinct_rows,
       (select sum(c) - count(*) from d) as duplicate_rows,
       (select count(id_reserva) from i) as distinct_ids,
       (select count(*) from i where id_reserva is not null and v > 1) as repeated_ids
"""

PARSE_BOOKING_DATES_SQL = f"""
select distinct id_reserva, fecha_carga, {strict_date_sql('fecha_reserva')} as fecha_reserva,
       {strict_date_sql('inicio_estancia')} as inicio_estancia, {strict_date_sql('final_estancia')} as final_estancia
from reservas_brutas
"""

CONSTANT_STAY_DATES_SQL = f"""
select max({strict_date_sql('inicio_estancia')}) as inicio_estancia,
       max({strict_date_sql('final_estancia')}) as final_estancia
from reservas_brutas
"""

NAME_KEY_SQL = """
select distinct nombre, apellido, lower(nombre) || '.' || lower(apellido) as nombre_apellido from reservas_brutas
"""

CLIENT_SURROGATE_ID_SQL = """
with k as (select id_reserva, nombre, apellido, lower(nombre) || '.' || lower(apellido) as key
           from reservas_brutas where nombre is not null and apellido is not null),
f as (select key, nombre, apellido, id_reserva from k
      qualify row_number() over (partition by key order by id_reserva, nombre, apellido) = 1),
r as (select key, nombre, apellido, row_number() over (order by id_reserva, key) - 1 as n from f)
select key as nombre_apellido, n,
       'C' || cast(n as varchar) || coalesce(substr(lower(nombre), 1, 1), '') || coalesce(substr(lower(apellido), 1, 1), '')
       as id_cliente_unico
from r
"""

PAIR_HOTEL_IDS_SQL = """
with own as (select * from reservas_brutas where competencia = false),
n as (select nombre_hotel, row_number() over (order by min(id_reserva), nombre_hotel) as rank
      from own where nombre_hotel is not null and nombre_hotel <> '' group by nombre_hotel),
i as (select id_hotel, row_number() over (order by min(id_reserva), id_hotel) as rank
      from own where id_hotel is not null group by id_hotel)
select rank, nombre_hotel, id_hotel from n join i using (rank)
"""

HOTEL_RATING_SQL = "with " + LATEST_SQL + """
, s as (select nombre_hotel, sum(estrellas) as s, count(estrellas) as n from latest
        where competencia = false and nombre_hotel is not null and nombre_hotel <> '' group by nombre_hotel)
select nombre_hotel, case when n > 0 then ((20 * s + n) // (2 * n)) / 10.0 end as valoracion, n from s
"""

IMPUTE_PRICE_SQL = "with " + LATEST_SQL + f"""
, o as (select *, {strict_date_sql('fecha_reserva')} as d from latest where competencia = false),
m as (select nombre_hotel, d, sum(cast(round(precio_noche * 100) as bigint)) as s, count(precio_noche) as n
      from o group by nombre_hotel, d)
select o.id_reserva,
       case when o.precio_noche is not null then cast(o.precio_noche as decimal(16,4))
            when o.d is not null and m.n > 0
            then cast(sign(m.s) * ((2 * abs(m.s) + m.n) // (2 * m.n)) / 100.0 as decimal(16,4)) end as precio_noche,
       o.precio_noche is null and o.d is not null and coalesce(m.n, 0) > 0 as imputed
from o left join m on o.nombre_hotel is not distinct from m.nombre_hotel and o.d is not distinct from m.d
"""


def _fd_sql(check: str, left: str, right: str, where: str) -> str:
    return f"""
select '{check}' as "check", cast({left} as varchar) as value, count(distinct {right}) as n from r
where {where} and {left} is not null and cast({left} as varchar) <> '' and {right} is not null and cast({right} as varchar) <> ''
group by {left} having count(distinct {right}) > 1"""


FD_VIOLATIONS_SQL = (
    "with r as (select *, lower(nombre) || '.' || lower(apellido) as k from reservas_brutas)"
    + _fd_sql("names_per_client_id", "id_cliente", "k", "true")
    + " union all " + _fd_sql("client_ids_per_name", "k", "id_cliente", "true")
    + " union all " + _fd_sql("names_per_hotel_id", "id_hotel", "nombre_hotel", "competencia = false")
    + " union all " + _fd_sql("hotel_ids_per_name", "nombre_hotel", "id_hotel", "competencia = false")
)

CARDINALITY_REPORT_SQL = """
with r as (select *, lower(nombre) || '.' || lower(apellido) as k from reservas_brutas)
select count(distinct id_cliente) as client_ids, count(distinct mail) as mails, count(distinct k) as name_keys,
       count(distinct case when id_cliente is not null and k is not null then id_cliente || chr(1) || k end) as id_name_pairs,
       count(distinct nombre_hotel) filter (where competencia = false and nombre_hotel <> '') as own_hotel_names,
       count(distinct id_hotel) filter (where competencia = false) as own_hotel_ids,
       count(distinct id_hotel) filter (where competencia = true) as competitor_hotel_ids
from r
"""

HOTEL_MAIN_ID_SQL = "with " + LATEST_SQL + """
, c as (select nombre_hotel, id_hotel, count(*) as n from latest
        where competencia = false and nombre_hotel is not null and nombre_hotel <> '' and id_hotel is not null
        group by nombre_hotel, id_hotel),
t as (select nombre_hotel, sum(n) as total from c group by nombre_hotel)
select c.nombre_hotel, c.id_hotel, c.n, t.total, c.n / t.total as share
from c join t using (nombre_hotel)
qualify row_number() over (partition by c.nombre_hotel order by c.n desc, c.id_hotel) = 1
"""

QUARANTINE_BAD_BOOKINGS_SQL = f"""
with r as (select id_reserva, fecha_carga, list_sort(list_distinct(list_filter([
    case when fecha_reserva is not null and {strict_date_sql('fecha_reserva')} is null then 'fecha_reserva' end,
    case when inicio_estancia is not null and {strict_date_sql('inicio_estancia')} is null then 'inicio_estancia' end,
    case when final_estancia is not null and {strict_date_sql('final_estancia')} is null then 'final_estancia' end,
    case when mail is null or not contains(mail, '@') then 'mail' end,
    case when precio_noche < 0 then 'precio_noche' end,
    case when {strict_date_sql('final_estancia')} < {strict_date_sql('inicio_estancia')} then 'estancia' end,
    case when competencia is null then 'competencia' end], lambda x: x is not null))) as reasons
  from reservas_brutas)
select id_reserva, fecha_carga, reasons from r where len(reasons) > 0
"""

_VERSION_COLUMNS = [
    "apellido", "ciudad", "competencia", "estrellas", "fecha_reserva", "final_estancia", "id_cliente", "id_hotel",
    "inicio_estancia", "mail", "nombre", "nombre_hotel", "precio_noche",
]

BOOKING_HISTORY_SQL = f"""
with d as (select * from reservas_brutas qualify row_number() over (partition by id_reserva, fecha_carga) = 1)
select *, row_number() over w as version, lead(fecha_carga) over w as valid_to,
  case when row_number() over w = 1 then [] else list_filter([{", ".join(
      f"case when {c} is distinct from lag({c}) over w then '{c}' end" for c in _VERSION_COLUMNS
  )}], lambda x: x is not null) end as changed
from d window w as (partition by id_reserva order by fecha_carga)
"""
