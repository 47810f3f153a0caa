"""Star-schema jobs: dimensions, facts, the full load, audits and merges.

Dimensions get serial ids from :func:`global_row_number` over their natural
keys, so numbering never gathers a dimension into one task. Facts take their
keys through left joins on natural keys; the dimension sides are small next
to the facts and are broadcast by Spark's size-checked planning.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reservia.functions.text import capitalize
from reservia.operators import quality
from reservia.operators.events import event_dimension_columns
from reservia.operators.lookup import orphans, resolve_fk
from reservia.operators.quality import ForeignKey
from reservia.operators.ranking import global_row_number
from reservia.plans import clean, events
from reservia.plans.cities import CITIES_SQL, dim_city
from reservia.session import materialize, scratch_dir
from reservia.sinks import replace_table
from reservia.sources.tables import read_table
from reservia.table_set import TableSet, commit, merge_rows, open_tables, stage, stage_buckets

log = logging.getLogger(__name__)

WAREHOUSE_TABLES = ["dw_ciudad", "dw_eventos", "dw_hoteles", "dw_clientes", "dw_reservas"]

PRIMARY_KEYS = {
    "dw_ciudad": "id_ciudad",
    "dw_eventos": "id_evento",
    "dw_hoteles": "id_hotel",
    "dw_clientes": "id_cliente",
    "dw_reservas": "id_reserva",
}

FOREIGN_KEYS = {
    "fk_eventos_ciudad": ForeignKey("dw_eventos", "id_evento", "id_ciudad", "dw_ciudad", "id_ciudad"),
    "fk_hoteles_ciudad": ForeignKey("dw_hoteles", "id_hotel", "id_ciudad", "dw_ciudad", "id_ciudad"),
    "fk_reservas_cliente": ForeignKey("dw_reservas", "id_reserva", "id_cliente", "dw_clientes", "id_cliente"),
    "fk_reservas_hotel": ForeignKey("dw_reservas", "id_reserva", "id_hotel", "dw_hoteles", "id_hotel"),
}

# Rules that are reported but do not stop a load.
NON_BLOCKING_RULES = ["unique_mail", "mail_at"]


# ---------------------------------------------------------------- dimensions


def hotels_from(cleaned: DataFrame, cities: DataFrame) -> DataFrame:
    """Hotel dimension: one row per (nombre_hotel, competencia) of the cleaned bookings."""
    rows = cleaned.where(F.col("nombre_hotel").isNotNull() & (F.col("nombre_hotel") != F.lit("")))
    hotels = rows.groupBy("nombre_hotel", "competencia").agg(
        F.max("valoracion").alias("valoracion"),
        F.max(F.when(F.trim("ciudad") != F.lit(""), capitalize(F.trim("ciudad")))).alias("_city"),
    )
    hotels = resolve_fk(
        hotels.withColumnRenamed("_city", "nombre_ciudad"), cities, ["nombre_ciudad"], "id_ciudad"
    )
    ranked = global_row_number(hotels, ["competencia", "nombre_hotel"], "id_hotel")
    return ranked.select(
        F.col("id_hotel").cast("int").alias("id_hotel"),
        "nombre_hotel",
        "competencia",
        F.col("valoracion").cast("double").alias("valoracion"),
        F.col("id_ciudad").cast("int").alias("id_ciudad"),
    )


def dim_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotels_from(clean.clean_bookings(spark, data_dir), dim_city(spark, data_dir))


def clients_from(cleaned: DataFrame) -> DataFrame:
    """Client dimension: one row per resolved client id, names and mail of its first booking."""
    firsts = cleaned.where(F.col("id_cliente_unico").isNotNull()).groupBy("id_cliente_unico").agg(
        F.min(F.struct("id_reserva", "nombre", "apellido", "mail")).alias("_f")
    )
    return firsts.select(
        F.col("id_cliente_unico").alias("id_cliente"),
        F.col("_f.nombre").alias("nombre"),
        F.col("_f.apellido").alias("apellido"),
        F.col("_f.mail").alias("mail"),
    )


def dim_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return clients_from(clean.clean_bookings(spark, data_dir))


def client_mail_problems(clients: DataFrame) -> DataFrame:
    """Clients whose mail is shared with another client or lacks '@' (problem, id_cliente, mail)."""
    shared = clients.where(F.col("mail").isNotNull()).groupBy("mail").agg(F.count(F.lit(1)).alias("_n"))
    dup = clients.join(shared.where(F.col("_n") > 1).select("mail"), "mail").select(
        F.lit("unique_mail").alias("problem"), "id_cliente", "mail"
    )
    no_at = clients.where(F.col("mail").isNotNull() & ~F.col("mail").contains("@")).select(
        F.lit("mail_at").alias("problem"), "id_cliente", "mail"
    )
    return dup.unionByName(no_at)


def client_mail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients of the client dimension whose mail is shared or lacks '@'."""
    return client_mail_problems(dim_clients(spark, data_dir))


def facts_from(cleaned: DataFrame, hotels: DataFrame) -> DataFrame:
    """Booking facts with warehouse hotel and client keys."""
    keyed = resolve_fk(cleaned, hotels, ["nombre_hotel", "competencia"], "id_hotel", "_hotel_key")
    return keyed.select(
        "id_reserva",
        "fecha_reserva",
        "inicio_estancia",
        "final_estancia",
        F.col("precio_noche").cast("double").alias("precio_noche"),
        F.col("id_cliente_unico").alias("id_cliente"),
        F.col("_hotel_key").cast("int").alias("id_hotel"),
    )


def fact_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    # The cleaned table feeds both the hotel dimension and the facts. The
    # dimension is written too, so its join with the facts is planned on its
    # true (small) size rather than on an estimate as large as the bookings.
    cleaned = materialize(clean.clean_bookings(spark, data_dir), "clean_bookings")
    hotels = materialize(hotels_from(cleaned, dim_city(spark, data_dir)), "hotel_dimension")
    return facts_from(cleaned, hotels)


class MissingKeys(RuntimeError):
    """Fact rows whose hotel or client key is in no dimension."""


def assert_fact_keys(facts: DataFrame, hotels: DataFrame, clients: DataFrame) -> None:
    """Log how many facts lack a key; raise :class:`MissingKeys` if a key is in no dimension."""
    lacking = facts.agg(F.count_if(F.col("id_hotel").isNull()), F.count_if(F.col("id_cliente").isNull())).first()
    log.info("%d booking facts have no hotel key, %d have no client key", *lacking)
    for key, dimension in (("id_hotel", hotels), ("id_cliente", clients)):
        unknown = orphans(facts, key, dimension, key).count()
        if unknown:
            raise MissingKeys(f"{unknown} booking facts have an {key} that is in no dimension row")


def run_fact_bookings(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the fact table (an earlier one is swapped out) after checking its keys against the dimensions."""
    cleaned = materialize(clean.clean_bookings(spark, data_dir), "clean_bookings")
    hotels = materialize(hotels_from(cleaned, dim_city(spark, data_dir)), "hotel_dimension")
    facts = materialize(facts_from(cleaned, hotels), "booking_facts")
    assert_fact_keys(facts, hotels, clients_from(cleaned))
    replace_table(facts, out_path)
    return spark.read.parquet(out_path)


def events_dimension_from(selected: DataFrame, cities: DataFrame) -> DataFrame:
    """Events dimension from the selected events stage table."""
    dim = selected.select(
        F.col("id_evento").cast("string").alias("source_id"),
        *event_dimension_columns(),
        capitalize(F.col("ciudad")).alias("nombre_ciudad"),
    )
    dim = resolve_fk(dim, cities, ["nombre_ciudad"], "id_ciudad")
    ranked = global_row_number(dim, ["source_id"], "id_evento")
    return ranked.select(
        F.col("id_evento").cast("int").alias("id_evento"),
        "source_id",
        "nombre_evento",
        "url_evento",
        "codigo_postal",
        "direccion",
        "horario",
        "fecha_inicio",
        "fecha_fin",
        "organizacion",
        F.col("id_ciudad").cast("int").alias("id_ciudad"),
    )


def dim_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events_dimension_from(events.select_weekend_events(spark, data_dir), dim_city(spark, data_dir))


# ---------------------------------------------------------------- full load


DIMENSIONS = ["dw_ciudad", "dw_hoteles", "dw_clientes", "dw_eventos"]


def write_dimension(spark: SparkSession, data_dir: str, table: str, out_path: str) -> DataFrame:
    """Write one of the ``DIMENSIONS`` to ``out_path``, replacing an earlier one; returns it re-read."""
    build = dict(zip(DIMENSIONS, (dim_city, dim_hotels, dim_clients, dim_events), strict=True))[table]
    replace_table(build(spark, data_dir), out_path)
    return spark.read.parquet(out_path)


def load_warehouse_into(spark: SparkSession, data_dir: str, out_dir: str, buckets: int = 64) -> DataFrame:
    """Clean, model and write the five warehouse tables under ``out_dir``; returns row counts.

    ``out_dir`` is a table set (``reservia.table_set``): all tables are staged,
    then one commit replaces those of an earlier load. Stage tables (cleaned
    bookings, listings, selected events) are re-read, so each feeds its
    dimensions without recomputation. Bookings are kept in ``buckets`` by id for
    later merges. Fact rows without a hotel or client key go to
    ``reservas_sin_clave`` instead of ``dw_reservas``. The staged tables are
    audited: if a blocking rule is broken, the load fails and nothing changes.
    """
    before = open_tables(spark, out_dir)
    staged: dict[str, dict[str, str]] = {}

    def write(df: DataFrame, name: str) -> DataFrame:
        staged[name] = stage(before, name, df)
        return TableSet(spark, before.root, folders=staged).read(name)

    cleaned = write(clean.clean_bookings(spark, data_dir), "stage_reservas")
    write(clean.extract_competitor_listings(spark, data_dir), "stage_competencia")
    selected = write(events.select_weekend_events(spark, data_dir), "stage_eventos")
    cities = write(dim_city(spark, data_dir), "dw_ciudad")
    write(events_dimension_from(selected, cities), "dw_eventos")
    hotels = write(hotels_from(cleaned, cities), "dw_hoteles")
    write(clients_from(cleaned), "dw_clientes")
    facts = facts_from(cleaned, hotels)
    keyed = F.col("id_hotel").isNotNull() & F.col("id_cliente").isNotNull()
    staged["dw_reservas"] = stage_buckets(before, "dw_reservas", facts.where(keyed), "id_reserva", buckets)
    write(facts.where(~keyed), "reservas_sin_clave")

    audit_staged(TableSet(spark, before.root, folders=staged))
    loaded = commit(before, staged, {"dw_reservas": buckets})
    counts = [
        loaded.read(t).select(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("rows"))
        for t in WAREHOUSE_TABLES + ["reservas_sin_clave"]
    ]
    return reduce(DataFrame.unionByName, counts)


def audit_staged(staged: TableSet) -> None:
    """Raise if the warehouse tables of ``staged`` break a blocking rule; log broken mail rules."""
    tables = {t: staged.read(t) for t in WAREHOUSE_TABLES}
    problems = client_mail_problems(tables["dw_clientes"]).count()
    if problems:
        log.warning("%d client rows break the mail rules", problems)
    quality.assert_rules_pass(audit_tables(tables), NON_BLOCKING_RULES)


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full load into a fresh folder under the session's checkpoint root; returns row counts."""
    return load_warehouse_into(spark, data_dir, scratch_dir(spark, "warehouse"))


# ---------------------------------------------------------------- audits


def warehouse_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, data_dir, t) for t in WAREHOUSE_TABLES}


def audit_tables(tables: dict[str, DataFrame]) -> DataFrame:
    pks = {f"pk_{t.removeprefix('dw_')}": (t, k) for t, k in PRIMARY_KEYS.items()}
    checks = {
        "mail_at": ("dw_clientes", ~F.col("mail").contains("@")),
        "valoracion_range": ("dw_hoteles", (F.col("valoracion") < 1) | (F.col("valoracion") > 5)),
        "precio_noche_min": ("dw_reservas", F.col("precio_noche") < 0),
    }
    return quality.constraint_audit(
        tables, pks, {"unique_mail": ("dw_clientes", "mail")}, checks, FOREIGN_KEYS
    )


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each declared key, uniqueness, check and reference rule of the warehouse."""
    return audit_tables(warehouse_tables(spark, data_dir))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-key values that are NULL or repeated, with row and distinct-row counts."""
    return quality.key_violations(warehouse_tables(spark, data_dir), PRIMARY_KEYS)


def fk_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse rows whose foreign key has no parent row."""
    return quality.fk_orphan_rows(warehouse_tables(spark, data_dir), list(FOREIGN_KEYS.values()))


# ---------------------------------------------------------------- booking table maintenance


def split_booking_conflicts(bookings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per id whose copies all agree, all rows of ids whose copies differ).

    Agreement is decided by one grouped aggregate: an id agrees when the
    smallest and largest of its whole rows are equal (NULL-safe).
    """
    cols = [c for c in bookings.columns if c != "id_reserva"]
    keyed = bookings.where(F.col("id_reserva").isNotNull())
    row = F.struct(*cols)
    per_id = keyed.groupBy("id_reserva").agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    agree = per_id.where(F.col("_lo").eqNullSafe(F.col("_hi")))
    single = agree.select("id_reserva", *[F.col(f"_lo.{c}").alias(c) for c in cols])
    conflict_ids = per_id.where(~F.col("_lo").eqNullSafe(F.col("_hi"))).select("id_reserva")
    conflicts = keyed.join(conflict_ids, "id_reserva").dropDuplicates()
    return single.select(*bookings.columns), conflicts.select(*bookings.columns)


def dedup_warehouse_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per booking id whose reloaded copies agree."""
    single, _ = split_booking_conflicts(read_table(spark, data_dir, "dw_reservas"))
    return single


def run_dedup_warehouse_bookings(
    spark: SparkSession, data_dir: str, out_path: str, conflicts_path: str
) -> DataFrame:
    """Write agreeing bookings to ``out_path`` and every version of conflicting ids to ``conflicts_path``."""
    single, conflicts = split_booking_conflicts(read_table(spark, data_dir, "dw_reservas"))
    replace_table(conflicts, conflicts_path)
    replace_table(single, out_path)
    return spark.read.parquet(out_path)


def merge_bookings(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert by id: every source row, plus target rows whose id is not in the source."""
    t = target.dropDuplicates()
    src_ids = source.select("id_reserva").where(F.col("id_reserva").isNotNull()).distinct()
    kept = t.join(src_ids, "id_reserva", "left_anti")
    cols = target.columns
    return source.select(*cols).unionByName(kept.select(*cols))


def merge_new_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse booking table after upserting the fact rows built from the raw feed."""
    target = read_table(spark, data_dir, "dw_reservas")
    return merge_bookings(target, fact_bookings(spark, data_dir).select(*target.columns))


def run_merge_into(spark: SparkSession, warehouse_dir: str, source: DataFrame) -> DataFrame:
    """Merge ``source``, one row per booking, into the booking table of a warehouse; returns the table.

    Only the buckets in which a booking changes are rewritten. A stop leaves
    the old table, and merging the same rows again changes nothing.
    """
    tables = open_tables(spark, warehouse_dir)
    merge = merge_rows(tables, "dw_reservas", source, "id_reserva")
    log.info("%d bookings added, %d updated", merge.added, merge.updated)
    if merge.added or merge.updated:
        tables = commit(tables, {"dw_reservas": merge.folders}, {"dw_reservas": merge.buckets})
    return tables.read("dw_reservas")


# ---------------------------------------------------------------- reference SQL
# Independent SQL statements of the dimension and fact jobs, for DuckDB.

_HOTELS = """
, hotel_rows as (
  select nombre_hotel, competencia, max(valoracion) as valoracion,
         max(case when trim(ciudad) <> '' then upper(substr(trim(ciudad), 1, 1)) || lower(substr(trim(ciudad), 2)) end) as c
  from clean where nombre_hotel is not null and nombre_hotel <> '' group by nombre_hotel, competencia),
hotels as (
  select cast(row_number() over (order by h.competencia, h.nombre_hotel) as int) as id_hotel, h.nombre_hotel,
         h.competencia, cast(h.valoracion as double) as valoracion, ci.id_ciudad
  from hotel_rows h left join cities ci on ci.nombre_ciudad = h.c)
"""

DIM_CITY_SQL = "with x as (select 1), " + CITIES_SQL + " select id_ciudad, nombre_ciudad from cities"

DIM_HOTELS_SQL = clean.CLEAN_SQL_BODY + ", " + CITIES_SQL + _HOTELS + " select * from hotels"

DIM_CLIENTS_SQL = clean.CLEAN_SQL_BODY + """
select id_cliente_unico as id_cliente, nombre, apellido, mail from clean where id_cliente_unico is not null
qualify row_number() over (partition by id_cliente_unico order by id_reserva, nombre, apellido, mail) = 1
"""

CLIENT_MAIL_PROBLEMS_SQL = clean.CLEAN_SQL_BODY + """
, clients as (select id_cliente_unico as id_cliente, nombre, apellido, mail from clean where id_cliente_unico is not null
  qualify row_number() over (partition by id_cliente_unico order by id_reserva, nombre, apellido, mail) = 1)
select 'unique_mail' as problem, id_cliente, mail from clients
where mail in (select mail from clients where mail is not null group by mail having count(*) > 1)
union all
select 'mail_at' as problem, id_cliente, mail from clients where mail is not null and not contains(mail, '@')
"""

FACT_BOOKINGS_SQL = clean.CLEAN_SQL_BODY + ", " + CITIES_SQL + _HOTELS + """
select c.id_reserva, c.fecha_reserva, c.inicio_estancia, c.final_estancia, cast(c.precio_noche as double) as precio_noche,
       c.id_cliente_unico as id_cliente, h.id_hotel
from clean c left join hotels h on h.nombre_hotel = c.nombre_hotel and h.competencia = c.competencia
"""

DIM_EVENTS_SQL = events.weekend_events_sql() + """
select cast(row_number() over (order by cast(s.id_evento as varchar)) as int) as id_evento,
       cast(s.id_evento as varchar) as source_id,
       upper(substr(s.nombre_evento, 1, 1)) || lower(substr(s.nombre_evento, 2)) as nombre_evento,
       s.url_evento, s.codigo_postal, s.direccion, s.horario, cast(s.fecha_inicio as date) as fecha_inicio,
       cast(s.fecha_fin as date) as fecha_fin, s.organizacion, ci.id_ciudad
from sel s left join cities ci on ci.nombre_ciudad = upper(substr(s.ciudad, 1, 1)) || lower(substr(s.ciudad, 2))
"""

CONSTRAINT_AUDIT_SQL = """
with pk as (
  select 'pk_ciudad' as rule, coalesce(sum(n) filter (where k is null or n > 1), 0) as v
  from (select id_ciudad as k, count(*) as n from dw_ciudad group by 1)
  union all select 'pk_eventos', coalesce(sum(n) filter (where k is null or n > 1), 0)
  from (select id_evento as k, count(*) as n from dw_eventos group by 1)
  union all select 'pk_hoteles', coalesce(sum(n) filter (where k is null or n > 1), 0)
  from (select id_hotel as k, count(*) as n from dw_hoteles group by 1)
  union all select 'pk_clientes', coalesce(sum(n) filter (where k is null or n > 1), 0)
  from (select id_cliente as k, count(*) as n from dw_clientes group by 1)
  union all select 'pk_reservas', coalesce(sum(n) filter (where k is null or n > 1), 0)
  from (select id_reserva as k, count(*) as n from dw_reservas group by 1)
  union all select 'unique_mail', coalesce(sum(n) filter (where n > 1), 0)
  from (select mail, count(*) as n from dw_clientes where mail is not null group by 1)
  union all select 'mail_at', count(*) from dw_clientes where mail is not null and not contains(mail, '@')
  union all select 'valoracion_range', count(*) from dw_hoteles where valoracion < 1 or valoracion > 5
  union all select 'precio_noche_min', count(*) from dw_reservas where precio_noche < 0
  union all select 'fk_eventos_ciudad', count(*) from dw_eventos
    where id_ciudad is not null and id_ciudad not in (select id_ciudad from dw_ciudad where id_ciudad is not null)
  union all select 'fk_hoteles_ciudad', count(*) from dw_hoteles
    where id_ciudad is not null and id_ciudad not in (select id_ciudad from dw_ciudad where id_ciudad is not null)
  union all select 'fk_reservas_cliente', count(*) from dw_reservas
    where id_cliente is not null and id_cliente not in (select id_cliente from dw_clientes where id_cliente is not null)
  union all select 'fk_reservas_hotel', count(*) from dw_reservas
    where id_hotel is not null and id_hotel not in (select id_hotel from dw_hoteles where id_hotel is not null))
select rule, cast(v as bigint) as violations from pk
"""


def _kv(table: str, key: str) -> str:
    return f"""
select '{table}' as table_name, cast({key} as varchar) as key_value, sum(c) as n, count(*) as distinct_rows
from (select *, count(*) as c from {table} group by all) group by {key}
having {key} is null or sum(c) > 1"""


KEY_VIOLATIONS_SQL = " union all ".join(_kv(t, k) for t, k in PRIMARY_KEYS.items())


def _orphan_sql(fk: ForeignKey) -> str:
    return f"""
select '{fk.table}' as table_name, cast({fk.row_key} as varchar) as row_key, '{fk.column}' as fk_column,
       cast({fk.column} as varchar) as fk_value
from {fk.table} where {fk.column} is not null
  and {fk.column} not in (select {fk.parent_key} from {fk.parent} where {fk.parent_key} is not null)"""


FK_ORPHANS_SQL = " union all ".join(_orphan_sql(fk) for fk in FOREIGN_KEYS.values())

DEDUP_WAREHOUSE_BOOKINGS_SQL = """
with d as (select distinct * from dw_reservas where id_reserva is not null),
ok as (select id_reserva from d group by id_reserva having count(*) = 1)
select d.* from d join ok using (id_reserva)
"""

MERGE_NEW_BOOKINGS_SQL = FACT_BOOKINGS_SQL.replace(
    "\nselect c.id_reserva,", "\n, src as (select c.id_reserva,", 1
).rstrip() + """)
select * from src
union all
select * from (select distinct * from dw_reservas) t
where t.id_reserva is null or t.id_reserva not in (select id_reserva from src where id_reserva is not null)
"""
