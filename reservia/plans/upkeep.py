"""Changes to an existing warehouse: loading a batch of bookings and removing a city."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reservia.functions.text import capitalize, name_key
from reservia.operators import quality
from reservia.operators.ranking import global_row_number
from reservia.plans import clean, raw_feed
from reservia.plans.warehouse import (
    NON_BLOCKING_RULES,
    PRIMARY_KEYS,
    WAREHOUSE_TABLES,
    audit_tables,
    warehouse_tables,
)
from reservia.session import materialize
from reservia.table_set import commit, merge_rows, open_tables, stage, stage_buckets


def hotel_keys(batch: DataFrame, hotels: DataFrame) -> DataFrame:
    """Id of each hotel named in ``batch``: the known one, else a new one above all known ids."""
    known = hotels.groupBy("nombre_hotel", "competencia").agg(F.min("id_hotel").alias("known"))
    named = batch.where(F.col("nombre_hotel") != "").select("nombre_hotel", "competencia").distinct()
    named = materialize(named.join(known, ["nombre_hotel", "competencia"], "left"), "batch-hotels")
    last = hotels.agg(F.coalesce(F.max("id_hotel"), F.lit(0))).first()[0]
    new = global_row_number(named.where("known is null"), ["competencia", "nombre_hotel"], "n").select(
        "nombre_hotel", "competencia", (F.col("n") + last).cast("int").alias("id_hotel"), F.lit(True).alias("hotel_nuevo")
    )
    old = named.where("known is not null").select("nombre_hotel", "competencia", "known", F.lit(False))
    return new.union(old)


def client_keys(surrogates: DataFrame, batch: DataFrame, clients: DataFrame) -> DataFrame:
    """Id of each client named in ``batch``: the known one, else a new one numbered on from the known.

    ``surrogates`` gives the order and the initials of new clients.
    """
    known = clients.groupBy(name_key("nombre", "apellido").alias("nombre_apellido")).agg(
        F.min("id_cliente").alias("known")
    )
    named = surrogates.join(batch.select("nombre_apellido").distinct(), "nombre_apellido", "left_semi")
    named = materialize(named.join(known, "nombre_apellido", "left"), "batch-clients")
    number = F.nullif(F.regexp_extract("id_cliente", "^C([0-9]+)", 1), F.lit("")).cast("long")
    last = clients.agg(F.coalesce(F.max(number), F.lit(-1))).first()[0]
    initials = F.expr("substring(id_cliente_unico, length(cast(n as string)) + 2)")
    new = global_row_number(named.where("known is null"), ["n"], "place").select(
        "nombre_apellido",
        F.concat(F.lit("C"), (F.col("place") + last).cast("string"), initials).alias("id_cliente"),
        F.lit(True).alias("cliente_nuevo"),
    )
    return new.union(named.where("known is not null").select("nombre_apellido", "known", F.lit(False)))


def with_warehouse_keys(batch: DataFrame, surrogates: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Cleaned bookings with the hotel and client ids that they have or get in a warehouse.

    ``hotel_nuevo`` and ``cliente_nuevo`` tell whether that id is new there.
    """
    hotels = materialize(hotel_keys(batch, tables["dw_hoteles"]), "hotel-keys")
    clients = materialize(client_keys(surrogates, batch, tables["dw_clientes"]), "client-keys")
    keyed = batch.drop("id_hotel", "id_cliente").join(hotels, ["nombre_hotel", "competencia"], "left")
    return keyed.join(clients, "nombre_apellido", "left").withColumns({
        "precio_noche": F.col("precio_noche").cast("double"),
        "hotel_nuevo": F.coalesce("hotel_nuevo", F.lit(False)),
        "cliente_nuevo": F.coalesce("cliente_nuevo", F.lit(False)),
    })


def _keyed_batch(spark: SparkSession, data_dir: str, tables: dict[str, DataFrame]) -> DataFrame:
    batch = materialize(clean.clean_bookings(spark, data_dir), "booking-batch")
    return with_warehouse_keys(batch, raw_feed.client_surrogate_id(spark, data_dir), tables)


def load_booking_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned bookings as rows of the existing warehouse, with the keys they have or get there."""
    return _keyed_batch(spark, data_dir, warehouse_tables(spark, data_dir)).select(
        "id_reserva", "fecha_reserva", "inicio_estancia", "final_estancia", "precio_noche",
        "id_cliente", "id_hotel", "hotel_nuevo", "cliente_nuevo",
    )


def new_cities(batch: DataFrame, cities: DataFrame) -> DataFrame:
    """Rows for the cities of ``batch`` that ``cities`` lacks, numbered on from the known ones."""
    city = F.lower(F.trim("ciudad"))
    known = cities.select(F.lower(F.trim("nombre_ciudad")).alias("city"))
    named = batch.where(city != "").select(city.alias("city")).distinct().join(known, "city", "left_anti")
    last = cities.agg(F.coalesce(F.max("id_ciudad"), F.lit(0))).first()[0]
    return global_row_number(named, ["city"], "n").select(
        (F.col("n") + last).cast("int").alias("id_ciudad"), capitalize("city").alias("nombre_ciudad")
    )


def run_load_booking_batch(spark: SparkSession, data_dir: str, warehouse_dir: str) -> dict[str, int]:
    """Load the bookings of ``data_dir`` into the tables under ``warehouse_dir``; returns the rows added to each.

    New cities, hotels and clients are appended, and bookings replace those with
    the same id. All tables change in one commit, at the end: a load that is
    refused because an added row breaks a rule, or that stops on the way, leaves
    them as they were. Loading the same bookings again changes nothing.
    """
    before = open_tables(spark, warehouse_dir)
    tables = {t: before.read(t) for t in WAREHOUSE_TABLES}
    rows = materialize(_keyed_batch(spark, data_dir, tables), "keyed-batch")
    added = {"dw_ciudad": materialize(new_cities(rows, tables["dw_ciudad"]), "new-cities")}
    cities = tables["dw_ciudad"].unionByName(added["dw_ciudad"])
    by_name = cities.groupBy(F.lower(F.trim("nombre_ciudad")).alias("city")).agg(F.min("id_ciudad").alias("id_ciudad"))
    hotels = rows.where("hotel_nuevo").groupBy("id_hotel", "nombre_hotel", "competencia").agg(
        F.max("valoracion").cast("double").alias("valoracion"), F.max(F.lower(F.trim("ciudad"))).alias("city")
    )
    added["dw_hoteles"] = hotels.join(by_name, "city", "left").drop("city")
    first = F.min(F.struct("id_reserva", "nombre", "apellido", "mail")).alias("first")
    added["dw_clientes"] = rows.where("cliente_nuevo").groupBy("id_cliente").agg(first).select(
        "id_cliente", "first.nombre", "first.apellido", "first.mail"
    )
    added["dw_reservas"] = rows.select(*tables["dw_reservas"].columns)

    after = {t: tables[t].unionByName(added[t]) for t in ("dw_ciudad", "dw_hoteles", "dw_clientes")}
    none = {t: tables[t].limit(0) for t in WAREHOUSE_TABLES}
    parents = {**none, **added, "dw_ciudad": after["dw_ciudad"], "dw_reservas": none["dw_reservas"]}
    quality.assert_rules_pass(audit_tables(parents), NON_BLOCKING_RULES)
    # Here the parents' own rules don't matter: the rows from before may break them.
    facts = {**none, **after, "dw_reservas": added["dw_reservas"]}
    old_rules = ["pk_ciudad", "pk_hoteles", "pk_clientes", "valoracion_range", "fk_hoteles_ciudad"]
    quality.assert_rules_pass(audit_tables(facts), [*NON_BLOCKING_RULES, *old_rules])

    merge = merge_rows(before, "dw_reservas", added["dw_reservas"], "id_reserva")
    counts = {t: added[t].count() for t in after} | {"dw_reservas": merge.added}
    changed = {t: stage(before, t, df) for t, df in after.items() if counts[t]}
    buckets = {}
    if merge.added or merge.updated:
        changed["dw_reservas"], buckets["dw_reservas"] = merge.folders, merge.buckets
    if changed:
        commit(before, changed, buckets)
    return counts


def mark_city(tables: dict[str, DataFrame], city: str) -> dict[str, DataFrame]:
    """The warehouse tables with a column ``deleted``: whether a row goes when ``city`` does.

    With a city go its events and hotels, and with a hotel its bookings. Names
    are compared without outer spaces and case.
    """

    def mark(table: str, parent: DataFrame, key: str) -> DataFrame:
        gone = parent.where("deleted").select(key, F.lit(True).alias("gone")).distinct()
        marked = tables[table].join(gone, key, "left").withColumn("deleted", F.coalesce("gone", F.lit(False)))
        return marked.select(*tables[table].columns, "deleted")

    same = F.lower(F.trim("nombre_ciudad")) == F.lower(F.trim(F.lit(city)))
    cities = tables["dw_ciudad"].withColumn("deleted", F.coalesce(same, F.lit(False)))
    hotels = mark("dw_hoteles", cities, "id_ciudad")
    return {
        "dw_ciudad": cities,
        "dw_eventos": mark("dw_eventos", cities, "id_ciudad"),
        "dw_hoteles": hotels,
        "dw_clientes": tables["dw_clientes"].withColumn("deleted", F.lit(False)),
        "dw_reservas": mark("dw_reservas", hotels, "id_hotel"),
    }


def delete_city(spark: SparkSession, data_dir: str, city: str = "Valdoria") -> DataFrame:
    """How many rows each warehouse table loses and keeps when ``city`` is removed."""
    counts = [
        rows.agg(F.count_if("deleted").alias("deleted"), F.count_if(~F.col("deleted")).alias("remaining")).select(
            F.lit(table.removeprefix("dw_")).alias("tabla"), "deleted", "remaining"
        )
        for table, rows in mark_city(warehouse_tables(spark, data_dir), city).items()
    ]
    return reduce(DataFrame.union, counts)


def run_delete_city(spark: SparkSession, warehouse_dir: str, city: str) -> None:
    """Remove ``city`` and all that depends on it from the warehouse under ``warehouse_dir``, in one commit."""
    before = open_tables(spark, warehouse_dir)
    marked = mark_city({t: before.read(t) for t in WAREHOUSE_TABLES}, city)
    changed = {}
    for table, rows in marked.items():
        kept = rows.where(~F.col("deleted")).drop("deleted")
        if rows.where("deleted").isEmpty():
            continue
        if table in before.buckets:
            changed[table] = stage_buckets(before, table, kept, PRIMARY_KEYS[table], before.buckets[table])
        else:
            changed[table] = stage(before, table, kept)
    if changed:
        commit(before, changed, {t: n for t, n in before.buckets.items() if t in changed})


# ---------------------------------------------------------------- reference SQL

LOAD_BOOKING_BATCH_SQL = clean.CLEAN_SQL_BODY + """
, hk as (select nombre_hotel, competencia, min(id_hotel) as id from dw_hoteles group by all),
hn as (select nombre_hotel, competencia, (select coalesce(max(id_hotel), 0) from dw_hoteles)
         + row_number() over (order by competencia, nombre_hotel) as id
       from (select distinct nombre_hotel, competencia from clean where nombre_hotel <> '') c
       where not exists (from hk where hk.nombre_hotel = c.nombre_hotel and hk.competencia = c.competencia)),
ck as (select lower(nombre) || '.' || lower(apellido) as k, min(id_cliente) as id from dw_clientes group by all),
f as (select lower(nombre) || '.' || lower(apellido) as k, id_reserva, nombre, apellido from reservas_brutas
      where k is not null qualify row_number() over (partition by k order by id_reserva, nombre, apellido) = 1),
cn as (select k, 'C' || (row_number() over (order by id_reserva, k)
         + (select coalesce(max(try_cast(regexp_extract(id_cliente, '^C([0-9]+)', 1) as bigint)), -1) from dw_clientes))
         || substr(lower(nombre), 1, 1) || substr(lower(apellido), 1, 1) as id
       from f where k in (select nombre_apellido from clean) and k not in (select k from ck where k is not null))
select c.id_reserva, c.fecha_reserva, c.inicio_estancia, c.final_estancia, cast(c.precio_noche as double) as precio_noche,
       coalesce(ck.id, cn.id) as id_cliente, cast(coalesce(hk.id, hn.id) as int) as id_hotel,
       hn.id is not null as hotel_nuevo, cn.id is not null as cliente_nuevo
from clean c left join hk on hk.nombre_hotel = c.nombre_hotel and hk.competencia = c.competencia and c.nombre_hotel <> ''
left join hn on hn.nombre_hotel = c.nombre_hotel and hn.competencia = c.competencia
left join ck on ck.k = c.nombre_apellido left join cn on cn.k = c.nombre_apellido
"""

DELETE_CITY_SQL = """
with c as (select id_ciudad from dw_ciudad where lower(trim(nombre_ciudad)) = 'valdoria'),
h as (select id_hotel from dw_hoteles where id_ciudad in (from c)),
n as (select 'ciudad' as tabla, count(*) filter (id_ciudad in (from c)) as deleted, count(*) as n from dw_ciudad
      union all select 'eventos', count(*) filter (id_ciudad in (from c)), count(*) from dw_eventos
      union all select 'hoteles', count(*) filter (id_ciudad in (from c)), count(*) from dw_hoteles
      union all select 'clientes', 0, count(*) from dw_clientes
      union all select 'reservas', count(*) filter (id_hotel in (from h)), count(*) from dw_reservas)
select tabla, deleted, n - deleted as remaining from n
"""
