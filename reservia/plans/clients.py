"""Jobs about clients: text keys, clients shared by both sides, and records of one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reservia.functions.keys import join_key, split_key
from reservia.functions.text import name_key
from reservia.plans.raw_feed import raw_bookings
from reservia.session import scratch_dir
from reservia.sinks import write_table
from reservia.sources.tables import read_table


def client_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text key for each pair of client id and name, what it splits back into, and its bookings."""
    keyed = raw_bookings(spark, data_dir).select(
        join_key(F.col("id_cliente"), name_key("nombre", "apellido")).alias("clave"), "id_reserva"
    )
    counted = keyed.groupBy("clave").agg(F.count_distinct("id_reserva").alias("n_reservas"))
    id_cliente, nombre_apellido = split_key(F.col("clave"))
    return counted.select(
        "clave", id_cliente.alias("id_cliente"), nombre_apellido.alias("nombre_apellido"), "n_reservas"
    )


# ---------------------------------------------------------------- clients of both sides


def daily_client_sketches(bookings: DataFrame, hotels: DataFrame, precision: int = 14) -> DataFrame:
    """One theta sketch of the clients for each booking date and side (``competencia``).

    Sketches of several days can be united, so counts for any period follow
    without the bookings. One takes up to ``8 * 2**precision`` bytes, and its
    estimates are off by about ``2**(-precision / 2)``: 0.8 % by default.
    """
    known = bookings.where(F.col("fecha_reserva").isNotNull() & F.col("id_cliente").isNotNull())
    sided = known.join(hotels.select("id_hotel", "competencia"), "id_hotel")
    return sided.groupBy("fecha_reserva", "competencia").agg(
        F.theta_sketch_agg("id_cliente", precision).alias("clients")
    )


def shared_clients(sketches: DataFrame, periods: tuple[int, ...] = (7, 30), precision: int = 14) -> DataFrame:
    """Clients of own hotels, of competitors and of both in the days up to each booking date.

    ``sketches`` come from :func:`daily_client_sketches`. The three counts are estimates.
    """
    ends = sketches.select(F.col("fecha_reserva").alias("hasta")).distinct()
    spread = sketches.withColumn("dias", F.explode(F.lit(list(periods)))).withColumn(
        "hasta", F.explode(F.sequence("fecha_reserva", F.expr("date_add(fecha_reserva, dias - 1)")))
    )
    own = F.when(~F.col("competencia"), F.col("clients"))
    theirs = F.when(F.col("competencia"), F.col("clients"))
    united = spread.join(ends, "hasta").groupBy("hasta", "dias").agg(
        F.theta_union_agg(own, precision).alias("own"), F.theta_union_agg(theirs, precision).alias("theirs")
    )

    def estimate(sketch: Column) -> Column:
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")

    return united.select(
        "hasta", "dias", estimate(F.col("own")).alias("own_clients"), estimate(F.col("theirs")).alias("competitor_clients"),
        estimate(F.theta_intersection("own", "theirs")).alias("shared_clients"),
    )


def run_daily_client_sketches(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Store the daily summaries at ``out_path`` and return them re-read."""
    bookings, hotels = read_table(spark, data_dir, "dw_reservas"), read_table(spark, data_dir, "dw_hoteles")
    write_table(daily_client_sketches(bookings, hotels), out_path)
    return spark.read.parquet(out_path)


def client_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients that own and competitor hotels share in the week and month up to each booking date."""
    return shared_clients(run_daily_client_sketches(spark, data_dir, scratch_dir(spark, "client-sketches")))


# ---------------------------------------------------------------- reference SQL

CLIENT_KEYS_SQL = r"""
with p as (select id_cliente as a, lower(nombre) || '.' || lower(apellido) as b, count(distinct id_reserva) as n
           from reservas_brutas group by all)
select coalesce(replace(replace(a, '\', '\\'), '|', '\|'), '\N') || '|'
         || coalesce(replace(replace(b, '\', '\\'), '|', '\|'), '\N') as clave,
       a as id_cliente, b as nombre_apellido, n as n_reservas
from p
"""
