"""The cities of the warehouse, and the city that an event's locality names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reservia.functions.text import capitalize, first_word
from reservia.operators.ranking import global_row_number
from reservia.plans import clean, raw_feed

#: City of events without a locality.
DEFAULT_CITY = "MADRID"


def cities_from(raw: DataFrame, pages: DataFrame) -> DataFrame:
    """City dimension from own booking cities and listing cities (case-insensitive, capitalised)."""
    names = (
        raw_feed.own_rows(raw).select(F.trim("ciudad").alias("c"))
        .unionByName(pages.select(F.trim("ciudad").alias("c")))
        .where(F.col("c").isNotNull() & (F.col("c") != F.lit("")))
        .select(capitalize(F.col("c")).alias("nombre_ciudad"))
        .distinct()
    )
    ranked = global_row_number(names, ["nombre_ciudad"], "id_ciudad")
    return ranked.select(F.col("id_ciudad").cast("int").alias("id_ciudad"), "nombre_ciudad")


def dim_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return cities_from(raw_feed.raw_bookings(spark, data_dir), clean.listing_pages(spark, data_dir))


def event_cities(localities: DataFrame, cities: DataFrame) -> DataFrame:
    """The city of each distinct ``locality``, spelt as there.

    It is the longest beginning of the locality that ends with a word and is the
    name of a known city, ignoring case; else the first word. NULL and blank
    localities have no row.
    """
    named = localities.select("locality").where(F.trim("locality") != "").distinct()
    # Cut behind each word: every beginning of the list, joined, is one of the text.
    parts = F.split(F.trim("locality"), r"(?U)(?<=\w)(?!\w)")
    starts = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), ""))
    known = cities.select(F.lower("nombre_ciudad").alias("known")).distinct()
    found = named.select("locality", F.explode(starts).alias("start")).join(known, F.lower("start") == F.col("known"))
    longest = found.groupBy("locality").agg(F.max_by("start", F.length("start")).alias("city"))
    return named.join(longest, "locality", "left").select(
        "locality", F.coalesce("city", first_word("locality")).alias("ciudad")
    )


def with_event_city(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Add ``ciudad`` for the ``locality`` of each event; ``DEFAULT_CITY`` where it is NULL or blank."""
    placed = events.join(event_cities(events, cities), "locality", "left")
    return placed.withColumn("ciudad", F.coalesce("ciudad", F.lit(DEFAULT_CITY)))


# ---------------------------------------------------------------- reference SQL

CITIES_SQL = """
city_names as (select trim(ciudad) as c from reservas_brutas where competencia = false
                 union all select trim(ciudad) from paginas_competencia),
cities as (select cast(row_number() over (order by nombre_ciudad) as int) as id_ciudad, nombre_ciudad
           from (select distinct upper(substr(c, 1, 1)) || lower(substr(c, 2)) as nombre_ciudad
                 from city_names where c is not null and c <> ''))
"""

# City of an event, from a table ``cities`` and the event's ``locality``.
EVENT_CITY_SQL = """
coalesce(
  (select arg_max(substr(trim(locality), 1, length(nombre_ciudad)), length(nombre_ciudad)) from cities
   where starts_with(lower(trim(locality)), lower(nombre_ciudad))
     and not regexp_matches(substr(trim(locality), length(nombre_ciudad) + 1, 1), '[\\p{L}\\p{N}_]')),
  nullif(regexp_extract(locality, '^\\s*(\\S+)', 1), ''), 'MADRID')
"""
