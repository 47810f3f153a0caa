"""The booking cleaning job and its competitor-listing inputs.

``clean_bookings`` turns the raw feed into one typed row per booking:

1. latest version per ``id_reserva`` (largest ``fecha_carga``);
2. strict dates, missing stay dates filled from the feed's single stay dates;
3. client name key and surrogate client id;
4. own rows: repaired hotel id, rating from stars, imputed nightly price;
5. competitor rows: name, rating, price, date and city from the scraped
   listings, paired with raw ids by first-appearance order.

The per-hotel lookup tables (pairs, ratings, price means, competitor pairs)
have one row per hotel or hotel-day. Each is written once and read back, so
the planner sees its true file size: without that, a grouped result is
estimated as large as its input, the static plan picks a shuffle join, and
every booking row is shuffled before adaptive execution can switch to a
broadcast. Read back, they are broadcast whenever Spark's size threshold
allows, so the booking rows are shuffled only for the latest-version step and
the client-key join (one row per client, which does grow with the data).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reservia.functions.dates import strict_date
from reservia.functions.money import MONEY
from reservia.functions.text import name_key
from reservia.operators import cleaning, entities
from reservia.operators.ranking import global_row_number
from reservia.plans import raw_feed
from reservia.session import materialize
from reservia.sinks import replace_table
from reservia.sources.listings import extract_listings
from reservia.sources.tables import read_table, require_columns

log = logging.getLogger(__name__)

CLEAN_COLUMNS = [
    "id_reserva",
    "id_cliente_unico",
    "nombre",
    "apellido",
    "mail",
    "nombre_apellido",
    "competencia",
    "id_hotel",
    "nombre_hotel",
    "valoracion",
    "fecha_reserva",
    "inicio_estancia",
    "final_estancia",
    "precio_noche",
    "ciudad",
]

REQUIRED_RAW = [
    "id_reserva",
    "nombre",
    "apellido",
    "mail",
    "competencia",
    "id_hotel",
    "nombre_hotel",
    "estrellas",
    "fecha_reserva",
    "inicio_estancia",
    "final_estancia",
    "precio_noche",
    "ciudad",
    "fecha_carga",
]


def listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "paginas_competencia")


def extract_competitor_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One listing per hotel card of every scraped page."""
    return extract_listings(listing_pages(spark, data_dir))


def latest_listing_names(listings: DataFrame) -> DataFrame:
    """Listings of the latest scrape day, one per distinct name (first by page, position), ranked."""
    last_day = listings.agg(F.max("fecha_escrapeo")).scalar()
    latest = listings.where((F.col("fecha_escrapeo") == last_day) & F.col("nombre_hotel").isNotNull())
    firsts = latest.groupBy("nombre_hotel").agg(
        F.min(F.struct("page_id", "position", "rating", "precio_noche", "fecha_escrapeo", "ciudad")).alias("_f")
    )
    ranked = global_row_number(firsts, [F.col("_f.page_id"), F.col("_f.position")], "rank")
    return ranked.select(
        "rank",
        "nombre_hotel",
        F.col("_f.rating").alias("rating"),
        F.col("_f.precio_noche").alias("precio_noche"),
        F.col("_f.fecha_escrapeo").alias("fecha_escrapeo"),
        F.col("_f.ciudad").alias("ciudad"),
    )


def competitor_pairs(latest: DataFrame, listings: DataFrame) -> DataFrame:
    """Raw competitor id -> paired listing (rank-ordered ids and names, extras dropped)."""
    ids = entities.ordered_distinct(raw_feed.competitor_rows(latest), "id_hotel", "id_reserva")
    names = latest_listing_names(listings)
    return entities.pair_by_rank(ids, names, "rank", "inner")


def competitor_lookup(latest: DataFrame, listings: DataFrame) -> DataFrame:
    """Paired raw competitor id (``_pid``) -> listing details, one row per paired id, written once."""
    return materialize(
        competitor_pairs(latest, listings).select(
            F.col("id_hotel").alias("_pid"),
            "nombre_hotel",
            F.col("rating").alias("valoracion"),
            "precio_noche",
            F.col("fecha_escrapeo").alias("fecha_reserva"),
            "ciudad",
        ),
        "competitor_pairs",
    )


def competitor_fill(latest: DataFrame, listings: DataFrame) -> DataFrame:
    """One row per competitor booking with the details of its paired listing (NULL when unpaired)."""
    pairs = competitor_lookup(latest, listings)
    comp = raw_feed.competitor_rows(latest).select("id_reserva", "id_hotel")
    return comp.join(pairs, comp["id_hotel"] == pairs["_pid"], "left").drop("_pid")


def fill_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competitor bookings filled from scraped listings paired by order."""
    latest = materialize(raw_feed.competitor_rows(raw_feed.latest_bookings(spark, data_dir)), "latest_competitor_bookings")
    return competitor_fill(latest, extract_competitor_listings(spark, data_dir))


def unpaired_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: competitor raw ids and listing names left without a partner."""
    latest = raw_feed.latest_bookings(spark, data_dir)
    ids = entities.ordered_distinct(raw_feed.competitor_rows(latest), "id_hotel", "id_reserva")
    names = latest_listing_names(extract_competitor_listings(spark, data_dir)).select("rank", "nombre_hotel")
    return entities.unpaired_counts(ids, names, "id_hotel", "nombre_hotel")


def unpaired_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values left without a partner by the rank pairings: one row per side (pairing, side, unpaired)."""
    own = raw_feed.unpaired_hotel_counts(spark, data_dir)
    comp = unpaired_competitors(spark, data_dir)
    return own.select(
        F.explode(
            F.array(
                F.struct(F.lit("own_hotels").alias("pairing"), F.lit("nombre_hotel").alias("side"), F.col("unpaired_nombre_hotel").alias("unpaired")),
                F.struct(F.lit("own_hotels").alias("pairing"), F.lit("id_hotel").alias("side"), F.col("unpaired_id_hotel").alias("unpaired")),
            )
        ).alias("r")
    ).select("r.*").unionByName(
        comp.select(
            F.explode(
                F.array(
                    F.struct(F.lit("competitors").alias("pairing"), F.lit("id_hotel").alias("side"), F.col("unpaired_id_hotel").alias("unpaired")),
                    F.struct(F.lit("competitors").alias("pairing"), F.lit("nombre_hotel").alias("side"), F.col("unpaired_nombre_hotel").alias("unpaired")),
                )
            ).alias("r")
        ).select("r.*")
    )


def clean_from(raw: DataFrame, listings: DataFrame) -> DataFrame:
    """The cleaning chain over a raw feed and extracted listings (see module docstring)."""
    require_columns(raw, REQUIRED_RAW, "raw bookings")
    # The latest versions feed five branches below; they are computed once.
    latest = materialize(cleaning.latest_version(raw, "id_reserva", "fecha_carga"), "latest_bookings")
    stays = cleaning.constant_values(raw, raw_feed.STAY_COLUMNS)

    b = cleaning.parse_dates(latest, raw_feed.DATE_COLUMNS)
    b = cleaning.fill_from_constants(b, stays, raw_feed.STAY_COLUMNS)
    b = b.withColumn("nombre_apellido", name_key("nombre", "apellido"))

    ids = raw_feed.client_ids(raw).select("nombre_apellido", "id_cliente_unico")
    b = b.join(ids, "nombre_apellido", "left")

    own = F.col("competencia") == F.lit(False)
    comp = F.col("competencia") == F.lit(True)

    # Per-hotel lookups, written once so their joins are planned on true sizes (see module docstring).
    hotel_ids = materialize(
        raw_feed.hotel_pairs(raw).select(F.col("nombre_hotel").alias("_hn"), F.col("id_hotel").alias("_hid")),
        "own_hotel_pairs",
    )
    ratings = materialize(
        raw_feed.hotel_ratings(latest).select(F.col("nombre_hotel").alias("_rn"), F.col("valoracion").alias("_rv")),
        "own_hotel_ratings",
    )
    own_prices = materialize(
        latest.where(own)
        .withColumn("_fecha", strict_date("fecha_reserva"))
        .groupBy("nombre_hotel", "_fecha")
        .agg(F.round(F.avg(F.col("precio_noche").cast(MONEY)), 2).alias("_mean"))
        .select(F.col("nombre_hotel").alias("_mn"), F.col("_fecha").alias("_md"), "_mean"),
        "own_hotel_day_prices",
    )
    # Competitor rows take their listing through their raw id, so this is a lookup, not a per-booking join.
    fill = competitor_lookup(latest, listings).select(
        "_pid",
        F.col("nombre_hotel").alias("_cn"),
        F.col("valoracion").alias("_cv"),
        F.col("precio_noche").alias("_cp"),
        F.col("fecha_reserva").alias("_cf"),
        F.col("ciudad").alias("_cc"),
    )

    b = b.join(hotel_ids, own & (b["nombre_hotel"] == hotel_ids["_hn"]), "left")
    b = b.join(ratings, own & (b["nombre_hotel"] == ratings["_rn"]), "left")
    b = b.join(
        own_prices,
        own & b["nombre_hotel"].eqNullSafe(own_prices["_mn"]) & (b["fecha_reserva"] == own_prices["_md"]),
        "left",
    )
    b = b.join(fill, comp & (b["id_hotel"] == fill["_pid"]), "left")

    price = F.col("precio_noche").cast("decimal(16,4)")
    return b.select(
        "id_reserva",
        "id_cliente_unico",
        "nombre",
        "apellido",
        "mail",
        "nombre_apellido",
        "competencia",
        F.when(own, F.col("_hid")).when(comp, F.col("id_hotel")).otherwise(F.col("id_hotel")).cast("bigint").alias("id_hotel"),
        F.when(comp, F.col("_cn")).otherwise(F.col("nombre_hotel")).alias("nombre_hotel"),
        F.when(own, F.col("_rv")).when(comp, F.col("_cv")).cast("double").alias("valoracion"),
        F.when(comp, F.col("_cf")).otherwise(F.col("fecha_reserva")).alias("fecha_reserva"),
        "inicio_estancia",
        "final_estancia",
        F.when(own, F.coalesce(price, F.col("_mean").cast("decimal(16,4)")))
        .when(comp, F.col("_cp").cast("decimal(16,4)"))
        .otherwise(price)
        .alias("precio_noche"),
        F.when(comp, F.col("_cc")).otherwise(F.col("ciudad")).alias("ciudad"),
    )


def clean_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed, cleaned row per booking of the raw feed."""
    raw = raw_feed.raw_bookings(spark, data_dir)
    return clean_from(raw, extract_competitor_listings(spark, data_dir))


def run_clean_bookings(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the cleaned table to ``out_path`` and return it re-read.

    An earlier table at ``out_path`` is swapped out and kept beside it (see
    :func:`reservia.sinks.replace_table`).

    The write is deterministic, so a rerun after a stop produces the same
    table. Unpaired competitor ids, listing names, own names and own ids are
    logged.
    """
    replace_table(clean_bookings(spark, data_dir), out_path)
    comp = unpaired_competitors(spark, data_dir).first()
    own = raw_feed.unpaired_hotel_counts(spark, data_dir).first()
    log.warning(
        "unpaired competitor ids=%s, listing names=%s; own hotel names=%s, own ids=%s",
        comp["unpaired_id_hotel"], comp["unpaired_nombre_hotel"],
        own["unpaired_nombre_hotel"], own["unpaired_id_hotel"],
    )
    return spark.read.parquet(out_path)


# ---------------------------------------------------------------- reference SQL
# Independent SQL statement of the cleaning job, for DuckDB over the same
# tables. It ends in CTEs ``listings`` (extracted cards) and ``clean``.


def _sd(c: str) -> str:
    return f"(case when regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') then try_cast({c} as date) end)"


def _text_sql(fragment: str) -> str:
    t = f"regexp_replace({fragment}, '<[^>]*>', '', 'g')"
    for entity, char in HTML_ENTITIES_SQL:
        t = f"replace({t}, '{entity}', '{char}')"
    return t


# Entity decoding of listing names, in the same order as the extractor.
HTML_ENTITIES_SQL = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "''"), ("&nbsp;", " "), ("&amp;", "&")]


def _lines_sql(text: str) -> str:
    return f"list_filter(string_split_regex({text}, '\\r?\\n'), lambda x: not regexp_full_match(x, '\\s*'))"


LISTINGS_SQL_BODY = f"""
cards as (
  select page_id, fecha_escrapeo, ciudad,
         unnest(regexp_extract_all(html, '(?s)<article\\s+class="hotel-card"\\s*>(.*?)</article>', 1)) as card,
         generate_subscripts(regexp_extract_all(html, '(?s)<article\\s+class="hotel-card"\\s*>(.*?)</article>', 1), 1) as position
  from paginas_competencia),
cardtext as (
  select page_id, cast(position as int) as position, fecha_escrapeo, ciudad,
         {_lines_sql(_text_sql("regexp_extract(card, '(?s)<h3\\s+class=\"card-name\"\\s*>(.*?)</h3>', 1)"))} as name_lines,
         trim({_text_sql("regexp_extract(card, '(?s)class=\"card-score\"\\s*>(.*?)</', 1)")}) as score,
         {_lines_sql(_text_sql("regexp_extract(card, '(?s)<div\\s+class=\"card-price\"\\s*>(.*?)</div>', 1)"))} as price_lines
  from cards),
priced as (
  select *, replace(replace(regexp_replace(price_lines[-1], '[\\s€]', '', 'g'), '.', ''), ',', '.') as p from cardtext),
listings as (
  select page_id, position, trim(name_lines[1]) as nombre_hotel,
         try_cast(trim(split_part(score, '/', 1)) as double) as rating,
         case when regexp_full_match(p, '-?[0-9]+(\\.[0-9]+)?') then try_cast(p as decimal(12,2)) end as precio_noche,
         fecha_escrapeo, ciudad
  from priced)
"""

EXTRACT_COMPETITOR_LISTINGS_SQL = "with " + LISTINGS_SQL_BODY + " select * from listings"

CLEAN_SQL_BODY = "with " + LISTINGS_SQL_BODY + f"""
, latest as (select * from reservas_brutas
             qualify row_number() over (partition by id_reserva order by fecha_carga desc) = 1),
stays as (select max({_sd('inicio_estancia')}) as si, max({_sd('final_estancia')}) as sf from reservas_brutas),
k as (select id_reserva, nombre, apellido, lower(nombre) || '.' || lower(apellido) as key
      from reservas_brutas where nombre is not null and apellido is not null),
kf as (select key, nombre, apellido, id_reserva from k
       qualify row_number() over (partition by key order by id_reserva, nombre, apellido) = 1),
keys as (select key, 'C' || cast(row_number() over (order by id_reserva, key) - 1 as varchar)
                || coalesce(substr(lower(nombre), 1, 1), '') || coalesce(substr(lower(apellido), 1, 1), '') as cid
         from kf),
own_raw as (select * from reservas_brutas where competencia = false),
own_names as (select nombre_hotel, row_number() over (order by min(id_reserva), nombre_hotel) as rank
              from own_raw where nombre_hotel is not null and nombre_hotel <> '' group by nombre_hotel),
own_ids as (select id_hotel, row_number() over (order by min(id_reserva), id_hotel) as rank
            from own_raw where id_hotel is not null group by id_hotel),
pairs as (select nombre_hotel, id_hotel from own_names join own_ids using (rank)),
ratings as (select nombre_hotel, case when count(estrellas) > 0 then
              ((20 * sum(estrellas) + count(estrellas)) // (2 * count(estrellas))) / 10.0 end as valoracion
            from latest where competencia = false and nombre_hotel is not null and nombre_hotel <> ''
            group by nombre_hotel),
prices as (select nombre_hotel, {_sd('fecha_reserva')} as d,
                  sum(cast(round(precio_noche * 100) as bigint)) as s, count(precio_noche) as n
           from latest where competencia = false group by nombre_hotel, d),
last_day as (select max(fecha_escrapeo) as day from listings),
names as (select * from listings where fecha_escrapeo = (select day from last_day) and nombre_hotel is not null
          qualify row_number() over (partition by nombre_hotel order by page_id, position) = 1),
ranked_names as (select *, row_number() over (order by page_id, position) as rank from names),
comp_ids as (select id_hotel, row_number() over (order by min(id_reserva), id_hotel) as rank
             from latest where competencia = true and id_hotel is not null group by id_hotel),
comp as (select i.id_hotel, n.nombre_hotel, n.rating, n.precio_noche, n.fecha_escrapeo, n.ciudad
         from comp_ids i join ranked_names n using (rank)),
clean as (
  select l.id_reserva, keys.cid as id_cliente_unico, l.nombre, l.apellido, l.mail,
         lower(l.nombre) || '.' || lower(l.apellido) as nombre_apellido, l.competencia,
         cast(case when l.competencia then l.id_hotel when not l.competencia then p.id_hotel else l.id_hotel end as bigint) as id_hotel,
         case when l.competencia then c.nombre_hotel else l.nombre_hotel end as nombre_hotel,
         cast(case when l.competencia then c.rating when not l.competencia then r.valoracion end as double) as valoracion,
         case when l.competencia then c.fecha_escrapeo else {_sd('l.fecha_reserva')} end as fecha_reserva,
         coalesce({_sd('l.inicio_estancia')}, stays.si) as inicio_estancia,
         coalesce({_sd('l.final_estancia')}, stays.sf) as final_estancia,
         case when l.competencia then cast(c.precio_noche as decimal(16,4))
              else coalesce(cast(l.precio_noche as decimal(16,4)),
                            case when m.n > 0 then cast(sign(m.s) * ((2 * abs(m.s) + m.n) // (2 * m.n)) / 100.0 as decimal(16,4)) end)
         end as precio_noche,
         case when l.competencia then c.ciudad else l.ciudad end as ciudad
  from latest l cross join stays
  left join keys on keys.key = lower(l.nombre) || '.' || lower(l.apellido)
  left join pairs p on l.competencia = false and p.nombre_hotel = l.nombre_hotel
  left join ratings r on l.competencia = false and r.nombre_hotel = l.nombre_hotel
  left join prices m on l.competencia = false and m.nombre_hotel is not distinct from l.nombre_hotel
                    and m.d = {_sd('l.fecha_reserva')}
  left join comp c on l.competencia = true and c.id_hotel = l.id_hotel)
"""

CLEAN_BOOKINGS_SQL = CLEAN_SQL_BODY + " select * from clean"

FILL_COMPETITORS_SQL = CLEAN_SQL_BODY + """
select l.id_reserva, l.id_hotel, c.nombre_hotel, c.rating as valoracion, c.precio_noche,
       c.fecha_escrapeo as fecha_reserva, c.ciudad
from latest l left join comp c on c.id_hotel = l.id_hotel where l.competencia = true
"""

UNPAIRED_IDS_SQL = CLEAN_SQL_BODY + """
, c as (select (select count(*) from own_names) as own_n, (select count(*) from own_ids) as own_i,
               (select count(*) from ranked_names) as comp_n, (select count(*) from comp_ids) as comp_i)
select 'own_hotels' as pairing, 'nombre_hotel' as side, greatest(own_n - own_i, 0) as unpaired from c
union all select 'own_hotels', 'id_hotel', greatest(own_i - own_n, 0) from c
union all select 'competitors', 'id_hotel', greatest(comp_i - comp_n, 0) from c
union all select 'competitors', 'nombre_hotel', greatest(comp_n - comp_i, 0) from c
"""
