"""Revenue, pricing, share and calendar reports over booking facts.

Input of most reports is a *booking facts* DataFrame: one row per booking with
``id_reserva, id_hotel, nombre_hotel, competencia, fecha_reserva,
precio_noche`` (see :func:`booking_facts`). Sums skip NULL prices and are
exact decimals; negative prices count as given. Every report is grouped
aggregates only: Spark combines each group partially before the shuffle, so a
hotel holding a large share of the bookings costs one partial row per map task.
Percent shares divide by a scalar subquery total instead of joining a totals row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reservia.functions.money import MONEY, money_sum, pct_of_counts, pct_of_money
from reservia.functions.text import own_or_competitor_label


def booking_facts(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Distinct booking rows inner-joined to their hotel.

    Exact copies count once; rows sharing an id but differing all stay. The
    hotel table is a dimension, small next to the bookings; Spark's
    size-checked planning broadcasts it when it fits and shuffles otherwise.
    """
    h = hotels.select("id_hotel", "nombre_hotel", "competencia")
    return bookings.dropDuplicates().join(h, "id_hotel")


def _revenue(col: str = "precio_noche") -> Column:
    return F.coalesce(money_sum(col), F.lit(0).cast(MONEY))


def _round_money(c: Column, digits: int) -> Column:
    return F.round(c, digits).cast("double")


def count_rows(df: DataFrame, where: Column | None, name: str) -> DataFrame:
    """One row: the number of rows of ``df`` matching ``where``."""
    base = df if where is None else df.where(where)
    return base.agg(F.count(F.lit(1)).alias(name))


def top_clients(bookings: DataFrame, clients: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` clients with the largest sum of non-NULL nightly prices (ties: smaller id)."""
    c = clients.select("id_cliente", "nombre", "apellido")
    spend = (
        bookings.dropDuplicates()
        .where(F.col("precio_noche").isNotNull())
        .groupBy("id_cliente")
        .agg(money_sum("precio_noche").alias("_total"))
    )
    joined = spend.join(c, "id_cliente")
    top = joined.orderBy(F.col("_total").desc(), F.col("id_cliente").asc()).limit(k)
    return top.select(
        # At most k rows remain after the top-k, so this window is tiny.
        F.row_number()
        .over(Window.orderBy(F.col("_total").desc(), F.col("id_cliente").asc()))
        .cast("int")
        .alias("rank"),
        "id_cliente",
        F.concat(F.coalesce("nombre", F.lit("")), F.lit(" "), F.coalesce("apellido", F.lit(""))).alias("cliente"),
        F.col("_total").cast("double").alias("total_gastado"),
    )


def top_hotel(facts: DataFrame, competitor: bool) -> DataFrame:
    """The hotel of one side with the largest revenue rounded to whole euros (ties: smaller id)."""
    per_hotel = (
        facts.where(F.col("competencia") == F.lit(competitor))
        .groupBy("id_hotel", "nombre_hotel", "competencia")
        .agg(money_sum("precio_noche").alias("_sum"))
        .where(F.col("_sum").isNotNull())
        .withColumn("total_recaudado", F.round("_sum", 0).cast("bigint"))
    )
    return per_hotel.orderBy(F.col("total_recaudado").desc(), F.col("id_hotel").asc()).limit(1).select(
        "id_hotel", "nombre_hotel", "total_recaudado", "competencia"
    )


def busiest_day(facts: DataFrame) -> DataFrame:
    """Own-hotel booking date with the most bookings (ties: earliest)."""
    per_day = (
        facts.where((F.col("competencia") == F.lit(False)) & F.col("fecha_reserva").isNotNull())
        .groupBy("fecha_reserva")
        .agg(F.count(F.lit(1)).alias("num_reservas"))
    )
    return per_day.orderBy(F.col("num_reservas").desc(), F.col("fecha_reserva").asc()).limit(1)


def hotel_day_facts(facts: DataFrame) -> DataFrame:
    """Per hotel and booking date (NULL date is a group): count, revenue in whole euros, mean price."""
    return facts.groupBy("id_hotel", "nombre_hotel", "competencia", "fecha_reserva").agg(
        F.count(F.lit(1)).alias("num_reservas"),
        F.round(money_sum("precio_noche"), 0).cast("bigint").alias("total_recaudado"),
        F.avg(F.col("precio_noche").cast(MONEY)).cast("double").alias("precio_medio"),
    )


def price_facts(facts: DataFrame) -> DataFrame:
    """One row per booking with hotel name, flag, label and price."""
    return facts.select(
        "id_reserva",
        "id_hotel",
        "nombre_hotel",
        "competencia",
        own_or_competitor_label("competencia").alias("tipo"),
        "precio_noche",
    )


def revenue_by_hotel(facts: DataFrame) -> DataFrame:
    """Per (flag, hotel): revenue (0 when no price) and number of bookings."""
    return facts.groupBy("competencia", "id_hotel", "nombre_hotel").agg(
        _revenue().cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("n"),
    )


def flag_hotel_shares(facts: DataFrame) -> DataFrame:
    """Per flag: booked hotels, revenue and each side's percentage of both."""
    per_hotel = facts.groupBy("competencia", "id_hotel").agg(_revenue().alias("_rev"))
    per_flag = per_hotel.groupBy("competencia").agg(
        F.count(F.lit(1)).alias("hotels"), F.sum("_rev").alias("_rev")
    )
    totals = per_hotel.agg(F.count(F.lit(1)).alias("h"), F.sum("_rev").alias("r"))
    t = totals.select(F.struct("h", "r")).scalar()
    return per_flag.select(
        "competencia",
        "hotels",
        F.col("_rev").cast("double").alias("revenue"),
        pct_of_counts(F.col("hotels"), t.getField("h")).alias("hotel_share_pct"),
        pct_of_money(F.col("_rev"), t.getField("r")).alias("revenue_share_pct"),
    )


def _priced_shares(facts: DataFrame, keys: list[str]) -> DataFrame:
    grouped = facts.groupBy(*keys).agg(
        F.avg(F.col("precio_noche").cast(MONEY)).cast("double").alias("mean_price"),
        _revenue().alias("_rev"),
        F.count("precio_noche").alias("n"),
    )
    totals = facts.agg(F.count("precio_noche").alias("n"), _revenue().alias("r"))
    t = totals.select(F.struct("n", "r")).scalar()
    return grouped.select(
        *keys,
        "mean_price",
        F.col("_rev").cast("double").alias("revenue"),
        "n",
        pct_of_counts(F.col("n"), t.getField("n")).alias("booking_share_pct"),
        pct_of_money(F.col("_rev"), t.getField("r")).alias("revenue_share_pct"),
    )


def flag_booking_shares(facts: DataFrame) -> DataFrame:
    """Per flag: mean price, revenue, priced bookings and percentage shares."""
    return _priced_shares(facts, ["competencia"])


def hotel_shares(facts: DataFrame) -> DataFrame:
    """Per hotel: mean price, revenue, priced bookings and percentage shares."""
    return _priced_shares(facts, ["id_hotel", "nombre_hotel", "competencia"])


def bookings_per_hotel(facts: DataFrame) -> DataFrame:
    """Per flag: total bookings over its hotels, booked hotels, mean bookings per hotel."""
    per_hotel = facts.groupBy("competencia", "id_hotel").agg(F.count(F.lit(1)).alias("_b"))
    return per_hotel.groupBy("competencia").agg(
        F.sum("_b").alias("total_bookings"),
        F.count(F.lit(1)).alias("hotels"),
        (F.sum("_b") / F.count(F.lit(1))).cast("double").alias("mean_bookings"),
    )


def _price_range(facts: DataFrame, keys: list[str]) -> DataFrame:
    p = F.col("precio_noche").cast(MONEY)
    return facts.groupBy(*keys).agg(
        _round_money(F.min(p), 2).alias("min_price"),
        _round_money(F.max(p), 2).alias("max_price"),
        _round_money(F.avg(p), 2).alias("mean_price"),
    )


def price_range_by_hotel(facts: DataFrame) -> DataFrame:
    return _price_range(facts, ["competencia", "id_hotel", "nombre_hotel"])


def price_range_by_flag(facts: DataFrame) -> DataFrame:
    return _price_range(facts, ["competencia"])


def hotel_counts(facts: DataFrame) -> DataFrame:
    """Distinct booked hotels: total, competitor, own."""
    hotels = facts.select("id_hotel", "competencia").distinct()
    return hotels.agg(
        F.count_distinct("id_hotel").alias("total"),
        F.count_distinct(F.when(F.col("competencia"), F.col("id_hotel"))).alias("competitor"),
        F.count_distinct(F.when(~F.col("competencia"), F.col("id_hotel"))).alias("own"),
    )


def _calendar(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "dia": F.dayofmonth("fecha_reserva"),
            "mes": F.month("fecha_reserva"),
        }
    )


def daily_bookings(facts: DataFrame) -> DataFrame:
    """Per booking date and flag: day, month, label, bookings."""
    per_day = (
        facts.where(F.col("fecha_reserva").isNotNull())
        .groupBy("fecha_reserva", "competencia")
        .agg(F.count(F.lit(1)).alias("num_reservas"))
    )
    return _calendar(per_day).select(
        "fecha_reserva",
        "competencia",
        "dia",
        "mes",
        own_or_competitor_label("competencia").alias("tipo"),
        "num_reservas",
    )


def booking_months(facts: DataFrame) -> DataFrame:
    """Per booking month (year and month) and flag: bookings, days with bookings, revenue.

    Rolled up from per-day totals, so the month groups see one row per day and
    flag (exact: counts and decimal sums add up) and no distinct aggregation
    expands the bookings.
    """
    per_day = (
        facts.where(F.col("fecha_reserva").isNotNull())
        .groupBy("fecha_reserva", "competencia")
        .agg(F.count(F.lit(1)).alias("n"), _revenue().alias("r"))
    )
    return (
        per_day.groupBy(
            F.year("fecha_reserva").alias("anio"),
            F.month("fecha_reserva").alias("mes"),
            "competencia",
        )
        .agg(
            F.sum("n").alias("num_reservas"),
            F.count(F.lit(1)).alias("dias_con_reservas"),
            F.sum("r").cast("double").alias("revenue"),
        )
        .select(
            "anio",
            "mes",
            "competencia",
            own_or_competitor_label("competencia").alias("tipo"),
            "num_reservas",
            "dias_con_reservas",
            "revenue",
        )
    )


def daily_revenue(facts: DataFrame) -> DataFrame:
    """Per booking date and flag: day, month, revenue (0 when no price)."""
    per_day = (
        facts.where(F.col("fecha_reserva").isNotNull())
        .groupBy("fecha_reserva", "competencia")
        .agg(_revenue().cast("double").alias("revenue"))
    )
    return _calendar(per_day).select("fecha_reserva", "competencia", "dia", "mes", "revenue")


def daily_mean_price(facts: DataFrame) -> DataFrame:
    """Per booking date and flag: unweighted mean of the hotel-day mean prices, and their number."""
    hotel_day = (
        facts.where(F.col("fecha_reserva").isNotNull() & F.col("precio_noche").isNotNull())
        .groupBy("id_hotel", "competencia", "fecha_reserva")
        .agg(F.avg(F.col("precio_noche").cast(MONEY)).alias("_m"))
    )
    return hotel_day.groupBy("fecha_reserva", "competencia").agg(
        F.round(F.avg("_m"), 2).cast("double").alias("mean_price"),
        F.count(F.lit(1)).alias("hotels"),
    )

