"""Streaming jobs over the raw booking feed.

* :func:`run_latest_bookings` keeps the latest version of each booking
  (largest ``fecha_carga``) as rows arrive in any order.
* :func:`run_hotel_day_counts` keeps own-hotel booking counts per hotel and
  booking date, counting each booking id once and including late rows that
  land up to ``max_lateness_days`` after their booking date, in any order.

Both read new Parquet files of the feed from a folder, keep their progress in
a checkpoint folder (so a restarted query resumes without losing or repeating
input) and upsert into an epoch log (:mod:`reservia.streaming.upsert_log`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reservia.functions.dates import strict_date
from reservia.session import scratch_dir
from reservia.sources.tables import RAW_BOOKINGS, stream_table
from reservia.streaming.upsert_log import current_rows, epoch_writer, reduce_batch

RAW_COLUMNS = RAW_BOOKINGS.fieldNames()


def booking_stream(
    spark: SparkSession, source_dir: str, file_glob: str = "reservas_brutas*.parquet", max_files: int | None = None
) -> DataFrame:
    """New Parquet files of the raw feed in ``source_dir`` as a stream."""
    return stream_table(spark, source_dir, file_glob, RAW_BOOKINGS, max_files)


def _start(df: DataFrame, target: str, checkpoint: str, mode: str, once: bool, transform=None) -> StreamingQuery:
    write = epoch_writer(target)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write(transform(batch) if transform else batch, batch_id)

    w = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="30 seconds")
    return w.start()


# ---------------------------------------------------------------- latest versions


def run_latest_bookings(
    spark: SparkSession, source_dir: str, target: str, checkpoint: str, once: bool = True, max_files: int | None = None,
    file_glob: str = "reservas_brutas*.parquet",
) -> StreamingQuery:
    """Start the latest-version stream; each batch upserts its latest rows per ``id_reserva``."""
    stream = booking_stream(spark, source_dir, file_glob, max_files)
    return _start(
        stream, target, checkpoint, "append", once,
        transform=lambda b: reduce_batch(b, ["id_reserva"], F.col("fecha_carga")),
    )


def latest_bookings_table(spark: SparkSession, target: str) -> DataFrame:
    """Current table of the latest-version stream: one row per id_reserva."""
    return current_rows(spark, target, ["id_reserva"], lambda: F.col("fecha_carga"), RAW_COLUMNS)


def stream_latest_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the latest-version stream over the feed in ``data_dir`` to completion and return its table."""
    run = scratch_dir(spark, "stream_latest_bookings")
    q = run_latest_bookings(spark, data_dir, f"{run}/table", f"{run}/checkpoint")
    q.awaitTermination()
    return latest_bookings_table(spark, f"{run}/table")


# ---------------------------------------------------------------- hotel-day counts


def counted_bookings(rows: DataFrame, max_lateness_days: int = 45) -> DataFrame:
    """Distinct (hotel, booking date, booking id) of own-hotel rows that landed in time.

    A row counts when it landed at most ``max_lateness_days`` after its booking
    date, whatever else has arrived before it.
    """
    day = strict_date("fecha_reserva")
    in_time = F.col("fecha_carga") <= day.cast("timestamp_ntz") + F.expr(f"INTERVAL {max_lateness_days} DAYS")
    own = rows.where(~F.col("competencia") & (F.col("nombre_hotel") != "") & in_time)
    return own.select("nombre_hotel", day.alias("fecha_reserva"), "id_reserva").distinct()


def run_hotel_day_counts(
    spark: SparkSession, source_dir: str, target: str, checkpoint: str, once: bool = True, max_files: int | None = None,
    file_glob: str = "reservas_brutas*.parquet", max_lateness_days: int = 45,
) -> StreamingQuery:
    """Start the hotel-day count stream; each batch logs the bookings that it counts.

    No state is kept between batches, so no row comes too late for it, and the
    counts don't depend on the order of the rows or on how batches cut them.
    """
    stream = booking_stream(spark, source_dir, file_glob, max_files)
    return _start(stream, target, checkpoint, "append", once, transform=lambda b: counted_bookings(b, max_lateness_days))


def hotel_day_counts_table(spark: SparkSession, target: str) -> DataFrame:
    """Current counts: for each hotel and date the distinct bookings logged so far."""
    logged = spark.read.parquet(target).select("nombre_hotel", "fecha_reserva", "id_reserva").distinct()
    return logged.groupBy("nombre_hotel", "fecha_reserva").agg(F.count(F.lit(1)).alias("bookings"))


def stream_hotel_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hotel-day count stream over the feed in ``data_dir`` to completion and return its table."""
    run = scratch_dir(spark, "stream_hotel_day_counts")
    q = run_hotel_day_counts(spark, data_dir, f"{run}/table", f"{run}/checkpoint")
    q.awaitTermination()
    return hotel_day_counts_table(spark, f"{run}/table")
