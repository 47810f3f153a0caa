"""Streaming jobs: results after the whole input equal the batch jobs, also across a stop and restart."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reservia.plans import events as E
from reservia.plans import raw_feed as R
from reservia.session import table_path
from reservia.sources.tables import EVENT_DOCUMENTS, RAW_BOOKINGS
from reservia.streaming import bookings as SB
from reservia.streaming import events as SE
from tests.conftest import data_dir


def _split_by(src: str, out_dir: str, prefix: str, sort_col: str, parts: int, reverse: bool = False) -> None:
    """Write ``src`` as ``parts`` Parquet files ordered by ``sort_col`` (optionally reversed)."""
    table = pq.read_table(src).sort_by([(sort_col, "descending" if reverse else "ascending")])
    n = table.num_rows
    step = (n + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(out_dir, f"{prefix}-{i:03d}.parquet"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def feed_dir(tmp_path_factory):
    d = str(tmp_path_factory.mktemp("feed"))
    _split_by(table_path(data_dir("sf0.001"), "reservas_brutas"), d, "reservas_brutas", "fecha_carga", 5)
    return d


def test_latest_bookings_stream_matches_batch_with_restart(spark, feed_dir, tmp_path):
    target, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    # First run reads two files and stops; the restart resumes from the checkpoint.
    q = SB.run_latest_bookings(spark, feed_dir, target, ck, once=True, max_files=2)
    q.awaitTermination()
    q = SB.run_latest_bookings(spark, feed_dir, target, ck, once=True, max_files=1)
    q.awaitTermination()
    got = SB.latest_bookings_table(spark, target)
    expected = R.latest_booking_version(spark, data_dir("sf0.001"))
    assert _rows(got) == _rows(expected)


def test_latest_bookings_stream_ignores_older_version_arriving_later(spark, tmp_path):
    d = str(tmp_path / "rev")
    os.makedirs(d)
    _split_by(table_path(data_dir("sf0.001"), "reservas_brutas"), d, "reservas_brutas", "fecha_carga", 4, reverse=True)
    target, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    SB.run_latest_bookings(spark, d, target, ck, once=True, max_files=1).awaitTermination()
    got = SB.latest_bookings_table(spark, target)
    assert _rows(got) == _rows(R.latest_booking_version(spark, data_dir("sf0.001")))


def _brute_force_counts(spark, folder):
    raw = R.raw_bookings(spark, folder)
    from reservia.functions.dates import strict_date

    own = raw.where(
        (F.col("competencia") == F.lit(False)) & F.col("nombre_hotel").isNotNull() & (F.col("nombre_hotel") != "")
    ).withColumn("fecha_reserva", strict_date("fecha_reserva"))
    ok = own.where(
        F.col("fecha_reserva").isNotNull()
        & (F.col("fecha_carga") <= F.col("fecha_reserva").cast("timestamp_ntz") + F.expr("INTERVAL 45 DAYS"))
    )
    return ok.groupBy("nombre_hotel", "fecha_reserva").agg(F.count_distinct("id_reserva").alias("bookings"))


def test_hotel_day_counts_stream_counts_each_booking_once(spark, feed_dir, tmp_path):
    target, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    SB.run_hotel_day_counts(spark, feed_dir, target, ck, once=True, max_files=2).awaitTermination()
    SB.run_hotel_day_counts(spark, feed_dir, target, ck, once=True, max_files=1).awaitTermination()
    got = SB.hotel_day_counts_table(spark, target)
    assert _rows(got) == _rows(_brute_force_counts(spark, data_dir("sf0.001")))


@pytest.mark.parametrize(("parts", "order"), [(5, "reverse"), (5, "random"), (1, "reverse")])
def test_hotel_day_counts_do_not_depend_on_the_order_of_rows(spark, tmp_path, parts, order):
    d = str(tmp_path / "feed")
    os.makedirs(d)
    # Booking ids are random, so they shuffle the landing times.
    by = "fecha_carga" if order == "reverse" else "id_reserva"
    _split_by(table_path(data_dir("sf0.001"), "reservas_brutas"), d, "reservas_brutas", by, parts, reverse=True)
    target = str(tmp_path / "t")
    SB.run_hotel_day_counts(spark, d, target, str(tmp_path / "ck"), max_files=1).awaitTermination()
    assert _rows(SB.hotel_day_counts_table(spark, target)) == _rows(_brute_force_counts(spark, data_dir("sf0.001")))


def test_latest_events_stream_matches_flattened_events(spark, tmp_path):
    d = str(tmp_path / "docs")
    os.makedirs(d)
    src = table_path(data_dir("sf0.01"), "eventos_api")
    table = pq.read_table(src).sort_by([("descargado_en", "descending")])
    for i in range(table.num_rows):
        pq.write_table(table.slice(i, 1), os.path.join(d, f"eventos_api-{i:03d}.parquet"))
    target, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    SE.run_latest_events(spark, d, target, ck, once=True, max_files=2).awaitTermination()
    got = SE.latest_events_table(spark, target)
    expected = E.flatten_events(spark, data_dir("sf0.01")).drop("n_documents")
    assert got.columns == expected.columns
    assert _rows(got) == _rows(expected)


@pytest.fixture
def feed_in_folder(spark, tmp_path):
    """Made-up versions of two bookings, written by Spark as a folder of several files."""
    def version(booking, stars, day):
        landed = dt.datetime(2025, 2, day)
        return (booking, "c", "Ana", "Sanz", "ana@red.example", False, 1, "Hotel Sol", stars, "2025-02-01", None, None, 9.5, "Sol", landed)

    rows = [version("r1", 3, 2), version("r1", 4, 5), version("r2", 5, 3)]
    spark.createDataFrame(rows, RAW_BOOKINGS).repartition(3).write.parquet(table_path(str(tmp_path), "reservas_brutas"))
    return str(tmp_path)


def test_hotel_day_counts_stream_reads_a_table_of_several_files(spark, feed_in_folder):
    assert _rows(SB.stream_hotel_day_counts(spark, feed_in_folder)) == [("Hotel Sol", dt.date(2025, 2, 1), 2)]


def test_latest_bookings_stream_reads_a_table_of_several_files(spark, feed_in_folder):
    got = SB.stream_latest_bookings(spark, feed_in_folder).select("id_reserva", "estrellas")
    assert _rows(got) == [("r1", 4), ("r2", 5)]


def test_latest_events_stream_reads_a_table_of_several_files(spark, tmp_path):
    def document(doc, title, day):
        entry = {"id": "e1", "title": title}
        return {"doc_id": doc, "descargado_en": dt.datetime(2025, 2, day), "ciudad_consulta": "Sol", "graph": [entry]}

    # Made-up documents: the second one has a newer version of the event.
    docs = spark.createDataFrame([document(1, "Old", 1), document(2, "New", 2)], EVENT_DOCUMENTS)
    docs.repartition(2).write.parquet(table_path(str(tmp_path), "eventos_api"))
    assert _rows(SE.stream_latest_events(spark, str(tmp_path)).select("id", "title")) == [("e1", "New")]
