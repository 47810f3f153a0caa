"""Jobs about clients: keys that split back, matching of misspelt records, and stored daily summaries."""

from itertools import product

from pyspark.sql import functions as F

from reservia.functions.keys import join_key, split_key
from reservia.operators.asof import with_latest_known
from reservia.plans import clients
from reservia.sources.tables import read_table
from tests.conftest import data_dir


def test_keys_split_back_and_differ(spark):
    parts = [None, "", "|", "\\", "\\N", "N", "a|b", "a\\", "\\|", "$1", "line\nbreak|", "x" * 50_000 + "|"]
    pairs = spark.createDataFrame(list(product(parts, parts)), "a string, b string")
    keyed = pairs.withColumn("key", join_key(F.col("a"), F.col("b")))
    first, second = split_key(F.col("key"))
    assert keyed.where(~(first.eqNullSafe(F.col("a")) & second.eqNullSafe(F.col("b")))).count() == 0
    assert keyed.select("key").distinct().count() == len(parts) ** 2 and keyed.where("key is null").count() == 0


def test_shared_clients_are_close_to_the_exact_counts(spark):
    d = data_dir("sf0.1")
    hotels = read_table(spark, d, "dw_hoteles").select("id_hotel", "competencia")
    exact = read_table(spark, d, "dw_reservas").where("id_cliente is not null").join(hotels, "id_hotel")
    got = clients.client_overlap(spark, d).collect()
    assert len({(r.hasta, r.dias) for r in got}) == len(got) > 50
    for row in sorted(got)[::15]:
        period = exact.where(F.col("fecha_reserva").between(F.date_sub(F.lit(row.hasta), row.dias - 1), F.lit(row.hasta)))
        sides = period.groupBy("id_cliente").agg(F.every("competencia").alias("theirs"), F.some("competencia").alias("any"))
        own, theirs, everyone = sides.agg(F.count_if(~F.col("theirs")), F.count_if("any"), F.count("*")).first()
        both = own + theirs - everyone
        for value, true in zip(row[2:], (own, theirs, both), strict=True):
            assert abs(value - true) <= 0.05 * everyone


def test_latest_known_value(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 3), ("a", 3), ("a", 9), ("b", 5), (None, 5), ("a", None)], "k string, day int")
    known = spark.createDataFrame([("a", 3, 30), ("a", 5, None), ("c", 1, 1), (None, 1, 7)], "k string, since int, v int")
    got = with_latest_known(rows, known, "k", "day", "since", ["v"]).collect()
    expected = [("a", 1, None, None), ("a", 3, 3, 30), ("a", 3, 3, 30), ("a", 9, 5, None), ("b", 5, None, None),
                (None, 5, None, None), ("a", None, None, None)]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
