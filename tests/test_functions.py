"""Column functions on small hand-made rows, including odd ones."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from reservia.functions import (
    capitalize,
    day_code,
    dmy_date,
    event_timestamp,
    first_word,
    initial,
    is_blank,
    name_key,
    own_or_competitor_label,
    parse_price_text,
    pct_of_counts,
    strict_date,
)
from reservia.functions.exact import round_ratio


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strict_date_rejects_bad_text(spark):
    got = _one(spark, strict_date, ["2025-02-06", "2025-02-30", "31/01/2025", "sin fecha", "", " 2025-02-06", "2025-2-6", None])
    assert got == [dt.date(2025, 2, 6), None, None, None, None, None, None, None]


def test_event_timestamp_fraction_digits(spark):
    got = _one(spark, event_timestamp, [
        "2025-03-01 10:00:00.0", "2025-03-01 10:00:00.123456", "2025-03-01 10:00:00", "2025-03-01 10:00:00.1234567",
        "2025-02-30 10:00:00.0", "", None,
    ])
    assert got == [
        dt.datetime(2025, 3, 1, 10), dt.datetime(2025, 3, 1, 10, 0, 0, 123456), None, None, None, None, None,
    ]


def test_dmy_date_whole_tokens(spark):
    got = _one(spark, dmy_date, ["1/3/2025", "01/03/2025", " 2/3/2025 ", "11/3/2025", "31/2/2025", "x", ""])
    assert got == [dt.date(2025, 3, 1), dt.date(2025, 3, 1), dt.date(2025, 3, 2), dt.date(2025, 3, 11), None, None, None]


def test_day_codes(spark):
    df = spark.createDataFrame([(dt.date(2025, 3, 1),), (dt.date(2025, 3, 3),)], "d date")
    assert [r[0] for r in df.select(day_code("d")).collect()] == ["SA", "MO"]


def test_price_text(spark):
    got = _one(spark, parse_price_text, ["153€", "1.234,50 €", "  99 €", "Consultar", "", None, "12,5"])
    assert got == [Decimal("153.00"), Decimal("1234.50"), Decimal("99.00"), None, None, None, Decimal("12.50")]


def test_name_key_and_initials(spark):
    df = spark.createDataFrame(
        [("Ána", "Pérez"), ("JUAN LUIS", ""), (None, "x"), ("a.b", "c"), (" Eva", "Sol")], "n string, a string"
    )
    rows = df.select(name_key("n", "a"), initial("n"), initial("a")).collect()
    assert [tuple(r) for r in rows] == [
        ("ána.pérez", "á", "p"),
        ("juan luis.", "j", ""),
        (None, "", "x"),
        ("a.b.c", "a", "c"),
        (" eva.sol", " ", "s"),
    ]


def test_capitalize_is_not_initcap(spark):
    got = _one(spark, capitalize, ["Castrelo De MAR", "valdoria ", "", None])
    assert got == ["Castrelo de mar", "Valdoria ", "", None]


def test_first_word_default(spark):
    got = _one(spark, lambda c: first_word(c, "MADRID"), ["SANTA OLVENA CENTRO", "  LUCENDA", "", "   ", None])
    assert got == ["SANTA", "LUCENDA", "MADRID", "MADRID", "MADRID"]


def test_blank_and_label(spark):
    assert _one(spark, is_blank, ["", " \t", "a", None]) == [True, True, False, None]
    assert _one(spark, own_or_competitor_label, [True, False, None], "v boolean") == ["Competencia", "Propios", None]


def test_rounding_ties_go_away_from_zero(spark):
    df = spark.createDataFrame([(5, 2), (1, 8), (-5, 2), (7, 0), (25, 10)], "s long, n long")
    assert [r[0] for r in df.select(round_ratio("s", "n", 0)).collect()] == [3.0, 0.0, -3.0, None, 3.0]
    assert [r[0] for r in df.select(round_ratio("s", "n", 2)).collect()] == [2.5, 0.13, -2.5, None, 2.5]
    shares = spark.createDataFrame([(1, 8), (1, 3), (2, 3)], "n long, t long")
    assert [r[0] for r in shares.select(pct_of_counts("n", "t")).collect()] == [12.5, 33.33, 66.67]
