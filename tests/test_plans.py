"""Plan shapes and invariants that hold whatever the data size.

Plan checks read the physical plan printed by ``DataFrame.explain``: interval
jobs must stay equi-joins (no nested-loop or cartesian join), and no job in
the cleaning chain may evaluate Python row by row.
"""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from reservia.operators import cleaning, lookup
from reservia.plans import analytics as A
from reservia.plans import clean as C
from tests.conftest import data_dir

BANNED = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [A.events_during_stay, A.city_day_occupancy, A.events_per_city_day, C.clean_bookings],
    ids=lambda j: j.__name__,
)
def test_plan_has_no_nested_loop_or_python(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert not [b for b in BANNED if b in plan], plan


def test_lookup_fill_broadcasts_a_small_lookup(spark):
    # Parquet scans carry file sizes, so the static plan already broadcasts the small hotel table.
    d = data_dir("sf0.01")
    bookings = spark.read.parquet(f"{d}/dw_reservas.parquet").withColumn("nombre_hotel", F.lit(None).cast("string"))
    hotels = spark.read.parquet(f"{d}/dw_hoteles.parquet")
    plan = _plan(lookup.lookup_fill(bookings, hotels, "id_hotel", "nombre_hotel", "nombre_hotel"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan, plan


def test_dedup_is_idempotent(spark):
    raw = spark.read.parquet(f"{data_dir('odd')}/reservas_brutas.parquet")
    once = cleaning.dedup_rows(raw)
    twice = cleaning.dedup_rows(once)
    assert once.count() == twice.count() == raw.distinct().count()


@pytest.mark.parametrize("job", [A.flag_hotel_shares, A.flag_booking_shares, A.hotel_shares], ids=lambda j: j.__name__)
def test_shares_sum_to_one_hundred(spark, job):
    df = job(spark, data_dir("sf0.01"))
    pct = [c for c in df.columns if c.endswith("_pct")]
    assert pct
    sums = df.agg(*[F.sum(c).alias(c) for c in pct]).first()
    # Each share is rounded to 2 decimals, so the sum may be off by half a unit per row.
    tolerance = 0.005 * df.count() + 1e-9
    for c in pct:
        assert abs(sums[c] - 100) <= tolerance, (c, sums[c])
