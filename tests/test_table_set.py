"""Table sets: commits, refused writers and merges that touch few buckets."""

import pytest
from pyspark.sql import functions as F

from reservia import table_set as ts

COLUMNS = "id string, price double"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def tables(spark, scratch_path):
    rows = [(f"b{i}", float(i)) for i in range(500)] + [(None, 1.0), ("b7", 7.0), ("b8", -1.0)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch_path}/bookings")
    spark.createDataFrame([(1,)], "id int").write.parquet(f"{scratch_path}/hotels")
    return ts.open_tables(spark, scratch_path)


def test_tables_change_together_and_late_writers_are_refused(spark, tables):
    first = {t: ts.stage(tables, t, tables.read(t).limit(0)) for t in ("bookings", "hotels")}
    assert ts.open_tables(spark, tables.root).read("hotels").count() == 1
    ts.commit(tables, first)
    now = ts.open_tables(spark, tables.root)
    assert (now.version, now.read("bookings").count(), now.read("hotels").count()) == (1, 0, 0)
    assert tables.read("hotels").count() == 1  # queries of the old version go on
    with pytest.raises(ts.ConcurrentLoad):
        ts.commit(tables, {"hotels": ts.stage(tables, "hotels", tables.read("hotels"))})
    assert ts.open_tables(spark, tables.root).folders == now.folders


def test_merge_rewrites_only_buckets_with_changes(spark, tables):
    def merge(current, rows):
        merged = ts.merge_rows(current, "bookings", spark.createDataFrame(rows, COLUMNS), "id", 16)
        return merged, ts.commit(current, {"bookings": merged.folders}, {"bookings": merged.buckets})

    merged, now = merge(tables, [("b1", 100.0), ("new", 5.0), ("b2", 2.0)])
    expected = {(f"b{i}", float(i)) for i in range(500)} | {(None, 1.0), ("b8", -1.0), ("new", 5.0), ("b1", 100.0)}
    expected.discard(("b1", 1.0))
    assert (merged.added, merged.updated) == (1, 1)
    assert _rows(now.read("bookings")) == sorted(expected, key=str)

    merged, after = merge(now, [("b8", 8.0), ("b2", 2.0)])  # one of two differing copies stays
    assert (merged.added, merged.updated) == (0, 1)
    old, new = now.folders["bookings"], after.folders["bookings"]
    assert len([n for n in old if n != "columns" and old[n] != new[n]]) == 1
    assert _rows(after.read("bookings")) == sorted(expected - {("b8", -1.0)}, key=str)

    merged, same = merge(after, [("b8", 8.0), ("b1", 100.0)])
    assert (merged.added, merged.updated) == (0, 0) and same.folders == after.folders


def test_a_small_merge_does_not_shuffle_the_table(spark, tables, monkeypatch):
    few = spark.createDataFrame([("b1", 3.0)], COLUMNS)
    merged = ts.merge_rows(tables, "bookings", few, "id", 4)
    now = ts.commit(tables, {"bookings": merged.folders}, {"bookings": merged.buckets})
    plans = []
    write = ts._write_buckets

    def seen(rows, root, folder):
        plans.append(rows._jdf.queryExecution().sparkPlan().toString())
        return write(rows, root, folder)

    monkeypatch.setattr(ts, "_write_buckets", seen)
    ts.merge_rows(now, "bookings", few.withColumn("price", F.lit(4.0)), "id")
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]


def test_tables_without_rows(spark, scratch_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{scratch_path}/bookings")
    tables = ts.open_tables(spark, scratch_path)
    merged = ts.merge_rows(tables, "bookings", spark.createDataFrame([], COLUMNS), "id")
    assert (merged.added, merged.updated) == (0, 0)
    now = ts.commit(tables, {"bookings": merged.folders}, {"bookings": merged.buckets})
    assert now.read("bookings").count() == 0 and now.read("bookings").columns == ["id", "price"]
