"""Operators on small hand-made rows, compared with brute-force Python versions."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reservia import sinks
from reservia.operators import cleaning, entities, lookup, profiling
from reservia.operators.intervals import day_coverage, overlap_counts
from reservia.operators.ranking import global_row_number
from reservia.sinks import replace_table, write_table
from reservia.sources.listings import decode_entities
from reservia.streaming.upsert_log import current_rows, epoch_writer


def test_global_row_number_matches_sorted_order(spark):
    rnd = random.Random(7)
    keys = [(rnd.randint(0, 50), f"k{i}") for i in range(500)]
    df = spark.createDataFrame(keys, "a int, b string")
    got = {(r.a, r.b): r.rank for r in global_row_number(df, ["a", "b"], num_partitions=7).collect()}
    expected = {k: i + 1 for i, k in enumerate(sorted(keys))}
    assert got == expected


def test_global_row_number_empty_and_single(spark):
    empty = spark.createDataFrame([], "a int")
    assert global_row_number(empty, ["a"]).count() == 0
    one = spark.createDataFrame([(3,)], "a int")
    assert [r.rank for r in global_row_number(one, ["a"]).collect()] == [1]


def test_latest_version_and_dedup(spark):
    rows = [("r1", 1, 10.0), ("r1", 2, 11.0), ("r1", 2, 11.0), ("r2", 1, None), ("r2", 1, None)]
    df = spark.createDataFrame(rows, "id string, v int, p double")
    latest = sorted(tuple(r) for r in cleaning.latest_version(df, "id", "v").collect())
    assert latest == [("r1", 2, 11.0), ("r2", 1, None)]
    once = cleaning.dedup_rows(df)
    assert once.count() == 3 and cleaning.dedup_rows(once).count() == 3


def test_constant_values_fails_on_two_dates(spark):
    ok = spark.createDataFrame([("2025-03-01",), (None,), ("x",)], "d string")
    assert cleaning.constant_values(ok, ["d"]).first()[0] == dt.date(2025, 3, 1)
    none = spark.createDataFrame([("x",), (None,)], "d string")
    assert cleaning.constant_values(none, ["d"]).first()[0] is None
    bad = spark.createDataFrame([("2025-03-01",), ("2025-03-02",)], "d string")
    with pytest.raises(Exception, match="more than one distinct value"):
        cleaning.constant_values(bad, ["d"]).collect()


def test_impute_group_mean_keeps_values_and_rounds_ties(spark):
    rows = [
        ("a", "h", dt.date(2025, 1, 1), 100.00),
        ("b", "h", dt.date(2025, 1, 1), 100.25),
        ("c", "h", dt.date(2025, 1, 1), None),
        ("d", "h", None, None),
        ("e", "g", dt.date(2025, 1, 1), None),
        ("f", None, dt.date(2025, 1, 1), 50.0),
        ("g", None, dt.date(2025, 1, 1), None),
    ]
    df = spark.createDataFrame(rows, "id string, hotel string, d date, p double")
    out = {r.id: (r.p, r.imputed) for r in cleaning.impute_group_mean(df, "p", ["hotel", "d"], 2, ["d"], "imputed").collect()}
    assert float(out["a"][0]) == 100.0 and out["a"][1] is False
    assert float(out["c"][0]) == 100.13 and out["c"][1] is True
    assert out["d"] == (None, False)
    assert out["e"] == (None, False)
    assert float(out["g"][0]) == 50.0 and out["g"][1] is True


def test_lookup_fill_last_duplicate_wins_miss_and_filter(spark):
    df = spark.createDataFrame([(1, "x", True), (2, "y", True), (3, "z", False)], "k int, t string, f boolean")
    ref = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (3, "c", 1)], "k int, v string, o int")
    out = {r.k: r.t for r in lookup.lookup_fill(df, ref, "k", "v", "t", where=F.col("f"), order="o").collect()}
    assert out == {1: "b", 2: None, 3: "z"}
    assert lookup.lookup_fill(df, ref, "k", "v", "t", order="o").count() == df.count()


def test_pair_by_rank_cuts_at_shorter_list(spark):
    names = spark.createDataFrame([("n1", 1), ("n2", 2), ("n3", 3)], "name string, rank long")
    ids = spark.createDataFrame([(10, 1), (20, 2)], "id int, rank long")
    assert sorted(tuple(r) for r in entities.pair_by_rank(names, ids).collect()) == [(1, "n1", 10), (2, "n2", 20)]
    counts = entities.unpaired_counts(names, ids, "name", "id").first()
    assert (counts["unpaired_name"], counts["unpaired_id"]) == (1, 0)


def test_ordered_distinct_first_appearance(spark):
    df = spark.createDataFrame([("r3", "b"), ("r1", "a"), ("r2", "b"), ("r0", None)], "id string, v string")
    assert [(r.v, r.rank) for r in entities.ordered_distinct(df, "v", "id").orderBy("rank").collect()] == [("a", 1), ("b", 2)]


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_overlap_counts_match_brute_force(spark):
    rnd = random.Random(11)
    base = dt.date(2025, 1, 1)
    events = []
    for i in range(80):
        s = base + dt.timedelta(days=rnd.randint(0, 60))
        events.append((i, rnd.randint(1, 3), s, s + dt.timedelta(days=rnd.randint(0, 20))))
    stays = []
    for i in range(200):
        s = base + dt.timedelta(days=rnd.randint(-10, 90))
        stays.append((f"b{i}", rnd.randint(1, 4), s, s + dt.timedelta(days=rnd.randint(0, 7))))
    ev = spark.createDataFrame(events, "id_evento int, c int, fi date, ff date")
    st = spark.createDataFrame(stays, "id string, c int, a date, b date")
    got = {r.id: r.n_events for r in overlap_counts(st, ev, "c", "a", "b", "fi", "ff").collect()}
    expected = {
        sid: sum(1 for _, ec, fi, ff in events if ec == c and fi <= b and ff >= a) for sid, c, a, b in stays
    }
    assert got == expected



def test_day_coverage_matches_brute_force(spark):
    rnd = random.Random(3)
    base = dt.date(2025, 1, 1)
    a_rows = []
    for i in range(120):
        s = base + dt.timedelta(days=rnd.randint(0, 40))
        a_rows.append((rnd.randint(1, 3), s, s + dt.timedelta(days=rnd.randint(0, 6))))
    b_rows = []
    for i in range(40):
        s = base + dt.timedelta(days=rnd.randint(-5, 70))
        b_rows.append((rnd.randint(1, 4), s, s + dt.timedelta(days=rnd.randint(0, 15))))
    # Odd rows: a range with a NULL end (ignored), a repeated range, and a gap of empty days in group 9.
    a_rows += [(1, base, None), a_rows[0], (9, base, base), (9, base + dt.timedelta(days=10), base + dt.timedelta(days=11))]
    a = spark.createDataFrame(a_rows, "g int, s date, e date")
    b = spark.createDataFrame(b_rows, "g int, bs date, be date")
    got = sorted(tuple(r) for r in day_coverage([(a, "s", "e", "na"), (b, "bs", "be", "nb")], "g").collect())
    days = {(g, s + dt.timedelta(days=k)) for rows in (a_rows, b_rows) for g, s, e in rows if e for k in range((e - s).days + 1)}
    expected = sorted(
        (g, d, sum(1 for gg, s, e in a_rows if e and gg == g and s <= d <= e), sum(1 for gg, s, e in b_rows if gg == g and s <= d <= e))
        for g, d in days
    )
    assert got == expected


def test_profile_columns_match_pandas(spark):
    rows = [("a", 1, None), ("a", None, " "), (None, 2, "x"), ("b", 2, ""), ("a", 1, None)]
    df = spark.createDataFrame(rows, "s string, i int, t string")
    got = {r.column_name: tuple(r)[1:] for r in profiling.profile_columns(df).collect()}
    pdf = df.toPandas()
    for c, dtype in [("s", "string"), ("i", "int"), ("t", "string")]:
        col = pdf[c]
        n = len(col)
        nulls = int(col.isna().sum())
        distinct = col.dropna().nunique()
        dups = n - col.nunique(dropna=False)
        blanks = int(col.dropna().map(lambda v: str(v).strip() == "").sum()) if dtype == "string" else 0
        assert got[c] == (dtype, n - nulls, nulls, round(100 * nulls / n, 2), distinct, dups, blanks)


def test_profile_columns_does_not_copy_rows_for_each_column(spark):
    df = spark.createDataFrame([(1, "x", 2.5), (1, " ", None)], "a long, b string, c double")
    profile = profiling.profile_columns(df)
    assert "Expand" not in profile._jdf.queryExecution().executedPlan().toString()
    assert [(r.column_name, r.distinct_values, r.blanks) for r in profile.collect()] == [("a", 1, 0), ("b", 2, 1), ("c", 1, 0)]



def test_describe_categorical_ties_and_all_null(spark):
    df = spark.createDataFrame([("b", True, None), ("a", False, None), ("b", False, None), ("a", None, None)], "s string, f boolean, z string")
    got = {r.column_name: tuple(r)[1:] for r in profiling.describe_categorical(df).collect()}
    assert got == {"s": (4, 2, "a", 2), "f": (3, 2, "false", 2), "z": (0, 0, None, None)}


def test_describe_numeric_quartiles(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "x int")
    r = profiling.describe_numeric(df).first()
    assert tuple(r) == ("x", 4, 2.5, 1.29, 1.0, 1.75, 2.5, 3.25, 4.0)


def test_value_frequency_reports(spark):
    df = spark.createDataFrame([(v,) for v in ["a", "a", "b", "c", "c", "c", None, ""]], "v string")
    assert {r.value: (r.n, r.pct) for r in profiling.value_counts(df, "v").collect()} == {
        "a": (2, 28.57), "b": (1, 14.29), "c": (3, 42.86), "": (1, 14.29)
    }
    assert {r.n: (r.values, r.pct) for r in profiling.frequency_of_frequencies(df, "v").collect()} == {
        1: (2, 50.0), 2: (1, 25.0), 3: (1, 25.0)
    }
    tb = [(r.list, r.rank, r.value, r.n) for r in profiling.top_bottom_values(df, "v", k=2).collect()]
    assert sorted(tb) == [("bottom", 1, "", 1), ("bottom", 2, "b", 1), ("top", 1, "c", 3), ("top", 2, "a", 2)]


def test_replace_table_swaps_in_whole_result(spark, scratch_path):
    path = f"{scratch_path}/t"
    spark.range(3).write.parquet(path)
    replace_table(spark.read.parquet(path).withColumn("id", F.col("id") * 10), path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [0, 10, 20]


def test_write_table_refuses_an_existing_path(spark, scratch_path):
    path = f"{scratch_path}/t"
    write_table(spark.range(3), path)
    with pytest.raises(Exception):
        write_table(spark.range(5), path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [0, 1, 2]


def test_replayed_epoch_keeps_current_rows(spark, scratch_path):
    target = f"{scratch_path}/log"
    write = epoch_writer(target)
    write(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), 0)
    write(spark.createDataFrame([("a", 3)], "k string, v int"), 1)
    once = sorted(tuple(r) for r in current_rows(spark, target, ["k"], None, ["k", "v"]).collect())
    # The same batch written again, as after a failure before the checkpoint commit.
    write(spark.createDataFrame([("a", 3)], "k string, v int"), 1)
    twice = sorted(tuple(r) for r in current_rows(spark, target, ["k"], None, ["k", "v"]).collect())
    assert once == twice == [("a", 3), ("b", 2)]


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_row_numbers_of_a_large_table(spark, adaptive):
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        rows = spark.range(300_000).select(F.xxhash64("id").alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("more"))
        ranked = global_row_number(rows, ["key"])
        stats = ranked.agg(F.count("*"), F.min("rank"), F.max("rank"), F.count_distinct("rank")).first()
        assert tuple(stats) == (300_000, 1, 300_000, 300_000)
        before = F.lag("key").over(Window.partitionBy(F.floor(F.col("rank") / 1000)).orderBy("rank"))
        assert ranked.withColumn("before", before).where("before >= key").count() == 0
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_entities_are_decoded_once(spark):
    texts = ["Espa&ntilde;a", "Le&#243;n", "Le&#xF3;n", "A &amp;lt; B", "a&nbsp;b", "no &such; &#0; &", "&euro;5", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.t for r in rows.select("i", decode_entities(F.col("t")).alias("t")).orderBy("i").collect()]
    assert got == ["España", "León", "León", "A &lt; B", "a b", "no &such; &#0; &", "€5", "", None]


def test_rerun_after_a_swap_stopped_half_way(spark, scratch_path):
    path = f"{scratch_path}/t"
    sinks.replace_table(spark.range(3), path)
    os.rename(path, f"{path}.previous-00000000000000000001-stopped")  # as if stopped between the renames
    assert sinks.read_current(spark, path).count() == 3
    sinks.replace_table(sinks.read_current(spark, path).union(spark.range(3, 5)), path)
    sinks.append_rows(spark.range(5, 6), path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [0, 1, 2, 3, 4, 5]
    with pytest.raises(ValueError):
        sinks.append_rows(spark.range(2).withColumn("other", F.lit(1)), path)
