"""Job-level steps: writes, reruns, merges, failures, approximate answers, profiles of the raw feed."""

import duckdb
import pytest
from pyspark.sql import functions as F
from reservia.plans import analytics as A
from reservia.plans import clean as C
from reservia.plans import events as E
from reservia.plans import profiles as P
from reservia.plans import raw_feed as R
from reservia.plans import warehouse as W
from reservia.session import table_path
from reservia.sources.event_graph import read_event_graph
from reservia.sources.tables import MissingColumnsError
from reservia.table_set import open_tables
from tests.conftest import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_clean_bookings_has_one_row_per_booking(spark):
    d = data_dir("sf0.01")
    cleaned = C.clean_bookings(spark, d)
    raw = R.raw_bookings(spark, d)
    assert cleaned.count() == raw.select("id_reserva").distinct().count()
    assert cleaned.columns == C.CLEAN_COLUMNS
    types = dict(cleaned.dtypes)
    assert types["precio_noche"] == "decimal(16,4)" and types["id_hotel"] == "bigint"


def test_clean_bookings_rerun_gives_same_table(spark, scratch_path):
    d = data_dir("sf0.001")
    out = f"{scratch_path}/clean"
    first = _rows(C.run_clean_bookings(spark, d, out))
    second = _rows(C.run_clean_bookings(spark, d, out))
    assert first == second


def test_clean_bookings_requires_columns(spark):
    raw = R.raw_bookings(spark, data_dir("sf0.001")).drop("estrellas")
    with pytest.raises(MissingColumnsError):
        C.clean_from(raw, C.extract_competitor_listings(spark, data_dir("sf0.001")))


def test_event_reader_requires_graph(spark):
    docs = spark.read.parquet(table_path(data_dir("sf0.001"), "eventos_api")).drop("graph")
    with pytest.raises(MissingColumnsError):
        read_event_graph(docs)


def test_load_warehouse_writes_linked_tables(spark, scratch_path):
    counts = {r.table_name: r.rows for r in W.load_warehouse_into(spark, data_dir("sf0.001"), scratch_path).collect()}
    assert set(counts) == set(W.WAREHOUSE_TABLES) | {"reservas_sin_clave"}
    tables = {t: open_tables(spark, scratch_path).read(t) for t in W.WAREHOUSE_TABLES}
    audit = {r.rule: r.violations for r in W.audit_tables(tables).collect()}
    blocking = {k: v for k, v in audit.items() if k not in W.NON_BLOCKING_RULES}
    assert all(v == 0 for v in blocking.values()), blocking
    cleaned = C.clean_bookings(spark, data_dir("sf0.001")).count()
    assert counts["dw_reservas"] + counts["reservas_sin_clave"] == cleaned


def test_fact_bookings_with_keys_of_no_dimension_are_refused(spark, scratch_path):
    written = W.run_fact_bookings(spark, data_dir("sf0.001"), f"{scratch_path}/facts")
    assert written.count() == C.clean_bookings(spark, data_dir("sf0.001")).count()
    hotels = spark.createDataFrame([(1,)], "id_hotel int")
    clients = spark.createDataFrame([("C0ab",)], "id_cliente string")
    facts = spark.createDataFrame([(1, "C0ab"), (None, None)], "id_hotel int, id_cliente string")
    W.assert_fact_keys(facts, hotels, clients)
    with pytest.raises(W.MissingKeys):
        W.assert_fact_keys(facts, hotels.limit(0), clients)


def test_dedup_warehouse_bookings_sets_conflicts_aside(spark, scratch_path):
    d = data_dir("sf0.01")
    single = W.run_dedup_warehouse_bookings(spark, d, f"{scratch_path}/single", f"{scratch_path}/conflicts")
    conflicts = spark.read.parquet(f"{scratch_path}/conflicts")
    assert single.groupBy("id_reserva").count().where("count > 1").count() == 0
    assert single.join(conflicts, "id_reserva", "left_semi").count() == 0
    per_id = conflicts.groupBy("id_reserva").count()
    assert per_id.where("count < 2").count() == 0


def test_merge_twice_gives_same_table(spark, scratch_path):
    d = data_dir("sf0.001")
    spark.read.parquet(table_path(d, "dw_reservas")).write.parquet(f"{scratch_path}/dw_reservas")
    source = W.fact_bookings(spark, d)
    once = _rows(W.run_merge_into(spark, scratch_path, source))
    twice = _rows(W.run_merge_into(spark, scratch_path, source))
    assert once == twice
    assert len(once) == len(_rows(W.merge_new_bookings(spark, d)))


def test_approx_cardinality_within_five_percent(spark):
    d = data_dir("sf0.1")
    exact = R.cardinality_report(spark, d).first().asDict()
    approx = R.approx_cardinality_report(spark, d).first().asDict()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v, (k, approx[k], v)


def test_approx_iqr_quartiles_within_rank_error(spark):
    d = data_dir("sf0.1")
    approx = {r.id_hotel: r for r in A.approx_iqr_outliers(spark, d).collect()}
    prices = (
        A.facts(spark, d)
        .where((F.col("competencia") == F.lit(False)) & F.col("precio_noche").isNotNull())
        .groupBy("id_hotel")
        .agg(F.sort_array(F.collect_list("precio_noche")).alias("v"))
        .collect()
    )
    for row in prices:
        values, n, a = row.v, len(row.v), approx[row.id_hotel]
        assert a.n == n
        for q, p in ((a.q1, 0.25), (a.q3, 0.75)):
            ranks = [i for i, x in enumerate(values) if x == q]
            assert ranks and min(abs(i - p * (n - 1)) for i in ranks) <= 0.01 * n + 1
        assert a.outliers == sum(1 for x in values if x < a.lower or x > a.upper)


def _pandas_raw(folder):
    return duckdb.sql(f"select * from read_parquet('{table_path(data_dir(folder), 'reservas_brutas')}')").df()


def test_profile_and_describe_raw_feed_match_pandas(spark):
    pdf = _pandas_raw("sf0.01")
    d = data_dir("sf0.01")
    prof = {r.column_name: r for r in P.profile_columns(spark, d).collect()}
    for c in pdf.columns:
        col = pdf[c]
        assert prof[c].non_null == int(col.notna().sum())
        assert prof[c].distinct_values == col.dropna().nunique()
        assert prof[c].duplicates == len(col) - col.nunique(dropna=False)
    cat = {r.column_name: r for r in P.describe_categorical(spark, d).collect()}
    for c in ["nombre_hotel", "mail", "ciudad"]:
        counts = pdf[c].dropna().value_counts()
        top_n = counts.max()
        assert cat[c].freq == top_n
        assert cat[c].top == min(v for v, n in counts.items() if n == top_n)
        assert cat[c].unique == len(counts)
    num = {r.column_name: r for r in P.describe_numeric(spark, d).collect()}
    col = pdf["precio_noche"].dropna()
    assert num["precio_noche"]["count"] == len(col)
    assert num["precio_noche"].q50 == round(col.quantile(0.5), 2)
    assert abs(num["precio_noche"].std - col.std()) < 0.006


def test_select_weekend_events_stage_table(spark, scratch_path):
    out = E.run_select_weekend_events(spark, data_dir("sf0.001"), f"{scratch_path}/ev")
    assert _rows(out) == _rows(E.select_weekend_events(spark, data_dir("sf0.001")))


def test_second_load_replaces_the_first_and_a_refused_one_does_not(spark, scratch_path, monkeypatch):
    d = data_dir("sf0.001")
    first = _rows(W.load_warehouse_into(spark, d, f"{scratch_path}/dw"))
    assert _rows(W.load_warehouse_into(spark, d, f"{scratch_path}/dw")) == first
    before = _rows(open_tables(spark, f"{scratch_path}/dw").read("dw_hoteles"))

    def refuse(*_):
        raise ValueError("rule broken")

    monkeypatch.setattr(W, "audit_staged", refuse)
    with pytest.raises(ValueError):
        W.load_warehouse_into(spark, data_dir("sf0.01"), f"{scratch_path}/dw")
    assert _rows(open_tables(spark, f"{scratch_path}/dw").read("dw_hoteles")) == before


def test_quarantine_and_dimension_writes_replace_earlier_ones(spark, scratch_path):
    d = data_dir("sf0.001")
    for _ in range(2):
        R.write_quarantine(spark, d, f"{scratch_path}/valid", f"{scratch_path}/bad")
        cities = W.write_dimension(spark, d, "dw_ciudad", f"{scratch_path}/dw_ciudad")
    split = spark.read.parquet(f"{scratch_path}/valid").count() + spark.read.parquet(f"{scratch_path}/bad").count()
    assert split == R.raw_bookings(spark, d).count()
    assert _rows(cities) == _rows(W.dim_city(spark, d))
