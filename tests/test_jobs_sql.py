"""Raw-feed, event, cleaning and warehouse jobs compared with independent SQL run by DuckDB."""

import os

import pytest
from reservia.plans import warehouse as W
from reservia.table_set import open_tables
from tests.compare import assert_same_rows
from tests.conftest import data_dir, data_root


def _folders():
    out = ["sf0.01"]
    if os.path.isdir(os.path.join(data_root(), "odd")):
        out.append("odd")
    return out


def test_loaded_warehouse_tables_match_sql(spark, scratch_path):
    d = data_dir("sf0.01")
    W.load_warehouse_into(spark, d, scratch_path).collect()
    expected = {
        "dw_ciudad": W.DIM_CITY_SQL,
        "dw_eventos": W.DIM_EVENTS_SQL,
        "dw_hoteles": W.DIM_HOTELS_SQL,
        "dw_clientes": W.DIM_CLIENTS_SQL,
        "dw_reservas": f"select * from ({W.FACT_BOOKINGS_SQL}) where id_hotel is not null and id_cliente is not null",
        "reservas_sin_clave": f"select * from ({W.FACT_BOOKINGS_SQL}) where id_hotel is null or id_cliente is null",
    }
    for table, sql in expected.items():
        assert_same_rows(open_tables(spark, scratch_path).read(table), d, sql)
