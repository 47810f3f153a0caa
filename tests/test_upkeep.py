"""Loading batches into a written warehouse, removing cities, and reports on hand-worked rows."""

from decimal import Decimal

import pytest

from reservia import table_set
from reservia.plans import profiles, upkeep
from reservia.plans.warehouse import WAREHOUSE_TABLES
from reservia.sources.tables import read_table
from reservia.table_set import open_tables
from tests.conftest import data_dir


def _rows(spark, folder):
    tables = open_tables(spark, folder)
    return {t: sorted(map(str, tables.read(t).collect())) for t in WAREHOUSE_TABLES}


def _written_warehouse(spark, folder):
    """Plain copies of the warehouse tables in ``folder``; returns the data folder of a new batch."""
    for table in WAREHOUSE_TABLES:
        read_table(spark, data_dir("sf0.001"), table).write.parquet(f"{folder}/{table}")
    return data_dir("sf0.001")


def test_batch_and_city_change_written_tables_once(spark, scratch_path):
    d = _written_warehouse(spark, scratch_path)
    before = _rows(spark, scratch_path)
    added = upkeep.run_load_booking_batch(spark, d, scratch_path)
    loaded = _rows(spark, scratch_path)
    for table in ("dw_ciudad", "dw_hoteles", "dw_clientes"):
        assert len(loaded[table]) == len(before[table]) + added[table] and set(before[table]) <= set(loaded[table])
    again = upkeep.run_load_booking_batch(spark, d, scratch_path)
    assert not any(again.values()) and _rows(spark, scratch_path) == loaded
    assert added["dw_reservas"] > 0 and open_tables(spark, scratch_path).version == 1

    upkeep.run_delete_city(spark, scratch_path, " VALDORIA")
    left = {t: open_tables(spark, scratch_path).read(t) for t in WAREHOUSE_TABLES}
    assert not any(rows.where("deleted").count() for rows in upkeep.mark_city(left, "valdoria").values())
    assert 0 < left["dw_ciudad"].count() < len(loaded["dw_ciudad"])


class Stopped(Exception):
    pass


@pytest.mark.parametrize("step", [1, 3, 4])  # writing buckets, staging another table, committing
def test_a_load_stopped_at_any_write_leaves_all_tables(spark, scratch_path, monkeypatch, step):
    d = _written_warehouse(spark, scratch_path)
    before = _rows(spark, scratch_path)
    steps = iter(range(100))

    def stopping(work):
        def run(*args, **kwargs):
            if next(steps) == step:
                raise Stopped
            return work(*args, **kwargs)

        return run

    # A load merges the bookings, stages the three other tables and commits.
    for module, name in ((upkeep, "merge_rows"), (table_set, "_write_buckets"), (upkeep, "stage"), (upkeep, "commit")):
        monkeypatch.setattr(module, name, stopping(getattr(module, name)))
    with pytest.raises(Stopped):
        upkeep.run_load_booking_batch(spark, d, scratch_path)
    assert _rows(spark, scratch_path) == before


def test_sampled_rows_are_rows_of_the_table(spark):
    table = read_table(spark, data_dir("sf0.001"), "dw_ciudad")
    assert profiles.sample_rows(spark, data_dir("sf0.001")).count() == 5
    assert sorted(profiles.sample_rows(spark, data_dir("sf0.001"), "dw_ciudad", 99).collect()) == sorted(table.collect())
