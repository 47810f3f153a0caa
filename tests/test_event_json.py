"""Event documents as JSON text with missing, new and retyped fields."""

import datetime as dt

from reservia.plans.events import run_load_event_json

# Made-up answers of an events service; the third is cut short.
TEXTS = [
    '{"@graph": [{"id": 7, "title": "Feria", "dtstart": "2025-03-01 10:00:00.0", "recurrence": {"interval": "2", "days": ["SA"]},'
    ' "organization": "Museo", "address": {"area": {"locality": "ARVENA", "postal-code": 28001}}, "price": 3, "age": {"from": 5}},'
    ' {"id": "b", "dtstart": "soon", "recurrence": "weekly", "address": null, "organization": {"organization-name": "Teatro"}}]}',
    '{"@graph": {}}', '{"@graph": [{"id": "c"}]', "", None, "[1, 2]", '{"other": []}', '{"@graph": [3, null]}',
]


def test_drifting_fields_and_unreadable_texts(spark, scratch_path):
    when = dt.datetime(2025, 2, 1)
    documents = spark.createDataFrame([(i, when, t) for i, t in enumerate(TEXTS)], "doc_id long, descargado_en timestamp_ntz, json string")
    rows = {(r.doc_id, r.position): r for r in run_load_event_json(documents, f"{scratch_path}/bad").collect()}
    assert set(rows) == {(0, 1), (0, 2), (7, 1), (7, 2)}
    first, second = rows[0, 1], rows[0, 2]
    assert (first.id, first.title, first.interval_weeks, first.recurrence_days) == ("7", "Feria", 2, None)
    assert (first.organization_name, first.locality, first.postal_code) == ("Museo", "ARVENA", "28001")
    assert first.dtstart == dt.datetime(2025, 3, 1, 10) and first.new_fields == ["age", "price"]
    assert (second.id, second.dtstart, second.frequency, second.organization_name) == ("b", None, None, "Teatro")
    assert second.new_fields == [] and rows[7, 1].id is None
    bad = spark.read.parquet(f"{scratch_path}/bad")
    assert {r.doc_id: r.json for r in bad.collect()} == {i: TEXTS[i] for i in (2, 3, 4)}
