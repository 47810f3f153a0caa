"""Event documents as raw JSON text, whose fields come, go and change type.

The text is parsed into Spark's variant type, which keeps whatever is there. Each
column then takes its field if that has, or reads as, the column's type. So a
field that is missing or turned into something else gives NULL in its column and
leaves the others alone, and new fields are reported by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reservia.functions.dates import event_timestamp
from reservia.sources.event_graph import GRAPH_ROW_COLUMNS
from reservia.sources.tables import EVENT_ENTRY


def split_readable(documents: DataFrame, text_col: str = "json") -> tuple[DataFrame, DataFrame]:
    """(documents with ``content``, their text as a variant; documents whose text is no JSON, or NULL)."""
    parsed = documents.withColumn("content", F.try_parse_json(text_col))
    return parsed.where("content is not null").drop(text_col), parsed.where("content is null").drop("content")


def _text(entry: Column, path: str) -> Column:
    """The field as text; NULL if it is an object or a list."""
    kind = F.schema_of_variant(F.try_variant_get(entry, path, "variant"))
    return F.when(~kind.rlike("^(OBJECT|ARRAY)"), F.try_variant_get(entry, path, "string"))


def json_event_rows(readable: DataFrame) -> DataFrame:
    """One typed row per entry of each document's ``@graph``, as ``read_event_graph`` gives them.

    ``readable`` has ``doc_id``, ``descargado_en`` and the variant ``content``. An
    organisation given as bare text is its name. ``new_fields`` names the
    entry's fields, in ascending order, that event documents don't usually
    have. Documents without such a list give no rows.
    """
    entries = readable.select(
        "doc_id", "descargado_en",
        F.posexplode(F.try_variant_get("content", '$["@graph"]', "array<variant>")).alias("pos", "e"),
    )
    e = F.col("e")
    area = "$.address.area"
    columns = {
        "position": (F.col("pos") + 1).cast("int"),
        "id": _text(e, "$.id"),
        "title": _text(e, "$.title"),
        "link": _text(e, "$.link"),
        "dtstart": event_timestamp(_text(e, "$.dtstart")),
        "dtend": event_timestamp(_text(e, "$.dtend")),
        "time": _text(e, "$.time"),
        "excluded_days": _text(e, '$["excluded-days"]'),
        "recurrence_days": _text(e, "$.recurrence.days"),
        "frequency": _text(e, "$.recurrence.frequency"),
        "interval_weeks": F.try_variant_get(e, "$.recurrence.interval", "int"),
        "locality": _text(e, f"{area}.locality"),
        "postal_code": _text(e, f'{area}["postal-code"]'),
        "street_address": _text(e, f'{area}["street-address"]'),
        "organization_name": F.coalesce(
            _text(e, '$.organization["organization-name"]'), _text(e, "$.organization")
        ),
    }
    names = F.map_keys(F.try_variant_get(e, "$", "map<string,variant>"))
    new = F.array_sort(F.array_except(F.coalesce(names, F.array()), F.lit(EVENT_ENTRY.fieldNames())))
    rows = entries.withColumns(columns)
    return rows.select(*GRAPH_ROW_COLUMNS, new.alias("new_fields"))
