"""Reader for event documents: one typed row per entry of each document's graph.

Each document row holds a ``graph`` array of nested event objects. The reader
explodes it with its 1-based position, parses the start and end timestamps and
lifts the nested recurrence, address and organisation fields into columns
(NULL when any struct on the path is NULL). Text stays as given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reservia.functions.dates import event_timestamp
from reservia.sources.tables import MissingColumnsError, require_columns

GRAPH_ROW_COLUMNS = [
    "doc_id",
    "position",
    "descargado_en",
    "id",
    "title",
    "link",
    "dtstart",
    "dtend",
    "time",
    "excluded_days",
    "recurrence_days",
    "frequency",
    "interval_weeks",
    "locality",
    "postal_code",
    "street_address",
    "organization_name",
]


def explode_graph(documents: DataFrame, graph_col: str = "graph") -> DataFrame:
    """Documents -> (doc_id, descargado_en, position, e) with ``e`` the raw entry struct."""
    require_columns(documents, ["doc_id", "descargado_en"], "event documents")
    if graph_col not in documents.columns:
        raise MissingColumnsError(f"event documents lack the '{graph_col}' array")
    return documents.select(
        "doc_id",
        "descargado_en",
        F.posexplode(graph_col).alias("pos0", "e"),
    ).select("doc_id", "descargado_en", (F.col("pos0") + 1).cast("int").alias("position"), "e")


def entry_fields(e: str = "e") -> dict[str, Column]:
    """Typed columns of one raw event entry struct ``e``, by output name."""
    area = F.col(f"{e}.address.area")
    cols = [
        F.col(f"{e}.id").alias("id"),
        F.col(f"{e}.title").alias("title"),
        F.col(f"{e}.link").alias("link"),
        event_timestamp(F.col(f"{e}.dtstart")).alias("dtstart"),
        event_timestamp(F.col(f"{e}.dtend")).alias("dtend"),
        F.col(f"{e}.time").alias("time"),
        F.col(f"{e}.`excluded-days`").alias("excluded_days"),
        F.col(f"{e}.recurrence.days").alias("recurrence_days"),
        F.col(f"{e}.recurrence.frequency").alias("frequency"),
        F.col(f"{e}.recurrence.interval").cast("int").alias("interval_weeks"),
        area.getField("locality").alias("locality"),
        area.getField("postal-code").alias("postal_code"),
        area.getField("street-address").alias("street_address"),
        F.col(f"{e}.organization").getField("organization-name").alias("organization_name"),
    ]
    names = [n for n in GRAPH_ROW_COLUMNS if n not in ("doc_id", "position", "descargado_en")]
    return dict(zip(names, cols))


def read_event_graph(documents: DataFrame) -> DataFrame:
    """One typed row per graph entry per document (copies included)."""
    exploded = explode_graph(documents)
    return exploded.select("doc_id", "position", "descargado_en", *entry_fields("e").values())
