"""Streaming job keeping the current version of each API event.

Event documents arrive as Parquet files in any order; each batch explodes its
documents, keeps the latest entry per event id within the batch and upserts
it into an epoch log. The current table takes, per id, the entry of the
document with the latest download time (then larger document id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reservia.operators.events import FLAT_COLUMNS
from reservia.session import scratch_dir
from reservia.sources.event_graph import entry_fields, explode_graph
from reservia.sources.tables import EVENT_DOCUMENTS, stream_table
from reservia.streaming.upsert_log import current_rows, epoch_writer, reduce_batch

STATE_COLUMNS = FLAT_COLUMNS + ["doc_id", "_neg_position"]


def _entries(batch: DataFrame) -> DataFrame:
    fields = entry_fields("e")
    exploded = explode_graph(batch).where(F.col("e.id").isNotNull())
    return exploded.select(
        *[F.col("descargado_en") if c == "descargado_en" else fields[c] for c in FLAT_COLUMNS],
        "doc_id",
        (-F.col("position")).alias("_neg_position"),
    )


def _order() -> F.Column:
    return F.struct("descargado_en", "doc_id", "_neg_position")


def run_latest_events(
    spark: SparkSession, source_dir: str, target: str, checkpoint: str, once: bool = True,
    max_files: int | None = None, file_glob: str = "eventos_api*.parquet",
) -> StreamingQuery:
    docs = stream_table(spark, source_dir, file_glob, EVENT_DOCUMENTS, max_files)
    write = epoch_writer(target)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write(reduce_batch(_entries(batch), ["id"], _order()), batch_id)

    w = docs.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="30 seconds")
    return w.start()


def latest_events_table(spark: SparkSession, target: str) -> DataFrame:
    """Current event table: one flat row per event id."""
    return current_rows(spark, target, ["id"], _order, STATE_COLUMNS).select(*FLAT_COLUMNS)


def stream_latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the event stream over the documents in ``data_dir`` to completion and return its table."""
    run = scratch_dir(spark, "stream_latest_events")
    q = run_latest_events(spark, data_dir, f"{run}/table", f"{run}/checkpoint")
    q.awaitTermination()
    return latest_events_table(spark, f"{run}/table")
