"""Date-interval operators: events running per day, events overlapping a stay.

Counting overlaps:

An inequality join between bookings and events would be a nested-loop join,
and an equi-join on (city, day) would emit every booking-event pair of a busy
city-day. Instead the overlap count is answered from prefix counts:

    events overlapping [a, b] = #(start <= b) - #(end < a)

(every event ending before ``a`` also starts before ``b``). Both prefix counts
come from one small per-city calendar table (cities x days covered by events),
so each booking needs two equi-join lookups and no pairs are ever formed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def days_running(events: DataFrame, start: str, end: str, out: str = "dia") -> DataFrame:
    """One row per event and day from ``start`` to ``end`` inclusive."""
    return events.withColumn(out, F.explode(F.sequence(F.col(start), F.col(end))))


def prefix_calendar(events: DataFrame, group: str, start: str, end: str) -> DataFrame:
    """Per group and day of the groups' event span: events started by that day, ended by that day.

    Columns: group, dia, started (count with start <= dia), ended (count with
    end <= dia), first_day, last_day (span of the group).
    """
    span = events.groupBy(group).agg(F.min(start).alias("first_day"), F.max(end).alias("last_day"))
    calendar = span.withColumn("dia", F.explode(F.sequence("first_day", "last_day")))
    starts = events.groupBy(group, F.col(start).alias("dia")).agg(F.count(F.lit(1)).alias("_s"))
    ends = events.groupBy(group, F.col(end).alias("dia")).agg(F.count(F.lit(1)).alias("_e"))
    per_day = calendar.join(starts, [group, "dia"], "left").join(ends, [group, "dia"], "left")
    # One group's calendar spans only the days its events cover.
    running = Window.partitionBy(group).orderBy("dia").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        group,
        "dia",
        "first_day",
        "last_day",
        F.sum(F.coalesce("_s", F.lit(0))).over(running).alias("started"),
        F.sum(F.coalesce("_e", F.lit(0))).over(running).alias("ended"),
    )


def overlap_counts(
    spans: DataFrame,
    events: DataFrame,
    group: str,
    span_start: str,
    span_end: str,
    event_start: str,
    event_end: str,
    out: str = "n_events",
) -> DataFrame:
    """Add to each span row the number of events of its group overlapping [span_start, span_end].

    Events must have ``event_start <= event_end``; spans must have
    ``span_start <= span_end``. Rows of groups without events get 0.
    """
    cal = prefix_calendar(events, group, event_start, event_end)
    totals = cal.groupBy(group).agg(
        F.max("started").alias("_total"), F.min("first_day").alias("_lo"), F.max("last_day").alias("_hi")
    )
    started = cal.select(
        F.col(group).alias("_g1"), F.col("dia").alias("_d1"), F.col("started").alias("_started")
    )
    ended = cal.select(
        F.col(group).alias("_g2"), F.col("dia").alias("_d2"), F.col("ended").alias("_ended")
    )
    s = spans.join(totals, group, "left")
    # Clamp the lookup days into the calendar; outside it the counts are 0 or total.
    b = F.least(F.col(span_end), F.col("_hi"))
    a1 = F.least(F.date_sub(F.col(span_start), 1), F.col("_hi"))
    s = s.withColumn("_b", F.when(F.col(span_end) >= F.col("_lo"), b)).withColumn(
        "_a", F.when(F.date_sub(F.col(span_start), 1) >= F.col("_lo"), a1)
    )
    s = s.join(started, (s[group] == started["_g1"]) & (s["_b"] == started["_d1"]), "left")
    s = s.join(ended, (s[group] == ended["_g2"]) & (s["_a"] == ended["_d2"]), "left")
    n = F.coalesce(F.col("_started"), F.lit(0)) - F.coalesce(F.col("_ended"), F.lit(0))
    return s.withColumn(out, n.cast("bigint")).drop(
        "_total", "_lo", "_hi", "_a", "_b", "_g1", "_d1", "_started", "_g2", "_d2", "_ended"
    )


def day_coverage(ranges: list[tuple[DataFrame, str, str, str]], group: str) -> DataFrame:
    """Per group and day: for each ``(frame, start, end, name)``, how many of its ranges cover the day.

    Ranges are inclusive and rows with a NULL bound are ignored. Each range
    emits 1 on its start day and -1 on the day after its end (one pass over
    each input); the deltas are summed per (group, day) with partial
    aggregation before the shuffle, so what is left has one row per group and
    change day however many ranges there are. One window over each group's
    change days gives the running counts and the next change day, and each
    change day is expanded to the days before the next one. Days where every
    count is 0 are left out. Output columns: group, ``dia``, one bigint column
    per name.
    """
    names = [name for *_, name in ranges]
    parts = []
    for df, start, end, name in ranges:
        valid = df.where(F.col(start).isNotNull() & F.col(end).isNotNull())
        edges = F.explode(
            F.array(
                F.struct(F.col(start).alias("dia"), F.lit(1).cast("bigint").alias("d")),
                F.struct(F.date_add(F.col(end), 1).alias("dia"), F.lit(-1).cast("bigint").alias("d")),
            )
        )
        e = valid.select(group, edges.alias("_e"))
        parts.append(
            e.select(group, F.col("_e.dia").alias("dia"), *[(F.col("_e.d") if n == name else F.lit(0).cast("bigint")).alias(n) for n in names])
        )
    deltas = reduce(lambda a, b: a.unionByName(b), parts).groupBy(group, "dia").agg(
        *[F.sum(n).alias(n) for n in names]
    )
    # One group's window holds only its change days, at most two per calendar day.
    by_day = Window.partitionBy(group).orderBy("dia")
    running = by_day.rowsBetween(Window.unboundedPreceding, 0)
    counted = deltas.select(
        group,
        F.col("dia").alias("_from"),
        F.lead("dia").over(by_day).alias("_next"),
        *[F.sum(n).over(running).cast("bigint").alias(n) for n in names],
    ).where(reduce(lambda a, b: a | b, [F.col(n) > 0 for n in names]))
    # A positive count is always closed by a later change day, so _next is set.
    return counted.select(
        group, F.explode(F.sequence("_from", F.date_sub("_next", 1))).alias("dia"), *names
    )
