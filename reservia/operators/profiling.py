"""Column profiling, value frequencies, quartiles and outliers.

Per-column statistics are aggregated and then unpivoted to one row per column;
exact distinct counts take an aggregate for each column. Exact quantiles are read off at their
positions in the sorted distinct values, each counted once; the ``approx``
variants use ``percentile_approx``. Top values of a column are found with two grouped aggregates (largest
count, then smallest value at that count) so no column's values are ever
gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reservia.functions.money import pct_of_counts
from reservia.functions.text import is_blank
from reservia.operators.ranking import running_total

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def profile_columns(df: DataFrame, approx: bool = False) -> DataFrame:
    """One row per column: type, non-NULL, NULL, NULL %, distinct, duplicates, blanks.

    ``duplicates`` = rows - distinct values counting NULL as one value;
    ``blanks`` = non-NULL strings empty after removing white space (0 for
    other types). With ``approx``, distinct counts are HyperLogLog++ estimates.

    Exact counts take each column in an aggregate of its own, which reads only
    that column: counting them together would copy every row once per column
    and hold the distinct values of all of them in one task.
    """
    if approx:
        return _profile(df, approx)
    return reduce(DataFrame.unionAll, [_profile(df.select(F.col(f"`{c}`")), approx) for c in df.columns])


def _profile(df: DataFrame, approx: bool) -> DataFrame:
    """:func:`profile_columns` with all columns in one aggregate."""
    fields = df.schema.fields
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        distinct = F.approx_count_distinct(c) if approx else F.count_distinct(c)
        aggs += [
            F.count(c).alias(f"_nn{i}"),
            distinct.alias(f"_d{i}"),
            (F.count_if(is_blank(c)) if isinstance(f.dataType, T.StringType) else F.lit(0)).alias(f"_b{i}"),
        ]
    one = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        nulls = F.col("_rows") - F.col(f"_nn{i}")
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_nn{i}").cast("bigint").alias("non_null"),
                nulls.cast("bigint").alias("nulls"),
                F.when(F.col("_rows") == 0, F.lit(0.0))
                .otherwise(pct_of_counts(nulls, F.col("_rows")))
                .alias("null_pct"),
                F.col(f"_d{i}").cast("bigint").alias("distinct_values"),
                (
                    F.col("_rows")
                    - F.col(f"_d{i}")
                    - F.when(nulls > 0, F.lit(1)).otherwise(F.lit(0))
                ).cast("bigint").alias("duplicates"),
                F.col(f"_b{i}").cast("bigint").alias("blanks"),
            )
        )
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def profile_table(df: DataFrame) -> DataFrame:
    """One row: rows, columns, exact duplicate rows."""
    per_row = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Per non-NULL value: n rows and pct of non-NULL rows (2 decimals)."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    )
    total = df.agg(F.count(column).alias("t")).scalar()
    return counts.select("value", "n", pct_of_counts(F.col("n"), total).alias("pct"))


def top_bottom_values(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The ``k`` most and ``k`` least frequent non-NULL values (ties: smaller value), ranked."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    )
    def ranked(name: str, order: list[Column]) -> DataFrame:
        top = counts.orderBy(*order).limit(k)
        # At most k rows remain after the top-k, so this window is tiny.
        return top.select(
            F.lit(name).alias("list"),
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
            F.col("value").cast("string").alias("value"),
            "n",
        )

    return ranked("top", [F.col("n").desc(), F.col("value").asc()]).unionByName(
        ranked("bottom", [F.col("n").asc(), F.col("value").asc()])
    )


def frequency_of_frequencies(df: DataFrame, column: str) -> DataFrame:
    """Per occurrence count n: how many distinct values occur exactly n times, and their %."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    freq = counts.groupBy("n").agg(F.count(F.lit(1)).alias("values"))
    total = counts.agg(F.count(F.lit(1)).alias("t")).scalar()
    return freq.select("n", "values", pct_of_counts(F.col("values"), total).alias("pct"))


def _text_of(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast("string")


def describe_categorical(df: DataFrame) -> DataFrame:
    """Per string or boolean column: count, distinct, most frequent value (as text) and its count.

    The table is unpivoted to (column, value) pairs and counted once; count,
    distinct and the top value all come from that one count table. Ties for
    the top value go to the smallest text.
    """
    fields = [f for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.BooleanType))]
    pairs = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        _text_of(F.col(f"`{f.name}`"), f.dataType).alias("value"),
                    )
                    for f in fields
                ]
            )
        ).alias("p")
    ).select("p.*").where(F.col("value").isNotNull())
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("freq"))
    per_column = counts.groupBy("column_name").agg(
        F.sum("freq").alias("count"), F.count(F.lit(1)).alias("unique"), F.max("freq").alias("_max")
    )
    top = (
        counts.join(per_column.select("column_name", "_max"), "column_name")
        .where(F.col("freq") == F.col("_max"))
        .groupBy("column_name")
        .agg(F.min("value").alias("top"), F.max("freq").alias("freq"))
    )
    names = df.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(f.name) for f in fields])).alias("column_name")
    )
    return (
        names.join(per_column, "column_name", "left")
        .join(top, "column_name", "left")
        .select(
            "column_name",
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            F.coalesce(F.col("unique"), F.lit(0)).cast("bigint").alias("unique"),
            "top",
            F.col("freq").cast("bigint").alias("freq"),
        )
    )


def _exact_mean_input(c: Column, dtype: T.DataType) -> Column:
    """Integers and decimals are averaged exactly as decimals; floating columns as doubles."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.cast("decimal(20,0)")
    if isinstance(dtype, T.DecimalType):
        return c
    return c.cast("double")


def describe_numeric(df: DataFrame) -> DataFrame:
    """Per integer or floating column: count, mean, sample std, min, quartiles, max (2 decimals).

    Each value of a column is counted once, and the quartiles are read off at
    their positions in the sorted values. Those stay spread over the
    partitions, so no task holds all distinct values of a column.
    """
    fields = [f for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    stats, cells = [], []
    for f in fields:
        given = F.col(f"`{f.name}`")
        c = given.cast("double")
        stats.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.count(c).alias("count"),
                F.round(F.avg(_exact_mean_input(given, f.dataType)), 2).cast("double").alias("mean"),
                F.round(F.stddev_samp(c), 2).alias("std"),
                F.round(F.min(c), 2).alias("min"),
                F.round(F.max(c), 2).alias("max"),
            )
        )
        cells.append(F.struct(F.lit(f.name).alias("column_name"), c.alias("value")))
    one = df.agg(F.array(*stats).alias("stats"))
    values = df.select(F.explode(F.array(*cells)).alias("c")).select("c.*")
    frequencies = value_frequencies(values, ["column_name"], "value")
    quartiles = _quartiles(running_total(frequencies, ["column_name"], ["value"], "frequency", "_upto"), ["column_name"])
    return one.select(F.inline("stats")).join(quartiles, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min",
        *[F.round(F.col("_q")[i], 2).alias(name) for i, name in enumerate(("q25", "q50", "q75"))],
        "max",
    )


def value_frequencies(values: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Each non-NULL value of each group once, as ``value``, with its ``frequency``."""
    v = F.col(value).cast("double")
    return values.where(v.isNotNull()).groupBy(*group, v.alias("value")).agg(F.count("*").alias("frequency"))


def _fences(stats: DataFrame, group: Sequence[str]) -> DataFrame:
    """Name the three quartiles in the array ``_q`` and add the 1.5 x IQR fences."""
    q1, median, q3 = (F.col("_q")[i] for i in range(3))
    reach = F.lit(1.5) * (q3 - q1)
    return stats.select(
        *group, "n", q1.alias("q1"), median.alias("median"), q3.alias("q3"),
        (q1 - reach).alias("lower"), (q3 + reach).alias("upper"),
    )


def quartile_limits(frequencies: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group: n, exact quartiles and the 1.5 x IQR fences, from ``value_frequencies``.

    A running sum over the sorted values tells which of them stand at the
    quartiles' positions; a quartile between two values is interpolated.
    """
    upto = F.sum("frequency").over(
        Window.partitionBy(*group).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    )
    return _fences(_quartiles(frequencies.withColumn("_upto", upto), group), group)


def _quartiles(counted: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group: n and the three quartiles ``_q``, from values with ``frequency`` and running total ``_upto``."""
    totals = counted.groupBy(*group).agg(F.sum("frequency").alias("n"))
    placed = counted.join(totals, list(group))

    def at(position: Column) -> Column:
        here = (F.col("_upto") - F.col("frequency") <= position) & (position < F.col("_upto"))
        return F.max(F.when(here, F.col("value")))

    quartiles = []
    for share in (0.25, 0.5, 0.75):
        position = (F.col("n") - 1) * share
        quartiles += [at(F.floor(position)), at(F.ceil(position))]
    found = placed.groupBy(*group, "n").agg(F.array(*quartiles).alias("_at"))
    between = [
        F.col("_at")[2 * i] + (F.col("_at")[2 * i + 1] - F.col("_at")[2 * i])
        * ((F.col("n") - 1) * share - F.floor((F.col("n") - 1) * share))
        for i, share in enumerate((0.25, 0.5, 0.75))
    ]
    return found.withColumn("_q", F.array(*between))


def approx_quartile_limits(values: DataFrame, group: Sequence[str], value: str, accuracy: int) -> DataFrame:
    """As ``quartile_limits``, but from the values themselves and with estimated quartiles."""
    v = F.col(value).cast("double")
    quartiles = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).cast("array<double>")
    return _fences(values.groupBy(*group).agg(F.count(v).alias("n"), quartiles.alias("_q")), group)


def fence_counts(frequencies: DataFrame, limits: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group: the limits plus outliers (outside the fences) and whisker ends (inside them)."""
    inside = F.col("value").between(F.col("lower"), F.col("upper"))
    return frequencies.join(limits, list(group)).groupBy(
        *group, "n", "q1", "median", "q3", "lower", "upper"
    ).agg(
        F.sum(F.when(inside, 0).otherwise(F.col("frequency"))).alias("outliers"),
        F.min(F.when(inside, F.col("value"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("value"))).alias("whisker_high"),
    )


def iqr_outliers(
    prices: DataFrame, group: Sequence[str], value: str, approx_accuracy: int | None = None, round_pct: bool = True
) -> DataFrame:
    """Per group: n, q1, q3, fences, outlier count and percentage."""
    v = prices.where(F.col(value).isNotNull())
    frequencies = value_frequencies(v, group, value)
    if approx_accuracy:
        limits = approx_quartile_limits(v, group, value, approx_accuracy)
    else:
        limits = quartile_limits(frequencies, group)
    counted = fence_counts(frequencies, limits, group)
    pct = pct_of_counts(F.col("outliers"), F.col("n")) if round_pct else (F.col("outliers") * 100.0 / F.col("n"))
    return counted.select(
        *group,
        F.col("n").cast("bigint").alias("n"),
        "q1",
        "q3",
        "lower",
        "upper",
        F.col("outliers").cast("bigint").alias("outliers"),
        pct.cast("double").alias("pct_outliers"),
    )


def box_stats(values: DataFrame, form: str, group: Column, value: Column) -> DataFrame:
    """Box-plot statistics of ``value`` per ``group`` (as text), labelled with ``form``."""
    v = values.select(group.cast("string").alias("grp"), value.cast("double").alias("_v")).where(
        F.col("_v").isNotNull()
    )
    frequencies = value_frequencies(v, ["grp"], "_v")
    counted = fence_counts(frequencies, quartile_limits(frequencies, ["grp"]), ["grp"])
    return counted.select(
        F.lit(form).alias("form"),
        "grp",
        F.col("n").cast("bigint").alias("n"),
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        F.col("outliers").cast("bigint").alias("outliers"),
    )
