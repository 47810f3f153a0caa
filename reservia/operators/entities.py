"""Entity resolution: surrogate client ids, hotel id repair, dependency checks.

Identity in the raw feed is unreliable: one person carries several client ids,
one id covers several people, and each hotel name carries several raw ids. The
operators here derive stable identifiers from the data itself.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reservia.functions.text import initial
from reservia.operators.ranking import global_row_number


def client_surrogate_ids(
    df: DataFrame,
    key: str = "nombre_apellido",
    first: str = "nombre",
    last: str = "apellido",
    order_key: str = "id_reserva",
) -> DataFrame:
    """One row per non-NULL client key: ``n`` and ``id_cliente_unico``.

    Keys are numbered 0.. in order of the smallest ``order_key`` of a row
    carrying them (first appearance). The id is ``'C' + n + i1 + i2`` where
    i1, i2 are the first characters of the lower-cased first and last names of
    that first row ('' when empty).
    """
    firsts = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(F.struct(F.col(order_key).alias("o"), F.col(first).alias("f"), F.col(last).alias("l"))).alias("_first"))
    )
    ranked = global_row_number(firsts, [F.col("_first.o"), F.col(key)], name="_rank")
    return ranked.select(
        key,
        (F.col("_rank") - 1).alias("n"),
        F.concat(
            F.lit("C"),
            (F.col("_rank") - 1).cast("string"),
            initial(F.col("_first.f")),
            initial(F.col("_first.l")),
        ).alias("id_cliente_unico"),
    )


def ordered_distinct(
    df: DataFrame, value: str, order_key: str, rank_name: str = "rank"
) -> DataFrame:
    """Distinct non-NULL ``value`` numbered 1.. by the smallest ``order_key`` carrying it (ties: smaller value)."""
    firsts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.min(order_key).alias("_first"))
    return global_row_number(firsts, ["_first", value], name=rank_name).drop("_first")


def pair_by_rank(left: DataFrame, right: DataFrame, rank: str = "rank", how: str = "inner") -> DataFrame:
    """Pair the n-th row of ``left`` with the n-th row of ``right``.

    ``how='inner'`` drops the extras of the longer side; ``'full'`` keeps them
    with NULLs on the other side, which is how unpaired values are reported.
    """
    return left.join(right, rank, how)


def unpaired_counts(left: DataFrame, right: DataFrame, left_col: str, right_col: str, rank: str = "rank") -> DataFrame:
    """One row: how many values of each side found no partner in a rank pairing."""
    full = pair_by_rank(left, right, rank, "full")
    return full.agg(
        F.count_if(F.col(right_col).isNull()).alias(f"unpaired_{left_col}"),
        F.count_if(F.col(left_col).isNull()).alias(f"unpaired_{right_col}"),
    )


def many_to_one_violations(
    df: DataFrame, left: Column, right: Column, check: str
) -> DataFrame:
    """Left values that map to more than one distinct right value.

    NULL and '' are neither counted nor used as the left value. Output: check,
    value (left value as text), n (distinct right values).
    """
    def usable(c: Column) -> Column:
        return c.isNotNull() & (c.cast("string") != F.lit(""))

    return (
        df.select(left.alias("_l"), right.alias("_r"))
        .where(usable(F.col("_l")) & usable(F.col("_r")))
        .groupBy("_l")
        .agg(F.count_distinct("_r").alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit(check).alias("check"), F.col("_l").cast("string").alias("value"), "n")
    )


def distinct_counts(df: DataFrame, measures: dict[str, Column], approx_rsd: float | None = None) -> DataFrame:
    """One row of distinct counts, one column per entry of ``measures``.

    Each measure is a column expression that is NULL for rows that must not be
    counted. With ``approx_rsd`` set, HyperLogLog++ estimates with that relative
    standard deviation are returned instead (as doubles), which needs no
    shuffle of the values themselves.
    """
    if approx_rsd is None:
        # Each value becomes a row of its own, counted once per measure.
        values = df.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("name"), F.to_json(F.struct(e.alias("v")), {"ignoreNullFields": "true"}).alias("value"))
            for name, e in measures.items()
        ])).alias("m")).select("m.*").where(F.col("value") != "{}").distinct()
        aggs = [F.count_if(F.col("name") == name).alias(name) for name in measures]
        return values.agg(*aggs)
    else:
        aggs = [
            F.approx_count_distinct(e, approx_rsd).cast("double").alias(name)
            for name, e in measures.items()
        ]
    return df.agg(*aggs)


def pair_if(cond: Column, *cols: Column) -> Column:
    """A struct of ``cols`` when ``cond`` holds and all parts are non-NULL, else NULL."""
    ok = cond
    for c in cols:
        ok = ok & c.isNotNull()
    return F.when(ok, F.struct(*cols))
