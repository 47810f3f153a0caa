"""Profiling jobs. Each takes the table (and column) to profile as parameters;
the defaults profile the raw booking feed and its hotel-name column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reservia.operators import profiling
from reservia.sources.tables import read_table

DEFAULT_TABLE = "reservas_brutas"
DEFAULT_COLUMN = "nombre_hotel"


def profile_columns(spark: SparkSession, data_dir: str, table: str = DEFAULT_TABLE) -> DataFrame:
    return profiling.profile_columns(read_table(spark, data_dir, table))


def sample_rows(spark: SparkSession, data_dir: str, table: str = DEFAULT_TABLE, n: int = 5) -> DataFrame:
    """``n`` random rows of a table, or all if it has fewer; every row has the same chance."""
    return read_table(spark, data_dir, table).orderBy(F.rand()).limit(n)


def profile_table(spark: SparkSession, data_dir: str, table: str = DEFAULT_TABLE) -> DataFrame:
    return profiling.profile_table(read_table(spark, data_dir, table))


def describe_categorical(spark: SparkSession, data_dir: str, table: str = DEFAULT_TABLE) -> DataFrame:
    return profiling.describe_categorical(read_table(spark, data_dir, table))


def describe_numeric(spark: SparkSession, data_dir: str, table: str = DEFAULT_TABLE) -> DataFrame:
    return profiling.describe_numeric(read_table(spark, data_dir, table))


def value_counts(
    spark: SparkSession, data_dir: str, table: str = DEFAULT_TABLE, column: str = DEFAULT_COLUMN
) -> DataFrame:
    return profiling.value_counts(read_table(spark, data_dir, table), column)


def top_bottom_values(
    spark: SparkSession, data_dir: str, table: str = DEFAULT_TABLE, column: str = DEFAULT_COLUMN
) -> DataFrame:
    return profiling.top_bottom_values(read_table(spark, data_dir, table), column)


def frequency_of_frequencies(
    spark: SparkSession, data_dir: str, table: str = DEFAULT_TABLE, column: str = DEFAULT_COLUMN
) -> DataFrame:
    return profiling.frequency_of_frequencies(read_table(spark, data_dir, table), column)


# ---------------------------------------------------------------- reference SQL
# Independent SQL for the default table and column, for DuckDB.

VALUE_COUNTS_SQL = """
with c as (select nombre_hotel as value, count(*) as n from reservas_brutas where nombre_hotel is not null group by 1),
t as (select count(nombre_hotel) as t from reservas_brutas)
select value, n, ((20000 * n + t) // (2 * t)) / 100.0 as pct from c, t
"""

TOP_BOTTOM_VALUES_SQL = """
with c as (select nombre_hotel as value, count(*) as n from reservas_brutas where nombre_hotel is not null group by 1)
(select 'top' as list, cast(row_number() over (order by n desc, value) as int) as rank, value, n
 from c order by n desc, value limit 10)
union all
(select 'bottom', cast(row_number() over (order by n, value) as int), value, n from c order by n, value limit 10)
"""

FREQUENCY_OF_FREQUENCIES_SQL = """
with c as (select nombre_hotel, count(*) as n from reservas_brutas where nombre_hotel is not null group by 1),
t as (select count(*) as t from c)
select n, count(*) as "values", ((20000 * count(*) + t) // (2 * t)) / 100.0 as pct from c, t group by n, t
"""

PROFILE_TABLE_SQL = """
with d as (select *, count(*) as c from reservas_brutas group by all)
select sum(c) as rows, cast(15 as int) as columns, sum(c) - count(*) as duplicate_rows from d
"""
