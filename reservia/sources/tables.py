"""Table schemas and readers for the raw feeds and the warehouse copies.

Tables are Parquet; reading them lets Spark push filters and column selections
down into the scan. ``require_columns`` makes a missing input column an error
up front instead of a silently skipped step.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reservia.session import table_path

RAW_BOOKINGS = T.StructType(
    [
        T.StructField("id_reserva", T.StringType()),
        T.StructField("id_cliente", T.StringType()),
        T.StructField("nombre", T.StringType()),
        T.StructField("apellido", T.StringType()),
        T.StructField("mail", T.StringType()),
        T.StructField("competencia", T.BooleanType()),
        T.StructField("id_hotel", T.LongType()),
        T.StructField("nombre_hotel", T.StringType()),
        T.StructField("estrellas", T.IntegerType()),
        T.StructField("fecha_reserva", T.StringType()),
        T.StructField("inicio_estancia", T.StringType()),
        T.StructField("final_estancia", T.StringType()),
        T.StructField("precio_noche", T.DoubleType()),
        T.StructField("ciudad", T.StringType()),
        T.StructField("fecha_carga", T.TimestampNTZType()),
    ]
)

LISTING_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("ciudad", T.StringType()),
        T.StructField("fecha_escrapeo", T.DateType()),
        T.StructField("html", T.StringType()),
    ]
)

_AREA = T.StructType(
    [
        T.StructField("locality", T.StringType()),
        T.StructField("postal-code", T.StringType()),
        T.StructField("street-address", T.StringType()),
    ]
)

EVENT_ENTRY = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("dtstart", T.StringType()),
        T.StructField("dtend", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("excluded-days", T.StringType()),
        T.StructField(
            "recurrence",
            T.StructType(
                [
                    T.StructField("days", T.StringType()),
                    T.StructField("frequency", T.StringType()),
                    T.StructField("interval", T.IntegerType()),
                ]
            ),
        ),
        T.StructField("address", T.StructType([T.StructField("area", _AREA)])),
        T.StructField(
            "organization", T.StructType([T.StructField("organization-name", T.StringType())])
        ),
    ]
)

EVENT_DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("descargado_en", T.TimestampNTZType()),
        T.StructField("ciudad_consulta", T.StringType()),
        T.StructField("graph", T.ArrayType(EVENT_ENTRY)),
    ]
)

DW_CITIES = T.StructType(
    [T.StructField("id_ciudad", T.IntegerType()), T.StructField("nombre_ciudad", T.StringType())]
)

DW_HOTELS = T.StructType(
    [
        T.StructField("id_hotel", T.IntegerType()),
        T.StructField("nombre_hotel", T.StringType()),
        T.StructField("competencia", T.BooleanType()),
        T.StructField("valoracion", T.DoubleType()),
        T.StructField("id_ciudad", T.IntegerType()),
    ]
)

DW_CLIENTS = T.StructType(
    [
        T.StructField("id_cliente", T.StringType()),
        T.StructField("nombre", T.StringType()),
        T.StructField("apellido", T.StringType()),
        T.StructField("mail", T.StringType()),
    ]
)

DW_BOOKINGS = T.StructType(
    [
        T.StructField("id_reserva", T.StringType()),
        T.StructField("fecha_reserva", T.DateType()),
        T.StructField("inicio_estancia", T.DateType()),
        T.StructField("final_estancia", T.DateType()),
        T.StructField("precio_noche", T.DoubleType()),
        T.StructField("id_cliente", T.StringType()),
        T.StructField("id_hotel", T.IntegerType()),
    ]
)

DW_EVENTS = T.StructType(
    [
        T.StructField("id_evento", T.LongType()),
        T.StructField("nombre_evento", T.StringType()),
        T.StructField("url_evento", T.StringType()),
        T.StructField("codigo_postal", T.StringType()),
        T.StructField("direccion", T.StringType()),
        T.StructField("horario", T.StringType()),
        T.StructField("fecha_inicio", T.DateType()),
        T.StructField("fecha_fin", T.DateType()),
        T.StructField("organizacion", T.StringType()),
        T.StructField("id_ciudad", T.IntegerType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "reservas_brutas": RAW_BOOKINGS,
    "paginas_competencia": LISTING_PAGES,
    "eventos_api": EVENT_DOCUMENTS,
    "dw_ciudad": DW_CITIES,
    "dw_hoteles": DW_HOTELS,
    "dw_clientes": DW_CLIENTS,
    "dw_reservas": DW_BOOKINGS,
    "dw_eventos": DW_EVENTS,
}


class MissingColumnsError(ValueError):
    """An input table lacks columns an operator needs."""


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> DataFrame:
    """Return ``df`` unchanged, or raise if any of ``columns`` is missing."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; known tables are checked for their columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    if schema is not None:
        require_columns(df, schema.fieldNames(), name)
    return df


def stream_table(
    spark: SparkSession, source_dir: str, name_glob: str, schema: T.StructType, max_files: int | None = None
) -> DataFrame:
    """New Parquet files of a table as a stream.

    ``name_glob`` matches names in ``source_dir``. Each may be a file or, as Spark
    writes tables, a folder of files.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{source_dir.rstrip('/')}/{name_glob}")
