"""Schemas, readers and schema validation for the jobs' input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberline.functions.dates import DateRange

Columns = Mapping[str, str]

POINT = "struct<x:double,y:double>"
GEOMETRY = f"array<array<{POINT}>>"

# The terrain, vegetation and temperature attributes of a detection, in feature vector order.
ATTRIBUTES = (
    "elev_mean",
    "slp_mean",
    "evt_mean",
    "evh_mean",
    "ch_mean",
    "temp_ave",
    "temp_min",
    "temp_max",
)
# The fields selected from a feed, in the prepared table's column order.
FIELDS = ("x", "y", "acq_date", "frp", "acq_time", *ATTRIBUTES)
NUMERIC_FIELDS = ("x", "y", "frp", *ATTRIBUTES)
# The natural key of a detection. Duplicates have the same key.
DETECTION_KEY = ("x", "y", "acq_date", "acq_time")
# The prepared table's partition column. Rows without a valid date go to partition 0.
YEAR_PARTITION_COLUMN = "acq_year"

RAW_FIELDS: Columns = dict.fromkeys(FIELDS, "string")
DETECTIONS: Columns = {
    **RAW_FIELDS,
    **dict.fromkeys(NUMERIC_FIELDS, "double"),
    "county": "string",
}
COUNTY_ATTRIBUTES: Columns = {"geoid": "string", "name": "string", "statefp": "string"}
COUNTIES: Columns = {**COUNTY_ATTRIBUTES, "geometry": GEOMETRY}

TABLES: Mapping[str, Columns] = {
    "raw_detections": {
        **RAW_FIELDS,
        "satellite": "string",
        "delivery_id": "bigint",
        "received_at": "timestamp",
    },
    "detections": DETECTIONS,
    "counties": COUNTIES,
    "boundary_files": {"file_name": "string", "content": "binary"},
    "detection_files": {
        "file_id": "bigint",
        "file_name": "string",
        "content": "string",
    },
    "detection_revisions": {
        "revision_id": "bigint",
        "issued_at": "timestamp",
        "op": "string",
        **DETECTIONS,
    },
    "fire_perimeters": {
        "perimeter_id": "bigint",
        "start_date": "date",
        "end_date": "date",
        "geometry": GEOMETRY,
    },
    "report_requests": {
        "request_id": "bigint",
        "statefp": "string",
        "county_name": "string",
        "start_date": "string",
        "end_date": "string",
    },
}

# Columns that no job requires, but that streaming jobs preserve in quarantined rows.
OPTIONAL_COLUMNS: Mapping[str, Columns] = {
    "raw_detections": {"confidence": "string", "remarks": "string"}
}

_LOSSLESS_CASTS = {("int", "bigint"), ("float", "double")}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def conform_to_schema(
    df: DataFrame, required: Columns, source: str, keep_others: bool = False
) -> DataFrame:
    """Select the required columns, matched case-insensitively. Raises one ``SchemaError`` listing every mismatch."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in df.schema
    }
    errors = [
        (
            f"column {name} is {actual_types[name]}, not {dtype}"
            if name in actual_types
            else f"column {name} is missing"
        )
        for name, dtype in required.items()
        if actual_types.get(name) != dtype
        and (actual_types.get(name), dtype) not in _LOSSLESS_CASTS
    ]
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
    output_types = {**actual_types, **required} if keep_others else required
    return df.selectExpr(
        *(
            (
                f"`{name}` AS `{name}`"
                if actual_types[name] == dtype
                else f"CAST(`{name}` AS {dtype}) AS `{name}`"
            )
            for name, dtype in output_types.items()
        )
    )


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, tables: str, name: str, keep_others: bool = False
) -> DataFrame:
    """Read and validate table ``name`` from the ``<name>.parquet`` file or folder under ``tables``."""
    path = table_path(tables, name)
    return conform_to_schema(spark.read.parquet(path), TABLES[name], path, keep_others)


def read_detections(
    spark: SparkSession, path: str, date_range: DateRange | None = None
) -> DataFrame:
    """Read prepared detections from Parquet, pruning any year partitions outside ``date_range``."""
    df = spark.read.parquet(path)
    if date_range and YEAR_PARTITION_COLUMN in df.columns:
        df = df.where(
            col(YEAR_PARTITION_COLUMN).between(
                date_range.start.year, date_range.end.year
            )
        )
    return conform_to_schema(df, DETECTIONS, path)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model coefficients, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
