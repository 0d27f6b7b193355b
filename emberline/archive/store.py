"""A copy of the archive optimized for date range and bounding box queries.

Data is partitioned by year and 16-degree block to allow partition pruning. Within each partition, rows are
sorted by month and Z-order, which gives files and row groups narrow date and coordinate ranges for Parquet
data skipping.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, month, spark_partition_id, year

from emberline.functions.dates import DateRange, valid_date
from emberline.functions.grid import cell_index, z_order
from emberline.sources.storage import resolve_output_folder
from emberline.sources.tables import DETECTIONS, conform_to_schema, to_ddl, read_table

BLOCK_DEGREES = 16

_PARTITION_COLUMNS = {"year": "int", "block_x": "int", "block_y": "int"}


class BoundingBox(NamedTuple):
    """Geographic bounds in degrees, inclusive on all four sides."""

    west: float
    east: float
    south: float
    north: float


def write_store(detections: DataFrame, path: str) -> None:
    """Write all rows to the partitioned store, casting ``acq_date`` to a date (null if invalid)."""
    conformed = conform_to_schema(detections, DETECTIONS, "detections").withColumn(
        "acq_date", valid_date("acq_date")
    )
    with_sort_keys = conformed.withColumns(
        {
            "year": year("acq_date"),
            "block_x": cell_index("x", 1 / BLOCK_DEGREES),
            "block_y": cell_index("y", 1 / BLOCK_DEGREES),
            "_month": month("acq_date"),
            "_curve": z_order(),
            "_split": spark_partition_id(),
        }
    )
    # Range partitioning balances tasks despite skewed blocks; the input partition id as last key splits even exact duplicates.
    sort_keys = [*_PARTITION_COLUMNS, "_month", "_curve", "_split"]
    sorted_df = with_sort_keys.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sorted_df.select(*DETECTIONS, *_PARTITION_COLUMNS).write.partitionBy(
        *_PARTITION_COLUMNS
    ).parquet(path)


def read_window(
    spark: SparkSession, path: str, bbox: BoundingBox, date_range: DateRange
) -> DataFrame:
    """Read the stored rows within a bounding box and date range."""
    west, east, south, north = (int(bound // BLOCK_DEGREES) for bound in bbox)
    return (
        spark.read.schema(
            to_ddl({**DETECTIONS, "acq_date": "date", **_PARTITION_COLUMNS})
        )
        .parquet(path)
        .where(col("year").between(date_range.start.year, date_range.end.year))
        .where(
            col("block_x").between(west, east) & col("block_y").between(south, north)
        )
        .where(col("acq_date").between(date_range.start, date_range.end))
        .where(
            col("x").between(bbox.west, bbox.east)
            & col("y").between(bbox.south, bbox.north)
        )
        .select(*DETECTIONS)
    )


def detection_store_window(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    west: float = -123.5,
    east: float = -121.5,
    south: float = 34.5,
    north: float = 36.5,
    start: date = date(2020, 6, 1),
    end: date = date(2020, 9, 30),
) -> DataFrame:
    """Rewrite the archive as a partitioned store, then query it by bounding box and date range."""
    date_range = DateRange(start, end)
    path = resolve_output_folder(spark, output, "detection-store")
    write_store(read_table(spark, tables, "detections"), path)
    return read_window(spark, path, BoundingBox(west, east, south, north), date_range)
