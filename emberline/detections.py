"""Shared helpers for cleaning raw detections and for filtering and aggregating prepared ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from emberline.functions.dates import DateRange, valid_date
from emberline.functions.values import (
    finite_sum,
    first_item,
    is_finite,
    null_if_empty,
    try_cast_double,
)
from emberline.sources.tables import FIELDS, NUMERIC_FIELDS

# Years covered by the archive, used as the default range for yearly reports.
FIRST_YEAR, LAST_YEAR = 2015, 2021


def numeric_text(name: str) -> Column:
    """Return the string to parse for a raw numeric field. If ``frp`` lists several values, use the first."""
    return first_item(name) if name == "frp" else col(name)


def clean_detections(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the thirteen fields and parse the numeric ones. Dates and times stay as strings, even if invalid."""
    fields = (
        (
            try_cast_double(numeric_text(name))
            if name in NUMERIC_FIELDS
            else null_if_empty(name)
        ).alias(name)
        for name in FIELDS
    )
    return raw.select(*fields, *extra_columns)


def filter_valid_dates(
    detections: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Keep rows with a valid date, within ``date_range`` if given, and cast ``acq_date`` to a date."""
    date_filter = (
        date_range.holds("acq_date")
        if date_range
        else valid_date("acq_date").isNotNull()
    )
    return detections.where(date_filter).withColumn(
        "acq_date", col("acq_date").try_cast("date")
    )


def filter_valid_measurements(
    detections: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Keep rows that pass ``filter_valid_dates`` and have a finite fire radiative power (FRP)."""
    return filter_valid_dates(detections.where(is_finite("frp")), date_range)


def aggregate_detections(detections: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``detections`` and ``total_frp`` per key. Partial aggregation before the shuffle avoids skew from hot keys."""
    return detections.groupBy(*keys).agg(*detection_aggregates())


def detection_aggregates() -> list[Column]:
    """Return the expressions used by ``aggregate_detections``: the row count and the sum of finite FRP values."""
    return [count("*").alias("detections"), finite_sum("frp").alias("total_frp")]


def rollup_aggregates() -> list[Column]:
    """Return the expressions that roll up ``aggregate_detections`` output to a coarser key."""
    return [
        F.sum("detections").alias("detections"),
        F.sum("total_frp").alias("total_frp"),
    ]
