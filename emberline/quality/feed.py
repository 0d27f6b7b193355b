"""Data quality checks for the raw detection feed."""

from __future__ import annotations

import logging
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    datediff,
    expr,
    inline,
    lit,
    trunc,
    when,
)

from emberline.detections import numeric_text
from emberline.functions.dates import utc_date, valid_date, year_month
from emberline.functions.values import finite_or_null, is_finite, try_cast_double
from emberline.sources.storage import resolve_output_folder, write_parquet
from emberline.sources.tables import (
    ATTRIBUTES,
    DETECTION_KEY,
    NUMERIC_FIELDS,
    read_table,
)

log = logging.getLogger(__name__)

# Delay thresholds in days from observation to arrival: a row is late above TIMELY_DAYS and too late above LATEST_DAYS.
TIMELY_DAYS, LATEST_DAYS = 7, 60


def is_on_earth(x: Column, y: Column) -> Column:
    return coalesce((F.abs(x) <= 180) & (F.abs(y) <= 90), lit(False))


def delay_days() -> Column:
    """Return the days between a raw row's acquisition and arrival, or null if the acquisition date is invalid."""
    return datediff(utc_date("received_at"), valid_date("acq_date"))


def fault_reasons() -> Column:
    """Return a raw row's validation failures as a comma-separated string, which is empty for a valid row."""
    failure_conditions = {
        "bad_position": ~is_on_earth(try_cast_double("x"), try_cast_double("y")),
        "bad_date": valid_date("acq_date").isNull(),
        "bad_frp": ~coalesce(
            finite_or_null(try_cast_double(numeric_text("frp"))) >= 0, lit(False)
        ),
        "bad_attribute": reduce(
            or_,
            (
                (col(name) != "") & ~is_finite(try_cast_double(name))
                for name in ATTRIBUTES
            ),
        ),
    }
    return concat_ws(
        ",",
        *(when(condition, reason) for reason, condition in failure_conditions.items()),
    )


def quarantine(raw_df: DataFrame, output: str) -> DataFrame:
    """Write the raw rows, with all their columns, to ``output`` and return the quarantined rows.

    The ``verdict=accepted`` and ``verdict=quarantined`` partitions are written in a single pass. Their row
    counts are then reconciled with the input.
    """
    verdict = when(col("reasons") == "", "accepted").otherwise("quarantined")
    written_df = write_parquet(
        raw_df.withColumn("reasons", fault_reasons()).withColumn("verdict", verdict),
        output,
        "verdict",
    )
    counts = dict(written_df.groupBy("verdict").count().collect())
    expected_count = raw_df.count()
    if sum(counts.values()) != expected_count:
        raise RuntimeError(
            f"{expected_count} rows were read, but {output} holds {counts}"
        )
    log.info(
        "Accepted %d rows and quarantined %d",
        counts.get("accepted", 0),
        counts.get("quarantined", 0),
    )
    return written_df.where(col("verdict") == "quarantined").drop("verdict")


def quarantine_raw_detections(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Quarantine raw rows with unparseable or out-of-range values and return them with their failure reasons."""
    raw_df = read_table(spark, tables, "raw_detections", keep_others=True)
    quarantined_df = quarantine(
        raw_df, resolve_output_folder(spark, output, "quarantine")
    )
    return quarantined_df.select("delivery_id", *DETECTION_KEY, "frp", "reasons")


def raw_column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each numeric column by arrival month: missing and unparseable counts, minimum, maximum and mean."""
    raw_df = read_table(spark, tables, "raw_detections").select(
        trunc(utc_date("received_at"), "month").alias("month"),
        *(numeric_text(name).alias(name) for name in NUMERIC_FIELDS),
    )
    parsed_df = raw_df.withColumns(
        {f"{name}_value": try_cast_double(name) for name in NUMERIC_FIELDS}
    ).withColumns(
        {f"{name}_value": finite_or_null(f"{name}_value") for name in NUMERIC_FIELDS}
    )
    # Aggregate all columns before unpivoting to avoid expanding each detection into eleven rows.
    profile_exprs = (
        f"""struct('{name}' AS column_name, count(*) AS row_count,
                   count(*) - count_if(trim({name}) != '') AS missing,
                   count_if(trim({name}) != '') - count({name}_value) AS unreadable,
                   min({name}_value) AS minimum, max({name}_value) AS maximum, avg({name}_value) AS mean)"""
        for name in NUMERIC_FIELDS
    )
    return (
        parsed_df.groupBy("month")
        .agg(expr(f"array({', '.join(profile_exprs)}) AS profiles"))
        .select(year_month("month").alias("received_month"), inline("profiles"))
    )


def delivery_delays(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize delivery delays per satellite and month, with counts of the rows that the streaming jobs exclude.

    The exact median and 99th percentile are computed from a histogram of delays in days.
    """
    feed_window = Window.partitionBy("month", "satellite")
    delay = col("delay")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    def percentile(percent: int) -> Column:
        return F.min(
            when((delay >= 0) & (col("so_far") * 100 >= col("whole") * percent), delay)
        )

    return (
        read_table(spark, tables, "raw_detections")
        .groupBy(
            trunc(utc_date("received_at"), "month").alias("month"),
            "satellite",
            delay_days().alias("delay"),
        )
        .count()
        .withColumns(
            {
                "so_far": count_rows_where(delay >= 0).over(feed_window.orderBy(delay)),
                "whole": count_rows_where(delay >= 0).over(feed_window),
            }
        )
        .groupBy("month", "satellite")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(delay.isNull() | (delay < 0)).alias("misdated"),
            count_rows_where(delay > TIMELY_DAYS).alias("late"),
            count_rows_where(delay > LATEST_DAYS).alias("too_late"),
            percentile(50).alias("median_days"),
            percentile(99).alias("p99_days"),
        )
        .withColumn("month", year_month("month"))
        .withColumnRenamed("month", "received_month")
    )
