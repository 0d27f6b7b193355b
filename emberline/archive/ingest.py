"""Append deliveries to the prepared table exactly once.

Each run adds one partition, ``prepared/loaded_in_run=N``, containing its rows and a delivery log that is hidden
from table readers. The partition is staged and then renamed into place, so the rows and log are committed
atomically and earlier runs are never modified. Concurrent runs are not supported.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, posexplode, sort_array

from emberline.detections import clean_detections
from emberline.functions.values import finite_sum
from emberline.operators.containment import RegionIndex
from emberline.operators.joins import LookupTable
from emberline.sources.storage import (
    list_complete_folders,
    resolve_output_folder,
    publishing,
    write_parquet,
)
from emberline.sources.tables import FIELDS, to_ddl, read_table, create_small_dataframe

log = logging.getLogger(__name__)

LOG_FOLDER = "_deliveries"
LOG_COLUMNS = {
    "delivery_id": "bigint",
    "loaded_in_run": "int",
    "rows_read": "bigint",
    "rows_unmatched": "bigint",
    "rows_written": "bigint",
    "total_frp": "double",
}


def _list_completed_runs(spark: SparkSession, store_path: str) -> list[str]:
    return list_complete_folders(spark, f"{store_path}/prepared", "loaded_in_run=*")


def read_delivery_log(spark: SparkSession, store_path: str) -> DataFrame:
    """Return one row per delivery loaded into the store."""
    schema = to_ddl(LOG_COLUMNS)
    log_paths = [
        f"{run_dir}/{LOG_FOLDER}/*.parquet"
        for run_dir in _list_completed_runs(spark, store_path)
    ]
    return (
        spark.read.schema(schema).parquet(*log_paths)
        if log_paths
        else create_small_dataframe(spark, [], schema)
    )


def _tag_with_counties(raw: DataFrame, county_index: RegionIndex) -> DataFrame:
    """Clean raw rows and emit one row per matching county. Each matched raw row has exactly one with ``county_no`` 0."""
    located = county_index.locate(clean_detections(raw, "delivery_id"))
    return located.select(
        *FIELDS,
        "delivery_id",
        posexplode(sort_array("regions")).alias("county_no", "county"),
    )


def _build_log_entries(
    deliveries: DataFrame, stored: DataFrame, run_id: int
) -> DataFrame:
    write_metrics = stored.groupBy("delivery_id").agg(
        count_if(col("county_no") == 0).alias("rows_matched"),
        count("*").alias("rows_written"),
        finite_sum("frp").alias("total_frp"),
    )
    return (
        deliveries.join(write_metrics, "delivery_id", "left")
        .fillna(0)
        .withColumns(
            {
                "loaded_in_run": lit(run_id),
                "rows_unmatched": col("rows_read") - col("rows_matched"),
            }
        )
        .select(*LOG_COLUMNS)
    )


def ingest(
    raw: DataFrame,
    county_index: RegionIndex,
    store_path: str,
    run_id: int | None = None,
) -> int:
    """Prepare and append the deliveries in ``raw`` that are not yet in the store, and return their count.

    Deliveries are logged under ``run_id``, which defaults to one more than the last run that loaded any.
    """
    spark = raw.sparkSession
    incoming_deliveries = raw.groupBy("delivery_id").agg(count("*").alias("rows_read"))
    new_deliveries = LookupTable(
        incoming_deliveries.join(
            read_delivery_log(spark, store_path), "delivery_id", "left_anti"
        ),
        first=F.min("delivery_id"),
        last=F.max("delivery_id"),
    )
    if not new_deliveries.count:
        log.info("No new deliveries for %s", store_path)
        return 0
    # Delivery ids increase over time, so a range filter lets the scan skip files from earlier deliveries.
    in_range = raw.where(
        col("delivery_id").between(
            new_deliveries.measures["first"], new_deliveries.measures["last"]
        )
    )
    new_rows = new_deliveries.join(in_range, ["delivery_id"], "left_semi")

    if run_id is None:
        run_id = 1 + max(
            (
                int(run_dir.rpartition("=")[2])
                for run_dir in _list_completed_runs(spark, store_path)
            ),
            default=0,
        )
    with publishing(
        spark, f"{store_path}/prepared/loaded_in_run={run_id}"
    ) as staging_dir:
        stored = write_parquet(_tag_with_counties(new_rows, county_index), staging_dir)
        _build_log_entries(new_deliveries.rows, stored, run_id).write.parquet(
            f"{staging_dir}/{LOG_FOLDER}"
        )
    log.info(
        "Run %d loaded %d deliveries into %s", run_id, new_deliveries.count, store_path
    )
    return new_deliveries.count


def ingest_deliveries(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Append new raw deliveries to the store at ``output`` and return its delivery log."""
    store_path = resolve_output_folder(spark, output, "deliveries")
    ingest(
        read_table(spark, tables, "raw_detections"),
        RegionIndex(read_table(spark, tables, "counties")),
        store_path,
    )
    return read_delivery_log(spark, store_path)
