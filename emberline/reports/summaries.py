"""Quantiles, distinct counts and frequent cells computed from mergeable sketches and partial aggregates."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    year,
)

from emberline.detections import filter_valid_dates
from emberline.functions.grid import cell_columns, cell_id
from emberline.functions.values import is_finite
from emberline.operators.joins import LookupTable
from emberline.sources.storage import resolve_output_folder, write_parquet
from emberline.sources.tables import read_table

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# KLL sketch size. The rank error is about 0.04%, and results are exact for groups smaller than this.
QUANTILE_SKETCH_SIZE = 8192
# Number of tasks that merge a county's sketches in parallel. Each input split produces one sketch per county.
MERGE_FANOUT = 64
# Each HyperLogLog (HLL) sketch has 2**15 buckets, for a standard error of about 0.6%.
COUNT_SKETCH_BITS = 15
BURNED_CELLS_PER_DEGREE = 256
FREQUENT_CELLS_PER_DEGREE = 8


def approx_frp_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the median and upper percentiles of FRP per county, plus an overall row with a null county."""
    merged_sketch = kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch")
    return (
        read_table(spark, tables, "detections")
        .where(is_finite("frp"))
        .withColumn("part", spark_partition_id() % MERGE_FANOUT)
        .groupBy("county", "part")
        .agg(kll_sketch_agg_double("frp", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .rollup("county")
        .agg(merged_sketch)
        .select(
            "county",
            kll_sketch_get_n_double("sketch").alias("detections"),
            *(
                kll_sketch_get_quantile_double("sketch", lit(quantile)).alias(name)
                for name, quantile in QUANTILES.items()
            ),
        )
    )


def build_burned_cell_sketches(
    detections_df: DataFrame, counties_df: DataFrame
) -> DataFrame:
    """Count ``detections`` and build an HLL ``sketch`` of their grid cells for each state and year."""
    state_lookup = LookupTable(
        counties_df.select(col("geoid").alias("county"), "statefp")
    )
    sketch = hll_sketch_agg(cell_id(lit(0), BURNED_CELLS_PER_DEGREE), COUNT_SKETCH_BITS)
    return (
        state_lookup.join(filter_valid_dates(detections_df), ["county"])
        .groupBy("statefp", year("acq_date").alias("year"))
        .agg(count("*").alias("detections"), sketch.alias("sketch"))
    )


def burned_cells(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct burned cells per state and year. A null year marks the rollup over all input years."""
    return sketches_df.groupingSets(
        [["statefp", "year"], ["statefp"]], "statefp", "year"
    ).agg(
        F.sum("detections").alias("detections"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("burned_cells"),
    )


def approx_burned_cells(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write burned-cell sketches per state and year, then estimate distinct cells from the stored sketches alone."""
    sketches_df = build_burned_cell_sketches(
        read_table(spark, tables, "detections"), read_table(spark, tables, "counties")
    )
    return burned_cells(
        write_parquet(sketches_df, resolve_output_folder(spark, output, "burned-cells"))
    )


def frequent_fire_cells(
    spark: SparkSession, tables: str, share: float = 0.001
) -> DataFrame:
    """Return the grid cells that contain at least ``share`` of all detections.

    The counts are exact. The grid has a fixed number of cells, so each task's partial aggregate is already
    bounded in size, and a sketch would only add error.
    """
    detections_df = read_table(spark, tables, "detections")
    min_detections = math.ceil(Fraction(str(share)) * detections_df.count())
    cell_counts_df = detections_df.groupBy(
        *cell_columns(FREQUENT_CELLS_PER_DEGREE)
    ).agg(count("*").alias("detections"))
    return cell_counts_df.where(col("detections") >= min_detections)
