"""Migrate the county table and the archive to a new edition of the boundary layer."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, max_by, struct

from emberline.detections import aggregate_detections
from emberline.operators.containment import RegionIndex
from emberline.session import run_concurrently
from emberline.sources.boundaries import read_edition
from emberline.sources.storage import materialize, resolve_output_folder, write_parquet
from emberline.sources.tables import COUNTIES, COUNTY_ATTRIBUTES, read_table


def diff_county_boundaries(counties: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per geoid with its nullable ``old`` and ``new`` records and the ``change`` type.

    Duplicate geoids resolve to the last record by file name and record number. A null geometry falls back to the old one.
    States absent from the edition are treated as unchanged, not removed. Extra columns in the county table are
    preserved, using the edition's value where available.
    """
    records = records.where(col("geoid").isNotNull())
    columns = [name for name in counties.columns if name != "geoid"]
    record = struct(*(name for name in columns if name in records.columns))
    edition = records.groupBy("geoid").agg(
        max_by(record, struct("file_name", "record_no")).alias("sent")
    )

    def build_merge_expr(name: str) -> str:
        if name not in records.columns:
            return f"old.`{name}`"
        return (
            f"sent.`{name}`"
            if name in COUNTY_ATTRIBUTES
            else f"coalesce(sent.`{name}`, old.`{name}`) AS `{name}`"
        )

    covered_states = records.select("statefp", lit(True).alias("covered")).distinct()
    return (
        counties.join(covered_states, "statefp", "left")
        .select("geoid", "covered", struct(*columns).alias("old"))
        .join(edition, "geoid", "full")
        .selectExpr(
            "geoid",
            "old",
            f"""CASE WHEN sent IS NOT NULL THEN struct({", ".join(map(build_merge_expr, columns))})
                     WHEN covered IS NULL THEN old END AS new""",
        )
        .selectExpr("*", "old.geometry != new.geometry AS redrawn")
        .selectExpr(
            "*",
            """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                    WHEN redrawn OR old.name IS DISTINCT FROM new.name THEN 'changed' ELSE 'same' END AS change""",
        )
    )


def merge_boundary_edition(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the new edition's county table and a history of replaced rows, and return a change report.

    Counties added without a geometry are excluded from the table and written to ``shapeless`` instead.
    """
    output = resolve_output_folder(spark, output, "county-edition")
    counties = read_table(spark, tables, "counties", keep_others=True)
    extra_columns = (
        name
        for name, dtype in counties.dtypes
        if dtype == "string" and name not in COUNTIES
    )
    records = read_edition(
        read_table(spark, tables, "boundary_files"),
        f"{output}/unreadable",
        *extra_columns,
    )
    changes = materialize(diff_county_boundaries(counties, records))
    current = changes.where("new IS NOT NULL").select("geoid", "new.*")
    results = {
        "history": changes.where(col("change").isin("changed", "removed")).select(
            "geoid", "old.*", "change"
        ),
        "counties": current.where("geometry IS NOT NULL"),
        "shapeless": current.where("geometry IS NULL"),
    }
    run_concurrently(
        spark,
        *(
            partial(write_parquet, df, f"{output}/{name}")
            for name, df in results.items()
        ),
    )
    return changes.selectExpr(
        "geoid", "change", "old.name AS old_name", "new.name AS new_name", "redrawn"
    )


def reassign_counties(detections: DataFrame, county_index: RegionIndex) -> DataFrame:
    """Reassign each detection's county, returning one row per input row with the previous value in ``old_county``.

    A row keeps its county if that still contains it. Otherwise it gets the smallest matching code, or null if none match.
    """
    county = expr("if(array_contains(regions, county), county, array_min(regions))")
    retagged = county_index.locate(detections).withColumns(
        {"old_county": col("county"), "county": county}
    )
    return retagged.select(*detections.columns, "old_county")


def retag_detections(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the archive retagged with the new edition, and return detection totals by old and new county."""
    output = resolve_output_folder(spark, output, "retagged")
    records = read_edition(
        read_table(spark, tables, "boundary_files"), f"{output}/unreadable"
    )
    county_index = RegionIndex(
        records.where(col("geoid").isNotNull()), shape_keys=("file_name", "record_no")
    )
    stored = write_parquet(
        reassign_counties(read_table(spark, tables, "detections"), county_index),
        f"{output}/detections",
    )
    return aggregate_detections(stored, "old_county", col("county").alias("new_county"))
