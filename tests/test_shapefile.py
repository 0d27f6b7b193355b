"""Tests for reading and writing polygon shapefiles, using synthetic valid and corrupt layers."""

from __future__ import annotations

import math
import struct
import zipfile

import pytest
from pyspark.sql.functions import rtrim

from emberline.archive.editions import merge_boundary_edition, retag_detections
from emberline.sources.shapefile_source import register_shapefile_format
from emberline.sources.tables import COUNTIES, GEOMETRY, read_table
from tests.layers import build_layer_files, zipped
from tests.support import assert_same_rows, box, make_county, write_tables

COUNTY_WITH_HOLE = make_county(
    "06001", box(0, 0, 4, 4), box(1, 1, 2, 2)[::-1], name="Peñón"
)
SIMPLE_COUNTY = make_county("06003", box(0.1, 1 / 3, 5, 6))


def make_expected_record(file_name, record_number, county):
    return (
        file_name,
        record_number,
        county["geoid"] or None,
        county["name"],
        county["statefp"],
        county["geometry"],
    )


@pytest.mark.parametrize("job", [merge_boundary_edition, retag_detections])
def test_corrupt_zip_members_are_reported_for_every_compression_method(
    spark, tmp_path, job
):
    corrupt_files = []
    for method in (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    ):
        valid_zip = zipped(build_layer_files([COUNTY_WITH_HOLE]), method=method)
        corrupt_files.append(
            {
                "file_name": str(method),
                "content": valid_zip[:48] + b"\xff" * 12 + valid_zip[60:],
            }
        )
    job(
        spark,
        write_tables(
            tmp_path,
            boundary_files=corrupt_files,
            counties=[COUNTY_WITH_HOLE],
            detections=[],
        ),
        f"{tmp_path}/out",
    )
    assert spark.read.parquet(f"{tmp_path}/out/unreadable").count() == len(
        corrupt_files
    )


@pytest.mark.parametrize("is_zipped", [False, True])
def test_data_source_round_trips_through_python_and_sql(
    spark, awkward_tables, tmp_path, is_zipped
):
    register_shapefile_format(spark)
    counties_df = read_table(spark, awkward_tables, "counties").withColumn(
        "name", rtrim("name")
    )
    writer = (
        counties_df.repartition(2).write.format("shapefile").option("zipped", is_zipped)
    )
    writer.save(f"{tmp_path}/out", mode="append")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW written USING shapefile OPTIONS (path '{tmp_path}/out')"
    )
    assert_same_rows(spark.table("written"), counties_df.toArrow())
    assert len(list(tmp_path.glob("out/*.zip" if is_zipped else "out/*.shp"))) == 2
    with pytest.raises(Exception, match="never overwritten"):
        writer.save(f"{tmp_path}/out", mode="overwrite")


def test_failed_data_source_write_commits_no_files(spark, tmp_path):
    register_shapefile_format(spark)
    df = spark.range(0, 2, 1, 2).selectExpr(
        "repeat('x', int(id) * 255) AS name", f"CAST(NULL AS {GEOMETRY}) geometry"
    )
    with pytest.raises(Exception, match="longer than 254 bytes"):
        df.write.format("shapefile").save(f"{tmp_path}/out", mode="append")
    assert not list(tmp_path.glob("out/*.*"))
    df.limit(0).write.format("shapefile").save(f"{tmp_path}/out", mode="append")
    assert spark.read.format("shapefile").load(f"{tmp_path}/out").isEmpty()
