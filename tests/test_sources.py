"""Tests for delimited text, schema validation, shared storage, versioned tables and SQL views."""

from __future__ import annotations

from datetime import date
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from emberline.sources import storage, versioned
from emberline.sources.tables import (
    SchemaError,
    conform_to_schema,
    create_small_dataframe,
)
from emberline.sources.versioned import VersionedTable
from emberline.sql import run_statement
from tests import awkward
from tests.support import (
    assert_same_rows,
    make_detection,
    classify_point,
    collect_rows,
    write_tables,
)


def test_schema_error_reports_all_mismatches(spark):
    df = spark.range(1).selectExpr("int(id) AS ID", "'1' AS x")
    assert conform_to_schema(df, {"id": "bigint"}, "input").dtypes == [("id", "bigint")]
    with pytest.raises(
        SchemaError, match="input: column x is string, not double; column y is missing"
    ):
        conform_to_schema(df, {"x": "double", "y": "double"}, "input")


def test_intermediate_results_use_checkpoint_dir(spark):
    materialized_df, metrics = storage.materialize_measuring(
        spark.range(5), total=F.sum("id")
    )
    assert (materialized_df.count(), metrics) == (5, {"total": 10})
    assert (
        spark.conf.get(storage.CHECKPOINT_DIR) in spark.sparkContext.getCheckpointDir()
    )
    assert storage.resolve_output_folder(spark, None, "report").startswith(
        spark.conf.get(storage.CHECKPOINT_DIR)
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_DIR):
        storage.get_checkpoint_folder(cluster_session)


def test_directory_is_published_atomically(spark, tmp_path):
    with pytest.raises(KeyboardInterrupt), storage.publishing(
        spark, f"{tmp_path}/table/part=1"
    ) as staging_dir:
        spark.range(3).write.parquet(staging_dir)
        raise KeyboardInterrupt
    assert not (tmp_path / "table").exists()
    with storage.publishing(spark, f"{tmp_path}/table/part=1") as staging_dir:
        spark.range(1).write.parquet(staging_dir)
    assert collect_rows(spark.read.parquet(f"{tmp_path}/table")) == [(0, 1)]


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark,
        str(tmp_path),
        {"key": "string", "value": "int"},
        ["key"],
        parts_per_year=2,
    )


def make_key_value_df(spark, *rows):
    return create_small_dataframe(spark, rows, "key string, value int")


def test_upsert_updates_inserts_and_deletes_across_compactions(spark, table):
    assert table.read().isEmpty()
    table.replace(make_key_value_df(spark, ("a", 1), ("b", 1), (None, 1)))
    for value in (2, 3, 4, 5):
        table.upsert(
            make_key_value_df(spark, (None, value), ("c", value), ("b", 0)),
            removed=col("value") == 0,
        )
        assert_same_rows(table.read(), [("a", 1), (None, value), ("c", value)])
    assert table.manifest().version == 4 and len(table.manifest().parts) <= 2
    assert len(table.superseded()) >= 3


def test_compaction_skips_other_years_and_large_parts(spark, tmp_path):
    def make_year_df(year, count, value):
        return spark.range(0, count, 1, 1).selectExpr(
            "id", f"date '{year}-07-01' AS day", f"{value} AS value"
        )

    schema = {"id": "bigint", "day": "date", "value": "int"}
    table = VersionedTable(
        spark, str(tmp_path), schema, ["id", "day"], day="day", parts_per_year=2
    )
    table.replace(make_year_df(2020, 1, 0).union(make_year_df(2021, 20_000, 0)))
    initial_parts = table.manifest().parts
    for value in range(1, 5):
        table.upsert(make_year_df(2021, 1, value))
    assert (
        table.manifest().parts[:2] == initial_parts and len(table.manifest().parts) == 3
    )
    assert_same_rows(
        table.read([date(2021, 7, 1)]).groupBy("value").count(), [(0, 19_999), (4, 1)]
    )


def test_current_version_lookup_does_not_list_older_manifests(
    spark, table, tmp_path, monkeypatch
):
    for version in (0, 1, 2, 99, 100):
        table.replace(make_key_value_df(spark, ("a", version)), version)
    (tmp_path / "manifests/00/00/00/02").mkdir()
    listed_entries = []
    monkeypatch.setattr(
        versioned,
        "find",
        lambda *args: listed_entries.extend(entries := storage.find(*args)) or entries,
    )
    assert table.manifest().version == 100
    assert [
        entry.path[-5:]
        for entry in listed_entries
        if entry.size and storage.is_file(spark, entry.path)
    ] == ["01/00"]


def test_version_is_written_only_once(spark, table):
    for value in (1, 2):
        table.upsert(make_key_value_df(spark, ("a", value)), version=0)
    assert_same_rows(table.read(), [("a", 1)])


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(make_key_value_df(spark, ("a", 1)))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(8).selectExpr(
                "'b' AS key", "int(if(id = 7, raise_error('stopped'), id)) AS value"
            )
        )
    assert_same_rows(table.read(), [("a", 1)])
    table.replace(make_key_value_df(spark, ("b", 2)))
    assert_same_rows(table.read(), [("b", 2)])


def test_st_contains_in_sql(spark, tmp_path):
    points = [
        (-124.25 + x / 8, 33.75 + y / 8) for x, y in product(range(28), range(20))
    ]
    cases = list(product(points, awkward.COUNTIES))
    rows = [
        make_detection(x=x, y=y, county=county["geoid"]) for (x, y), county in cases
    ]
    result_df = run_statement(
        spark,
        write_tables(tmp_path, detections=rows, counties=awkward.COUNTIES),
        "SELECT x, y, geoid FROM detections JOIN counties ON county = geoid AND st_contains(geometry, st_point(x, y))",
    )
    expected = [
        (*point, county["geoid"])
        for point, county in cases
        if classify_point(point, county["geometry"]) == "inside"
    ]
    assert_same_rows(result_df, expected)
