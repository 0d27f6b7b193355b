"""Tests for loading, revising, retagging and storing the detection archive."""

from __future__ import annotations

import math
import re
from collections import Counter
from datetime import date

import pytest

from emberline.archive import editions, repair, revisions, store
from emberline.functions.dates import DateRange
from emberline.session import settings
from emberline.sources.tables import read_table
from tests.layers import build_layer_files, zipped
from tests.support import (
    assert_same_rows,
    box,
    make_county,
    make_detection,
    executed_plans,
    get_executed_plan,
    make_revision,
    collect_rows,
    write_tables,
)


def test_merge_inserts_updates_and_deletes_by_key(spark, tmp_path, either_size):
    archive = [
        *[make_detection(x=1.0, acq_time=None)] * 200,
        make_detection(x=2.0),
        make_detection(x=3.0),
        make_detection(x=3.0),
    ]
    changes = [
        make_revision(9, "upsert", "2021-01-01", x=1.0, acq_time=None, frp=9.0),
        make_revision(1, "upsert", "2021-01-02", x=1.0, acq_time=None, frp=None),
        make_revision(2, "upsert", x=2.0),
        make_revision(3, "retract", x=2.0),
        make_revision(4, "hold", x=3.0, frp=4.0),
        make_revision(5, "upsert", x=4.0, frp=5.0),
        make_revision(6, "retract", x=5.0),
    ]
    tables = write_tables(tmp_path, detections=archive, detection_revisions=changes * 2)
    detections_df = read_table(spark, tables, "detections")
    merge = revisions.RevisionMerge(read_table(spark, tables, "detection_revisions"))
    merged_df = merge.apply(detections_df)
    assert_same_rows(merged_df.select("x", "frp"), [(1, None), (3, 1), (3, 1), (4, 5)])
    assert merge.counts(detections_df) == revisions.MergeCounts(
        inserted=1, updated=1, deleted=1
    )
    assert_same_rows(merge.apply(merged_df), merged_df)


def test_refresh_writes_only_totals_affected_by_revisions(spark, tmp_path):
    archive = [
        make_detection(x=1.0),
        make_detection(x=2.0, county="06003"),
        make_detection(x=3.0, acq_date="2019-01-01"),
    ]
    changes = [
        make_revision(1, "upsert", x=1.0, county="06005"),
        make_revision(2, "upsert", x=1.0, county="06003", frp=4.0),
    ]
    tables = write_tables(tmp_path, detections=archive, detection_revisions=changes)
    detections_df = read_table(spark, tables, "detections")
    revisions_df = read_table(spark, tables, "detection_revisions")
    totals = revisions.get_totals_table(spark, f"{tmp_path}/totals")
    totals.replace(revisions.compute_monthly_totals(detections_df))

    revisions.refresh_totals(
        totals, detections_df, *[revisions_df.where("revision_id = 1")] * 2
    )
    written_df = spark.read.parquet(
        f"{totals.path}/{totals.manifest().parts[-1].folder}"
    )["county", "year_month", "_removed"]
    assert_same_rows(
        written_df, [("06001", "2020-07", True), ("06005", "2020-07", False)]
    )
    for _ in range(2):
        revisions.refresh_totals(
            totals,
            detections_df,
            revisions_df,
            new=revisions_df.where("revision_id = 2"),
        )
        assert_same_rows(
            totals.read(), [("06001", "2019-01", 1, 1.0), ("06003", "2020-07", 2, 5.0)]
        )


def count_archive_scans(plans):
    """Count scans of the detections table, ignoring the AQE initial plan, which is printed but never executed."""
    return sum(
        len(
            re.findall(
                rf"Scan parquet +\({node_id}\)", plan.partition("== Initial Plan ==")[0]
            )
        )
        for plan in plans
        for node_id in re.findall(
            r"\((\d+)\) Scan parquet.*\n(?:.+\n)*?Location: .*/detections\.parquet",
            plan,
        )
    )


def test_merge_scans_archive_once_and_reports_counts(spark, tmp_path, reported):
    archive = [make_detection(x=float(x)) for x in (1, 1, 2, 3, 4, 5, 6)]
    changes = [
        make_revision(x, "upsert" if x in (1, 2, 7) else "retract", x=float(x))
        for x in (1, 2, 3, 4, 5, 7, 8)
    ]
    tables = write_tables(tmp_path, detections=archive, detection_revisions=changes)
    with executed_plans(spark) as plans:
        assert_same_rows(
            revisions.merge_detection_revisions(spark, tables).select("x"),
            zip((1, 2, 6, 7)),
        )
    assert count_archive_scans(plans) == 1
    assert reported("Inserted") == [(1, 2, 3)]


def test_refresh_scans_only_months_with_new_revisions(spark, tmp_path, reported):
    days = ("2015-02-01", "2018-06-30", "2021-10-31")
    output_path = f"{tmp_path}/totals"
    changes = [
        make_revision(revision_id, "upsert", acq_date=day, frp=5.0)
        for revision_id, day in enumerate(days)
    ]
    tables = write_tables(
        tmp_path,
        detections=[make_detection(acq_date=day) for day in days],
        detection_revisions=changes[1:2],
    )
    revisions.refresh_monthly_totals(spark, tables, output_path)
    write_tables(tmp_path, detection_revisions=changes)
    for expected_scans in (1, 0):
        with executed_plans(spark) as plans:
            assert_same_rows(
                revisions.refresh_monthly_totals(spark, tables, output_path).select(
                    "total_frp"
                ),
                [(5.0,)] * 3,
            )
        assert count_archive_scans(plans) == expected_scans
        pushed_filters = "".join(
            re.findall(r"detections\.parquet\]\nPushedFilters: .*", "".join(plans))
        )
        assert (
            "2015-02-31" in pushed_filters,
            "2021-10-01" in pushed_filters,
            "2018" in pushed_filters,
        ) == (expected_scans, expected_scans, False)
    assert reported("Refreshed") == [(1,), (2,)]


def make_archive_rows(**files):
    return [
        {"file_name": name, "content": zipped(build_layer_files(records))}
        for name, records in files.items()
    ]


def test_edition_merge_applies_and_reports_changes(spark, tmp_path):
    square = box(0, 0, 1, 1)
    rectangle = box(0, 0, 2, 1)
    existing = [
        make_county(geoid, square, name="Old")
        for geoid in ("06001", "06003", "06005", "06007", "06009", "07001")
    ]
    files = make_archive_rows(
        a=[
            make_county("06001", rectangle, name="Superseded"),
            make_county("06011", square, name="New"),
        ],
        b=[
            make_county("06001", square, name="Old"),
            make_county("06003", square, name="Superseded"),
            make_county("06003", square, name="Renamed"),
            make_county("06005", rectangle, name="Old"),
            {**make_county("06007", name="Old"), "geometry": None},
            {**make_county("06009", square), "deleted": True},
        ],
    )
    tables = write_tables(tmp_path, counties=existing, boundary_files=files)
    assert_same_rows(
        editions.merge_boundary_edition(spark, tables, f"{tmp_path}/out"),
        [
            ("06001", "same", "Old", "Old", False),
            ("06003", "changed", "Old", "Renamed", False),
            ("06005", "changed", "Old", "Old", True),
            ("06007", "same", "Old", "Old", False),
            ("06009", "removed", "Old", None, None),
            ("06011", "added", None, "New", None),
            ("07001", "same", "Old", "Old", False),
        ],
    )
    expected_geometries = {
        geoid: [square] for geoid in ("06001", "06003", "06007", "06011", "07001")
    } | {"06005": [rectangle]}
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/counties").select("geoid", "geometry"),
        expected_geometries.items(),
    )
    history_df = spark.read.parquet(f"{tmp_path}/out/history").select(
        "geoid", "name", "geometry"
    )
    assert_same_rows(
        history_df, [(geoid, "Old", [square]) for geoid in ("06003", "06005", "06009")]
    )


def test_edition_merge_preserves_columns_and_quarantines_inserts_without_geometry(
    spark, tmp_path
):
    existing = [
        make_county(geoid, box(0, 0, 1, 1)) for geoid in ("06001", "06003", "07001")
    ]
    incoming = [
        {**existing[0], "name": "Renamed"},
        make_county("06005", box(0, 0, 2, 2)),
        {**make_county("06007"), "geometry": None},
    ]
    layer_files = build_layer_files(
        [{**r, "countyfp": r["geoid"][2:]} for r in incoming],
        fields=("statefp", "countyfp", "geoid", "name"),
    )
    tables = write_tables(
        tmp_path,
        boundary_files=[{"file_name": "06.zip", "content": zipped(layer_files)}],
    )
    counties_df = read_table(
        spark, write_tables(tmp_path / "plain", counties=existing), "counties"
    )
    counties_df.selectExpr(
        "*", "right(geoid, 3) AS countyfp", "7 AS seats"
    ).write.parquet(f"{tables}/counties.parquet")

    assert (
        editions.merge_boundary_edition(spark, tables, f"{tmp_path}/out")
        .where("change = 'added'")
        .count()
        == 2
    )
    for name, expected in {
        "counties": [("06001", "001", 7), ("06005", "005", None), ("07001", "001", 7)],
        "history": [("06001", "001", 7), ("06003", "003", 7)],
        "shapeless": [("06007", "007", None)],
    }.items():
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/out/{name}").select(
                "geoid", "countyfp", "seats"
            ),
            expected,
        )


def test_retagging_does_not_drop_or_duplicate_rows(spark, tmp_path):
    counties = [
        make_county("06001", box(0, 0, 2, 1)),
        make_county("06003", box(1, 0, 3, 1)),
    ]
    archive = [
        make_detection(x=0.5, county="06001"),
        make_detection(x=1.5, county="06003"),
        make_detection(x=1.5, county="retired", frp=math.nan),
        make_detection(x=3.0, county="06003"),
    ]
    tables = write_tables(
        tmp_path,
        detections=archive,
        boundary_files=make_archive_rows(sent=counties, resent=counties),
    )
    assert_same_rows(
        editions.retag_detections(spark, tables),
        [
            ("06001", "06001", 1, 1.0),
            ("06003", "06003", 1, 1.0),
            ("retired", "06001", 1, 0.0),
            ("06003", None, 1, 1.0),
        ],
    )


def test_store_preserves_rows_and_prunes_partitions_on_read(
    spark, awkward_tables, tmp_path
):
    detections_df = read_table(spark, awkward_tables, "detections")
    path = f"{tmp_path}/store"
    store.write_store(detections_df, path)
    compared_columns = [name for name in detections_df.columns if name != "acq_date"]
    assert_same_rows(
        spark.read.parquet(path).select(*compared_columns),
        detections_df.select(*compared_columns),
    )

    # Corrupt the other year partitions so that the read fails unless they are pruned.
    for file in (tmp_path / "store").rglob("*.parquet"):
        if "year=2020" not in file.parts:
            file.write_bytes(b"spoiled")
    window_df = store.read_window(
        spark,
        path,
        store.BoundingBox(-123, -122, 35, 36),
        DateRange.of_years(2020, 2020),
    )
    assert {day.year for day, in collect_rows(window_df.select("acq_date"))} == {2020}
    with settings(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
        assert f"GreaterThanOrEqual(acq_date,{date(2020, 1, 1)})" in get_executed_plan(
            window_df
        )


def test_sample_is_subset_of_archive_stratified_by_county(spark, awkward_tables):
    detections_df = read_table(spark, awkward_tables, "detections")
    sample_df = repair.sample_detections(spark, awkward_tables)
    county_counts = Counter(
        county for county, in collect_rows(detections_df.select("county"))
    )
    quotas = {county: math.ceil(count / 100) for county, count in county_counts.items()}
    expected = [
        (county, county_counts[county] / quota, quota)
        for county, quota in quotas.items()
    ]
    assert_same_rows(sample_df.groupBy("county", "weight").count(), expected)
    assert sample_df.drop("weight").exceptAll(detections_df).isEmpty()
