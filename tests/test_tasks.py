"""End-to-end tests for the five tasks, the task runner and the CLI, using a synthetic feed with dirty data."""

from __future__ import annotations

import math
from dataclasses import replace
from pathlib import Path

import pytest

from emberline import cli
from emberline.catalog import BATCH_JOBS, STREAM_JOBS
from emberline.plans.sql_totals import sql_county_totals
from emberline.sources.tables import FIELDS
from tests.layers import build_layer_files, zipped
from tests.support import (
    assert_same_rows,
    box,
    make_county,
    read_csv_lines,
    make_detection,
    executed_plans,
    make_raw_detection,
    write_rows,
)

COUNTIES = [
    make_county("06001", box(0, 0, 1, 1), name="O'Hara"),
    make_county("06003", box(1, 0, 2, 1), name="O'Hara"),
    make_county("06005", box(1.5, 0, 3, 1), name="Peñón"),
    make_county("06007", box(0, 2, 1, 3), name="Tied"),
    make_county("06009", box(0, 4, 1, 5), name="Unmeasured"),
    make_county("06011", box(0, 6, 1, 7), name="Wild"),
    make_county("07001", box(5, 0, 6, 1), name="O'Hara"),
]


@pytest.fixture
def counties(tmp_path):
    (tmp_path / "counties.zip").write_bytes(zipped(build_layer_files(COUNTIES)))
    return str(tmp_path / "counties.zip")


@pytest.fixture
def feed(tmp_path):
    rows = [
        make_raw_detection(frp="12.5,45.7"),
        make_raw_detection(x=" 5e-1 ", frp="NA", acq_date="2020-7-1", acq_time=""),
        make_raw_detection(x="1.75", frp="2"),
        make_raw_detection(x="1"),
        make_raw_detection(x="4"),
        make_raw_detection(x=""),
    ]
    lines = [FIELDS, *([row[name] for name in FIELDS] for row in rows)]
    (tmp_path / "feed.tsv").write_text("\n".join(map("\t".join, lines)))
    return str(tmp_path / "feed.tsv")


@pytest.fixture
def archive(tmp_path):
    rows = [
        make_detection(acq_date="2020-01-01", frp=5.0),
        make_detection(acq_date="2020-12-31", frp=-1.0),
        make_detection(acq_date="2021-01-01", frp=100.0),
        make_detection(acq_date="2020-1-5", frp=7.0),
        make_detection(acq_date=None, frp=1.0),
        make_detection(county="06003", frp=2.0),
        make_detection(county="06007", frp=6.0001),
        make_detection(county="06009", frp=None),
        make_detection(county="06011", frp=math.nan),
        make_detection(county="07001", frp=50.0),
        make_detection(county="6001", frp=50.0),
    ]
    write_rows(tmp_path / "archive.parquet", "detections", rows)
    return str(tmp_path / "archive.parquet")


def test_sql_county_totals_over_tagged_view(spark, feed, counties, tmp_path):
    with executed_plans(spark) as plans:
        totals_df = sql_county_totals(
            spark, feed, counties, "07/01/2020", "07/01/2021", f"{tmp_path}/map"
        )
    expected = [
        ("06001", "O'Hara", 1, 12.5),
        ("06003", "O'Hara", 1, 2.0),
        ("06005", "Peñón", 1, 2.0),
    ]
    assert_same_rows(totals_df, expected)
    assert not any("NestedLoop" in plan or "Cartesian" in plan for plan in plans)
    written_df = spark.read.format("shapefile").load(f"{tmp_path}/map")
    assert_same_rows(
        written_df,
        [(*row, county["geometry"]) for row, county in zip(expected, COUNTIES)],
    )
    assert [
        spark.table(view).count()
        for view in ("counties", "cleaned_detections", "tagged_detections")
    ] == [7, 6, 4]


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "6",
        "1 --detections a --counties b",
        "2 --detections a --counties b --output c --start 2016-01-01 --end 12/31/2017",
        "all --detections a --counties b --output c --county d --map-start 01/01/2016 --map-end 12/31/2017 --tasks 0",
        "job unknown --tables a",
    ],
)
def test_invalid_arguments_exit_with_usage_message(arguments, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments.split())
    assert "usage: emberline" in capsys.readouterr().err


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for command in [
        *(["job", job.__name__] for job in BATCH_JOBS),
        *(["stream", name] for name in STREAM_JOBS),
    ]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*command, "--help"])
        assert command[1] in capsys.readouterr().out


def test_task_runs_by_number_or_name(spark, archive, counties, tmp_path, capsys):
    options = f"--detections {archive} --counties {counties} --start 01-01-2020 --end 12-31-2020 --state 07"
    assert cli.main(f"5 {options} --output {tmp_path}/out".split()) == 0
    assert read_csv_lines(tmp_path / "out")[1:] == [["O'Hara", "50.0"]]
    assert cli.main(f"rank {options} --output {tmp_path}/out".split()) == 1
    assert "already exists" in capsys.readouterr().err


def test_streaming_job_runs_from_cli(spark, tmp_path, capsys):
    command = f"stream intensity_alerts --inbox {tmp_path}/inbox --output {tmp_path}/out --thresholds 77 999".split()
    assert cli.main(command) == 1
    assert "does not exist" in capsys.readouterr().err
    write_rows(
        tmp_path / "inbox/first.parquet", "detections", [make_detection(frp=80.0)]
    )
    assert cli.main(command) == 0
    assert "77|2020-07-01|" in capsys.readouterr().out


def test_job_accepts_parameters_as_cli_options(spark, awkward_tables, tmp_path):
    command = f"job persistent_heat_sources --tables {awkward_tables} --min-months 7 --save {tmp_path}/out"
    assert cli.main(command.split()) == 0
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out").select("months"), [(7,)])
