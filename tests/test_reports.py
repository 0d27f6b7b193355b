"""Tests for approximate report accuracy against exact results, and for Parquet scan pushdown."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import exp, lit, rand, randn

from emberline.functions.dates import DateRange
from emberline.functions.duckdb_sql import DATED_DETECTIONS, COUNTY_JOIN, cells
from emberline.reports import summaries
from emberline.sources.tables import read_table
from tests.support import make_detection, collect_rows, run_sql


@pytest.fixture(scope="module")
def crowded_tables(spark, awkward_tables, tmp_path_factory):
    """Extend the edge-case tables with enough rows in one county to force its sketches to compress."""
    tables_dir = tmp_path_factory.mktemp("crowded")
    random_columns = {"frp": exp(randn(1)), "x": rand(2), "y": rand(3) * 4}
    columns = {
        name: lit(value) for name, value in make_detection().items()
    } | random_columns
    synthetic_df = spark.range(300_000).withColumns(columns).drop("id")
    read_table(spark, awkward_tables, "detections").unionByName(
        synthetic_df
    ).write.parquet(f"{tables_dir}/detections.parquet")
    read_table(spark, awkward_tables, "counties").write.parquet(
        f"{tables_dir}/counties.parquet"
    )
    return str(tables_dir)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, crowded_tables):
    query = "SELECT county, list(frp ORDER BY frp) FROM detections WHERE isfinite(frp) GROUP BY ROLLUP (county)"
    exact = dict(collect_rows(run_sql(query, crowded_tables)))
    estimates = collect_rows(summaries.approx_frp_quantiles(spark, crowded_tables))
    assert len(estimates) == len(exact)
    for county, count, *quantiles in estimates:
        assert count == len(exact[county])
        for probability, estimate in zip(summaries.QUANTILES.values(), quantiles):
            min_rank = math.floor((probability - 0.002) * count)
            max_rank = math.ceil((probability + 0.002) * count)
            assert estimate in exact[county][max(min_rank, 1) - 1 : max_rank]


def test_approx_burned_cells_are_within_five_percent(spark, crowded_tables):
    query = f"""
        SELECT statefp, year, count(*), count(DISTINCT (cell_x, cell_y))
        FROM (SELECT statefp, year(acq_date) AS year, {cells(256)} FROM {DATED_DETECTIONS} {COUNTY_JOIN})
        GROUP BY statefp, ROLLUP (year)"""
    exact = {row[:3]: row[3] for row in collect_rows(run_sql(query, crowded_tables))}
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(summaries.approx_burned_cells(spark, crowded_tables))
    }
    assert estimates.keys() == exact.keys()
    assert np.allclose(
        [estimates[key] for key in exact], list(exact.values()), rtol=0.05, atol=0
    )


@pytest.mark.parametrize(
    "job", [summaries.approx_frp_quantiles, summaries.approx_burned_cells]
)
def test_empty_archive_produces_no_summaries(spark, empty_tables, job):
    assert collect_rows(job(spark, empty_tables)) == []
