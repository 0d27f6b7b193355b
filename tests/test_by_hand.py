"""Small tests with hand-computed results for jobs that are otherwise checked only against reference SQL."""

from __future__ import annotations

import math
from datetime import date

from emberline.fires.perimeters import fire_event_perimeters
from emberline.fires.returns import fire_return_intervals
from emberline.maps.counties import county_hotspots
from emberline.maps.heat import net_county_intensity
from emberline.quality.feed import delivery_delays
from emberline.reports import series
from tests.support import (
    assert_same_rows,
    box,
    make_county,
    make_detection,
    utc_timestamp,
    make_raw_detection,
    write_tables,
)


def test_hotspot_scores_for_four_counties_in_a_row(spark, tmp_path):
    # Totals 8, 0, 0, 0 have mean 2 and standard deviation sqrt(12); the neighbourhoods have 2, 3, 3 and 2 counties.
    counties = [make_county(f"0600{n}", box(n, 0, n + 1, 1)) for n in range(4)]
    tables = write_tables(
        tmp_path,
        counties=counties,
        detections=[make_detection(county="06000", frp=8.0)],
    )
    scores_df = county_hotspots(spark, tables)
    expected = [
        ("06000", 1.0),
        ("06001", 2 / math.sqrt(12)),
        ("06002", -6 / math.sqrt(12)),
        ("06003", -1.0),
    ]
    assert_same_rows(scores_df.select("geoid", scores_df.columns[-1]), expected)


def test_monthly_anomaly_baseline_uses_other_years_including_empty_ones(
    spark, tmp_path
):
    rows = [
        make_detection(acq_date=day, frp=frp)
        for day, frp in (("2019-07-01", 2.0), ("2020-07-31", 10.0), ("2020-08-01", 5.0))
    ]
    anomalies_df = series.monthly_intensity_anomalies(
        spark, write_tables(tmp_path, detections=rows), 2019, 2021
    )
    assert_same_rows(
        anomalies_df.drop("county"),
        [
            (2019, 7, 2.0, 5.0, -3 / math.sqrt(50)),
            (2020, 7, 10.0, 1.0, 9 / math.sqrt(2)),
            (2020, 8, 5.0, 0.0, None),
        ],
    )


def test_trend_is_median_of_pairwise_slopes(spark, tmp_path):
    # Yearly totals 1, 0, 5, 1000 and 9 give pairwise slopes -991, -1, 2, 2, 2, 3, 5, 333, 500 and 995.
    rows = [
        make_detection(acq_date=f"{year}-07-01", frp=frp)
        for year, frp in ((2017, 1), (2019, 5), (2020, 1000), (2021, 9))
    ]
    trends_df = series.county_intensity_trends(
        spark, write_tables(tmp_path, detections=rows), 2017, 2021
    )
    assert_same_rows(trends_df, [("06001", 2.5, 8, 2)])


def test_fire_season_spans_5th_to_95th_percentile_of_detection_dates(spark, tmp_path):
    counts = {"01-15": 1, "06-01": 1, "07-01": 18, "08-01": 18, "12-01": 2}
    rows = [
        make_detection(acq_date=f"2020-{day}")
        for day, count in counts.items()
        for _ in range(count)
    ]
    assert_same_rows(
        series.fire_season_dates(spark, write_tables(tmp_path, detections=rows)),
        [
            (
                "06001",
                2020,
                40,
                date(2020, 6, 1),
                date(2020, 7, 1),
                date(2020, 8, 1),
                62,
                date(2020, 7, 1),
            )
        ],
    )


def test_rolling_totals_use_calendar_day_windows(spark, tmp_path):
    rows = [
        make_detection(acq_date=f"2020-07-{day:02d}", frp=frp)
        for day, frp in ((1, 1), (7, 2), (8, 4), (30, 8), (31, 16))
    ]
    rolling_df = series.rolling_county_intensity(
        spark, write_tables(tmp_path, detections=rows)
    )
    assert_same_rows(
        rolling_df.select("total_7d", "total_30d"),
        [(1, 1), (3, 3), (6, 7), (8, 15), (24, 30)],
    )


def test_delivery_delays_for_single_month(spark, tmp_path):
    # The delays are 0, 7, 8, 60 and 61 days; one row has acq_date after received_at and one has a null acq_date.
    days = (
        "2020-07-31",
        "2020-07-24",
        "2020-07-23",
        "2020-06-01",
        "2020-05-31",
        "2020-08-01",
        None,
    )
    rows = [
        make_raw_detection(acq_date=day, received_at=utc_timestamp("2020-07-31 23:59"))
        for day in days
    ]
    assert_same_rows(
        delivery_delays(spark, write_tables(tmp_path, raw_detections=rows)),
        [("2020-07", "KA", 7, 2, 3, 1, 8, 61)],
    )


def test_fire_return_requires_gap_over_180_days(spark, tmp_path):
    # In the first cell the gaps are 180, 181 and 365 days.
    rows = [
        make_detection(acq_date=day)
        for day in ("2019-01-01", "2019-06-30", "2019-12-28", "2020-12-27")
    ] + [make_detection(x=0.6)]
    assert_same_rows(
        fire_return_intervals(spark, write_tables(tmp_path, detections=rows * 2)),
        [("06001", 2, 1, 2, 273.0, 181)],
    )


def test_fire_event_matches_perimeter_containing_most_detections(spark, tmp_path):
    rows = [make_detection(x=x) for x in (0.501, 0.502, 0.503, 0.504, 3.0)]
    x_ranges = {9: (0.5005, 0.5025), 7: (0.5015, 0.5035), 1: (0.5035, 0.6)}
    perimeter_rows = [
        {
            "perimeter_id": n,
            "geometry": [box(west, 0, east, 1)],
            "start_date": date(2020, 7, 1),
            "end_date": date(2020, 7, 1),
        }
        for n, (west, east) in x_ranges.items()
    ]
    matched_df = fire_event_perimeters(
        spark, write_tables(tmp_path, detections=rows, fire_perimeters=perimeter_rows)
    )
    assert_same_rows(
        matched_df.select("detections", "perimeters", "perimeter_id", "mapped_share"),
        [(4, 3, 7, 0.5), (1, 0, None, 0.0)],
    )


def test_net_intensity_excludes_duplicates_and_persistent_sources(spark, tmp_path):
    flare_rows = [
        make_detection(x=2.0, acq_date=f"2020-0{month}-01") for month in (1, 2, 3)
    ]
    rows = [
        *flare_rows,
        flare_rows[0],
        make_detection(frp=10.0),
        make_detection(frp=30.0),
        make_detection(acq_time="1300", frp=100.0),
    ]
    net_df = net_county_intensity(
        spark, write_tables(tmp_path, detections=rows), min_months=3
    )
    assert_same_rows(net_df, [("06001", 2020, 144.0, 11.0, 3.0, 130.0)])
