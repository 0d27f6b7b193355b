"""DuckDB reference queries that define the expected results of the reports in tests."""

from itertools import combinations

from emberline.functions.duckdb_sql import (
    DATED_DETECTIONS,
    COUNTY_JOIN,
    MEASURED_DETECTIONS,
    MINUTE_OF_DAY,
    TOTAL_FRP,
    all_finite,
    cells,
    finite_or_null,
)
from emberline.sources.tables import ATTRIBUTES

_YEARS = "(SELECT range::INT AS year FROM range(2015, 2022))"
_MONTHS = "(SELECT range::INT AS month FROM range(1, 13))"
_MONTHLY_TOTALS = f"""(
    SELECT county, year(acq_date)::INT AS year, month(acq_date)::INT AS month, sum(frp) AS total
    FROM {MEASURED_DETECTIONS} WHERE year(acq_date) BETWEEN 2015 AND 2021 GROUP BY ALL)"""


def _parse_date_sql(column: str) -> str:
    return rf"""CASE WHEN regexp_full_match({column}, '\d\d/\d\d/\d{{4}}|\d\d-\d\d-\d{{4}}')
                THEN try_cast({column}[7:10] || '-' || {column}[1:2] || '-' || {column}[4:5] AS DATE) END"""


REQUEST_ANSWERS = f"""
WITH asked AS (
    SELECT *, CASE WHEN geoid IS NULL THEN 'unknown_county' WHEN first <= last THEN 'ok' ELSE 'bad_dates' END AS status
    FROM (SELECT request_id, {_parse_date_sql("start_date")} AS first, {_parse_date_sql("end_date")} AS last,
                 (SELECT min(geoid) FROM counties WHERE name = county_name AND statefp = request.statefp) AS geoid
          FROM report_requests request))
SELECT request_id, status, geoid, CASE WHEN status = 'ok' THEN count(county) END AS detections,
       CASE WHEN status = 'ok' THEN {TOTAL_FRP} END AS total_frp
FROM asked LEFT JOIN {DATED_DETECTIONS} ON county = geoid AND acq_date BETWEEN first AND last
GROUP BY request_id, status, geoid
"""

ALL_COUNTY_MONTHLY_SERIES = f"""
SELECT county AS geoid, printf('%d-%02d', year, month) AS year_month, coalesce(total, 0) AS total_frp,
       sum(total_frp) OVER (PARTITION BY county, year ORDER BY month) AS year_to_date,
       lag(total_frp) OVER (PARTITION BY county, month ORDER BY year) AS year_before
FROM (SELECT geoid AS county, year, month FROM counties, {_YEARS}, {_MONTHS})
LEFT JOIN {_MONTHLY_TOTALS} USING (county, year, month)
"""

ROLLING_COUNTY_INTENSITY = f"""
SELECT county, acq_date, count(*) AS detections, sum(frp) AS total_frp,
       sum(sum(frp)) OVER (PARTITION BY county ORDER BY acq_date RANGE INTERVAL 6 DAYS PRECEDING) AS total_7d,
       sum(sum(frp)) OVER (PARTITION BY county ORDER BY acq_date RANGE INTERVAL 29 DAYS PRECEDING) AS total_30d
FROM {MEASURED_DETECTIONS} GROUP BY county, acq_date
"""

MONTHLY_INTENSITY_ANOMALIES = f"""
SELECT own.county, own.year, own.month, own.total AS total_frp, avg(coalesce(other.total, 0)) AS baseline_mean,
       CASE WHEN stddev_samp(coalesce(other.total, 0)) >= 0.001
            THEN (own.total - baseline_mean) / stddev_samp(coalesce(other.total, 0)) END AS z_score
FROM {_MONTHLY_TOTALS} own JOIN {_YEARS} years ON years.year != own.year
LEFT JOIN {_MONTHLY_TOTALS} other ON other.county = own.county AND other.month = own.month AND other.year = years.year
GROUP BY own.county, own.year, own.month, own.total
"""

COUNTY_INTENSITY_TRENDS = f"""
WITH yearly AS MATERIALIZED (
    SELECT county, year, round(coalesce(sum(total), 0), 3) AS total
    FROM (SELECT DISTINCT county, years.year FROM {_MONTHLY_TOTALS}, {_YEARS} years) LEFT JOIN {_MONTHLY_TOTALS} USING (county, year)
    GROUP BY ALL)
SELECT county, median((b.total - a.total) / (b.year - a.year)) AS median_slope,
       count_if(b.total > a.total)::INT AS rising_pairs, count_if(b.total < a.total)::INT AS falling_pairs
FROM yearly a JOIN yearly b USING (county) WHERE a.year < b.year GROUP BY county
"""

FIRE_SEASON_DATES = f"""
WITH days AS (
    SELECT county, year(acq_date)::INT AS year, acq_date, count(*) AS seen,
           sum(count(*)) OVER (PARTITION BY county, year(acq_date) ORDER BY acq_date) AS so_far,
           sum(count(*)) OVER (PARTITION BY county, year(acq_date)) AS whole
    FROM {DATED_DETECTIONS} GROUP BY county, acq_date)
SELECT county, year, sum(seen)::BIGINT AS detections,
       min(acq_date) FILTER (20 * so_far >= whole) AS season_start,
       min(acq_date) FILTER (2 * so_far >= whole) AS season_middle,
       min(acq_date) FILTER (20 * so_far >= 19 * whole) AS season_end,
       (season_end - season_start + 1)::INT AS season_days,
       first(acq_date ORDER BY seen DESC, acq_date) AS peak_date
FROM days GROUP BY county, year
"""

STATE_COUNTY_YEAR_TOTALS = f"""
SELECT statefp, geoid, year, count(*) AS detections, count(DISTINCT acq_date) AS fire_days,
       sum(frp) AS total_frp, max(frp) AS max_frp
FROM (SELECT *, year(acq_date)::INT AS year FROM {MEASURED_DETECTIONS} {COUNTY_JOIN})
GROUP BY ROLLUP (statefp, geoid), ROLLUP (year) HAVING count(*) > 0
"""

TOP_COUNTIES_PER_STATE_YEAR = f"""
SELECT statefp, year,
       row_number() OVER (PARTITION BY statefp, year ORDER BY round(total_frp, 3) DESC, geoid)::INT AS place,
       geoid, name, total_frp, total_frp / nullif(sum(total_frp) OVER (PARTITION BY statefp, year), 0) AS state_share
FROM (SELECT statefp, year(acq_date)::INT AS year, geoid, name, sum(frp) AS total_frp
      FROM {MEASURED_DETECTIONS} {COUNTY_JOIN} GROUP BY ALL)
QUALIFY place <= 10
"""

STRONGEST_DETECTIONS = f"""
SELECT county, year(acq_date)::INT AS year,
       row_number() OVER (PARTITION BY county, year
                          ORDER BY frp DESC, acq_date, acq_time NULLS FIRST, x, y)::INT AS place,
       x, y, acq_date, acq_time, frp
FROM (SELECT county, x, y, acq_date, acq_time, max(frp) AS frp FROM {MEASURED_DETECTIONS} GROUP BY ALL)
QUALIFY place <= 10
"""

DAY_NIGHT_PROFILE = f"""
SELECT statefp, (floor(({MINUTE_OF_DAY} + 4 * x) / 60)::INT + 24) % 24 AS solar_hour,
       count(*) AS detections, avg({finite_or_null("frp")}) AS mean_frp
FROM detections {COUNTY_JOIN} GROUP BY ALL
"""

TERRAIN_WEATHER_INTENSITY = """
SELECT CASE WHEN abs(elev_mean) <= 1e9 THEN floor(elev_mean / 500)::BIGINT * 500 END AS elev_band,
       CASE WHEN abs(slp_mean) <= 1e9 THEN floor(slp_mean / 10)::BIGINT * 10 END AS slope_band,
       CASE WHEN abs(temp_max) <= 1e9 THEN floor(temp_max / 5)::BIGINT * 5 END AS temp_band,
       count(*) AS detections, avg(frp) AS mean_frp, median(frp) AS median_frp
FROM detections WHERE isfinite(frp) GROUP BY ALL
"""

_CORRELATION_COLUMNS = sorted(("frp", *ATTRIBUTES))
_MEAN_RANKS = ", ".join(
    f"rank() OVER (ORDER BY {name}) + (count(*) OVER (PARTITION BY {name}) - 1) / 2 AS {name}_rank"
    for name in _CORRELATION_COLUMNS
)
_PAIRWISE_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS detections, {finite_or_null(f"corr({a}, {b})")} AS pearson,
               {finite_or_null(f"corr({a}_rank, {b}_rank)")} AS spearman FROM ranked"""
    for a, b in combinations(_CORRELATION_COLUMNS, 2)
)

ATTRIBUTE_CORRELATIONS = f"""
WITH ranked AS MATERIALIZED (SELECT *, {_MEAN_RANKS} FROM detections WHERE {all_finite(*_CORRELATION_COLUMNS)}) {_PAIRWISE_CORRELATIONS}
"""

FREQUENT_FIRE_CELLS = f"""
SELECT {cells(8)}, count(*) AS detections FROM detections
GROUP BY ALL HAVING 1000 * count(*) >= (SELECT count(*) FROM detections)
"""
