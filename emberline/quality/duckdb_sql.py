"""DuckDB reference queries that define the expected results of the data quality checks in tests."""

from emberline.functions.duckdb_sql import (
    CLEANED,
    RECEIVED_ON,
    VALID_DATE,
    all_finite,
    polygon_edges,
    finite_or_null,
    try_cast_double,
    numeric_text,
    point_in_polygon,
)
from emberline.sources.tables import ATTRIBUTES, NUMERIC_FIELDS

_BAD_ATTRIBUTE = " OR ".join(
    f"({name} != '' AND {finite_or_null(try_cast_double(name))} IS NULL)"
    for name in ATTRIBUTES
)

QUARANTINED_ROWS = f"""
SELECT delivery_id, x, y, acq_date, acq_time, frp, concat_ws(',',
    CASE WHEN abs({try_cast_double("x")}) <= 180 AND abs({try_cast_double("y")}) <= 90 THEN NULL ELSE 'bad_position' END,
    CASE WHEN {VALID_DATE} IS NULL THEN 'bad_date' END,
    CASE WHEN {finite_or_null(try_cast_double("frp"))} >= 0 THEN NULL ELSE 'bad_frp' END,
    CASE WHEN {_BAD_ATTRIBUTE} THEN 'bad_attribute' END) AS reasons
FROM raw_detections WHERE reasons != ''
"""

_UNPIVOTED_VALUES = " UNION ALL ".join(
    f"""SELECT received_at, '{name}' AS column_name, coalesce(replace({numeric_text(name)}, ' ', ''), '') = '' AS blank,
               {finite_or_null(try_cast_double(name))} AS value FROM raw_detections"""
    for name in NUMERIC_FIELDS
)

RAW_COLUMN_PROFILE = f"""
SELECT strftime({RECEIVED_ON}, '%Y-%m') AS received_month, column_name, count(*) AS row_count,
       count(*) FILTER (blank) AS missing, count(*) FILTER (NOT blank AND value IS NULL) AS unreadable,
       min(value) AS minimum, max(value) AS maximum, avg(value) AS mean
FROM ({_UNPIVOTED_VALUES}) GROUP BY ALL
"""

DELIVERY_DELAYS = f"""
SELECT strftime(arrival, '%Y-%m') AS received_month, satellite, count(*) AS row_count,
       count(*) FILTER (delay IS NULL OR delay < 0) AS misdated,
       count(*) FILTER (delay > 7) AS late, count(*) FILTER (delay > 60) AS too_late,
       quantile_disc(delay, 0.5) FILTER (delay >= 0)::INT AS median_days,
       quantile_disc(delay, 0.99) FILTER (delay >= 0)::INT AS p99_days
FROM (SELECT satellite, {RECEIVED_ON} AS arrival, arrival - {VALID_DATE} AS delay FROM raw_detections) GROUP BY ALL
"""

_RAW_POSITIONS = f"""(
    SELECT x, y, bool_or(inside) AS inside, bool_or(on_border) AS on_border
    FROM {point_in_polygon(CLEANED, "counties", "geoid")} GROUP BY ALL)"""

UNMATCHED_DETECTIONS = f"""
SELECT delivery_id, raw.x, raw.y, acq_date, acq_time, frp,
       CASE WHEN NOT ({all_finite(try_cast_double("raw.x"), try_cast_double("raw.y"))}) THEN 'no_position'
            WHEN on_border THEN 'on_border' ELSE 'outside' END AS reason
FROM raw_detections raw LEFT JOIN {_RAW_POSITIONS} known ON known.x = {try_cast_double("raw.x")} AND known.y = {try_cast_double("raw.y")}
WHERE inside IS NOT true
"""

NEAREST_COUNTY = f"""
WITH lost AS (
    SELECT x, y, count(*) AS detections FROM {CLEANED} LEFT JOIN {_RAW_POSITIONS} USING (x, y)
    WHERE {all_finite("x", "y")} AND inside IS NOT true GROUP BY ALL),
measured AS (
    SELECT x, y, geoid, x2 - x1 AS dx, y2 - y1 AS dy,
           least(1, greatest(0, ((x - x1) * dx + (y - y1) * dy) / (dx * dx + dy * dy))) AS along,
           sqrt((x - x1 - along * dx) ** 2 + (y - y1 - along * dy) ** 2) AS gap
    FROM lost JOIN {polygon_edges("counties", "geoid")}
      ON x BETWEEN least(x1, x2) - 0.26 AND greatest(x1, x2) + 0.26
     AND y BETWEEN least(y1, y2) - 0.26 AND greatest(y1, y2) + 0.26
    WHERE x1 != x2 OR y1 != y2
    QUALIFY gap <= min(gap) OVER (PARTITION BY x, y) + 1e-9)
SELECT * FROM lost LEFT JOIN (
    SELECT x, y, min(geoid) AS geoid, CASE WHEN min(gap) < 1e-9 THEN 0 ELSE min(gap) END AS distance
    FROM measured GROUP BY ALL HAVING min(gap) <= 0.25) USING (x, y)
"""

COUNTY_TAG_AUDIT = f"""
SELECT county, county IN (SELECT geoid FROM counties) AS known, count(*) AS detections,
       count(*) FILTER (inside IS NOT true) AS misplaced,
       coalesce(sum({finite_or_null("frp")}) FILTER (inside IS NOT true), 0) AS misplaced_frp
FROM detections
LEFT JOIN (SELECT * RENAME (geoid AS county) FROM {point_in_polygon("detections", "counties", "geoid")}) USING (x, y, county)
GROUP BY county
"""
