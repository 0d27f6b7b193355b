"""DuckDB reference queries that tests compare with the streaming jobs' final output."""

from emberline.functions.duckdb_sql import (
    CLEANED,
    DATED_DETECTIONS,
    COUNTY_JOIN,
    MEASURED_DETECTIONS,
    MINUTE_OF_DAY,
    PREPARED,
    RECEIVED_ON,
    TOTAL_FRP,
    VALID_DATE,
    WINNING_REVISIONS,
    cells,
)

PREPARED_DETECTIONS = f"SELECT * EXCLUDE (delivery_id, received_at, satellite), delivery_id FROM {PREPARED}"

COUNTY_DAILY_INTENSITY = f"""
SELECT county AS geoid, {VALID_DATE} AS acq_date, count(*) AS detections, {TOTAL_FRP} AS total_frp
FROM {PREPARED} WHERE {RECEIVED_ON} - {VALID_DATE} BETWEEN 0 AND 7 GROUP BY ALL
"""

COUNTY_RANKING = f"""
SELECT year, row_number() OVER (PARTITION BY year ORDER BY round(total_frp, 3) DESC, name)::INT AS place,
       name AS county_name, total_frp
FROM (SELECT year(acq_date)::INT AS year, name, sum(frp) AS total_frp
      FROM {MEASURED_DETECTIONS} {COUNTY_JOIN} WHERE statefp = '06' GROUP BY ALL)
QUALIFY place <= 10
"""

DISTINCT_DETECTIONS = f"""
SELECT x, y, acq_date, acq_time, satellite, received_at, frp
FROM raw_detections WHERE {RECEIVED_ON} - {VALID_DATE} BETWEEN 0 AND 60
QUALIFY row_number() OVER (PARTITION BY x, y, acq_date, acq_time, satellite ORDER BY received_at, frp NULLS FIRST) = 1
"""

BURNING_EPISODES = f"""
WITH days AS (
    SELECT county, acq_date, count(*) AS detections, {TOTAL_FRP} AS total_frp,
           acq_date - lag(acq_date) OVER (PARTITION BY county ORDER BY acq_date) AS gap
    FROM {DATED_DETECTIONS} GROUP BY county, acq_date)
SELECT county, min(acq_date) AS start_date, max(acq_date) AS end_date, count(*)::INT AS active_days,
       sum(detections)::BIGINT AS detections, sum(total_frp) AS total_frp
FROM (SELECT *, count(*) FILTER (gap > 2) OVER (PARTITION BY county ORDER BY acq_date) AS episode FROM days)
GROUP BY county, episode
"""

INTENSITY_ALERTS = f"""
WITH running AS (
    SELECT county, year(acq_date)::INT AS year, acq_date,
           sum(sum(frp)) OVER (PARTITION BY county, year(acq_date) ORDER BY acq_date) AS total
    FROM {MEASURED_DETECTIONS} WHERE frp >= 0 GROUP BY county, acq_date)
SELECT county, year, threshold, min(acq_date) AS reached_on, arg_min(total, acq_date) AS running_total
FROM running JOIN (VALUES (100), (1000), (10000), (100000)) levels(threshold) ON round(total, 3) >= threshold
GROUP BY ALL
"""

CONFIRMED_CELLS = f"""
WITH sightings AS (
    SELECT DISTINCT satellite, {cells(128)}, epoch({VALID_DATE}) + 60 * {MINUTE_OF_DAY} AS seen
    FROM {CLEANED} WHERE abs(x) <= 180 AND abs(y) <= 90 AND {RECEIVED_ON} - {VALID_DATE} BETWEEN 0 AND 7)
SELECT cell_x, cell_y, to_timestamp(a.seen) AS seen_a, to_timestamp(b.seen) AS seen_b
FROM sightings a JOIN sightings b USING (cell_x, cell_y)
WHERE a.satellite = 'KA' AND b.satellite = 'KB' AND abs(a.seen - b.seen) <= 3600
"""

LATEST_REVISIONS = f"""
SELECT x, y, acq_date, acq_time, revision_id, issued_at, frp, county FROM {WINNING_REVISIONS} WHERE op = 'upsert'
"""
