"""DuckDB reference queries that the tests use to verify the output of the map jobs."""

from emberline.functions.duckdb_sql import (
    DATED_DETECTIONS,
    COUNTY_JOIN,
    MEASURED_DETECTIONS,
    NEIGHBOURS,
    TOTAL_FRP,
    cells,
    polygon_edges,
    finite_or_null,
)

_YEARLY_FRP_COLUMNS = ", ".join(
    f"coalesce(sum(frp) FILTER (year(acq_date) = {year}), 0) AS frp_{year}"
    for year in range(2015, 2022)
)

STATE_LAYERS = f"""
SELECT geoid, statefp, rtrim(name, ' ') AS name, geometry, yearly.* EXCLUDE (geoid)
FROM counties
JOIN (SELECT geoid, {_YEARLY_FRP_COLUMNS} FROM counties LEFT JOIN {MEASURED_DETECTIONS} ON county = geoid GROUP BY geoid) yearly USING (geoid)
"""

HEATMAP_PYRAMID = f"""
SELECT year(acq_date)::INT AS year, zoom::INT AS zoom,
       floor(x * 2 ** zoom)::INT AS cell_x, floor(y * 2 ** zoom)::INT AS cell_y,
       count(*) AS detections, {TOTAL_FRP} AS total_frp, max({finite_or_null("frp")}) AS max_frp
FROM {DATED_DETECTIONS}, range(8) zooms(zoom) GROUP BY ALL
"""

PERSISTENT_HEAT_SOURCES = f"""
SELECT {cells(128)}, count(DISTINCT month(acq_date))::INT AS months, count(DISTINCT acq_date)::INT AS active_days,
       min(acq_date) AS first_seen, max(acq_date) AS last_seen, count(*) AS detections, {TOTAL_FRP} AS total_frp
FROM {DATED_DETECTIONS} GROUP BY ALL HAVING months >= 6
"""

NET_COUNTY_INTENSITY = f"""
SELECT county, year(acq_date)::INT AS year, sum(frp) AS total_frp,
       coalesce(sum(frp) FILTER (copy > 1), 0) AS repeated_frp,
       coalesce(sum(frp) FILTER (copy = 1 AND months IS NOT NULL), 0) AS heat_source_frp,
       coalesce(sum(frp) FILTER (copy = 1 AND months IS NULL), 0) AS wildfire_frp
FROM (SELECT *, {cells(128)},
             row_number() OVER (PARTITION BY county, x, y, acq_date, acq_time ORDER BY frp DESC) AS copy
      FROM {MEASURED_DETECTIONS})
LEFT JOIN ({PERSISTENT_HEAT_SOURCES}) USING (cell_x, cell_y) GROUP BY ALL
"""

INTENSITY_DENSITY_CLASSES = f"""
WITH densities AS (
    SELECT geoid, area, coalesce(total, 0) AS total_frp, total_frp / area AS density, round(density, 6) AS level
    FROM (SELECT geoid, fsum((x2 - x1) * (y1 + y2)) / 2 AS area FROM {polygon_edges("counties", "geoid")} GROUP BY geoid)
    LEFT JOIN (SELECT county AS geoid, sum(frp) AS total FROM {MEASURED_DETECTIONS}
               WHERE year(acq_date) BETWEEN 2016 AND 2017 GROUP BY county) USING (geoid))
SELECT geoid, area, total_frp, density,
       CASE WHEN level > 0 THEN 1 + 5 * (rank() OVER (PARTITION BY level > 0 ORDER BY level) - 1)
                                      // count(*) OVER (PARTITION BY level > 0) ELSE 0 END::INT AS map_class
FROM densities
"""

COUNTY_ADJACENCY = f"""
SELECT a.geoid AS geoid_a, b.geoid AS geoid_b, shared_length, a.statefp = b.statefp AS same_state
FROM {NEIGHBOURS} pair JOIN counties a ON a.geoid = pair.geoid JOIN counties b ON b.geoid = pair.neighbour
WHERE a.geoid < b.geoid
"""

COUNTY_HOTSPOTS = f"""
WITH burned AS (
    SELECT geoid, year(acq_date)::INT AS year, sum(frp) AS total FROM {MEASURED_DETECTIONS} {COUNTY_JOIN} GROUP BY ALL),
totals AS (
    SELECT geoid, year, coalesce(total, 0) AS total_frp
    FROM (SELECT geoid, year FROM counties, (SELECT DISTINCT year FROM burned)) LEFT JOIN burned USING (geoid, year)),
nation AS (SELECT year, count(*) AS n, avg(total_frp) AS m, stddev_pop(total_frp) AS s FROM totals GROUP BY year),
local AS (
    SELECT around.geoid, year, count(*) AS k, sum(total_frp) AS t
    FROM (SELECT geoid, neighbour FROM {NEIGHBOURS} UNION ALL SELECT geoid, geoid FROM counties) around
    JOIN totals ON totals.geoid = neighbour GROUP BY ALL)
SELECT geoid, year, total_frp, (k - 1)::INT AS neighbours,
       (t - k * m) / nullif(s * sqrt(k * (n - k) / nullif(n - 1, 0)), 0) AS z_score
FROM totals JOIN local USING (geoid, year) JOIN nation USING (year)
"""

BURNING_REGIONS = f"""
WITH RECURSIVE burning AS MATERIALIZED (
    SELECT strftime(acq_date, '%Y-%m') AS year_month, geoid, sum(frp) AS total
    FROM {MEASURED_DETECTIONS} {COUNTY_JOIN} GROUP BY ALL),
links AS MATERIALIZED (
    SELECT year_month, pair.geoid, neighbour FROM {NEIGHBOURS} pair JOIN burning ON burning.geoid = neighbour),
reached(year_month, geoid, origin) AS (
    SELECT year_month, geoid, geoid FROM burning
    UNION SELECT year_month, neighbour, origin FROM reached JOIN links USING (year_month, geoid)
    WHERE origin < neighbour)
SELECT year_month, geoid, region, count(*) OVER same::INT AS region_counties, sum(total) OVER same AS region_frp
FROM burning JOIN (SELECT year_month, geoid, min(origin) AS region FROM reached GROUP BY ALL) USING (year_month, geoid)
WINDOW same AS (PARTITION BY year_month, region)
"""
