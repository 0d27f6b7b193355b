"""DuckDB reference query that the tests compare with the ranking task's output."""

from emberline.functions.duckdb_sql import DATED_DETECTIONS, COUNTY_JOIN

RANKED_COUNTY_INTENSITY = f"""
SELECT name AS county_name, sum(frp) AS total_fire_intensity,
       rank() OVER (ORDER BY round(sum(frp), 3) DESC NULLS LAST)::INT AS place
FROM {DATED_DETECTIONS} {COUNTY_JOIN}
WHERE statefp = '06' AND year(acq_date) = 2020
GROUP BY name
"""
