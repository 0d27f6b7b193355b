"""DuckDB reference queries that tests use to verify the results of the archive jobs."""

from emberline.functions.duckdb_sql import (
    DATED_DETECTIONS,
    TOTAL_FRP,
    VALID_DATE,
    WINNING_REVISIONS,
    all_finite,
    finite_or_null,
)

STORE_WINDOW = f"""
SELECT * FROM {DATED_DETECTIONS}
WHERE x BETWEEN -123.5 AND -121.5 AND y BETWEEN 34.5 AND 36.5 AND acq_date BETWEEN '2020-06-01' AND '2020-09-30'
"""

DEDUPLICATED_DETECTIONS = f"""
SELECT x, y, acq_date, acq_time, frp, county, count(*) OVER (PARTITION BY x, y, acq_date, acq_time) AS copies
FROM (SELECT * REPLACE ({finite_or_null("frp")} AS frp) FROM detections)
QUALIFY row_number() OVER (PARTITION BY x, y, acq_date, acq_time ORDER BY frp DESC NULLS LAST, county) = 1
"""

MERGED_DETECTIONS = f"""
SELECT kept.* FROM detections kept ANTI JOIN {WINNING_REVISIONS} winner
    ON kept.x = winner.x AND kept.y = winner.y
   AND kept.acq_date IS NOT DISTINCT FROM winner.acq_date AND kept.acq_time IS NOT DISTINCT FROM winner.acq_time
UNION ALL SELECT * EXCLUDE (revision_id, issued_at, op) FROM {WINNING_REVISIONS} WHERE op = 'upsert'
"""

REFRESHED_MONTHLY_TOTALS = f"""
SELECT county, strftime({VALID_DATE}, '%Y-%m') AS year_month, count(*) AS detections, {TOTAL_FRP} AS total_frp
FROM ({MERGED_DETECTIONS}) WHERE county IS NOT NULL AND {VALID_DATE} IS NOT NULL GROUP BY ALL
"""

_TEMPERATURE_COLUMNS = ("temp_ave", "temp_min", "temp_max")

FILLED_WEATHER = f"""
WITH lacking AS (SELECT *, {VALID_DATE} AS day FROM detections WHERE NOT ({all_finite(*_TEMPERATURE_COLUMNS)})),
closest AS (
    SELECT own.x, own.y, day, [donor.temp_ave, donor.temp_min, donor.temp_max] AS offered,
           sqrt((own.x - donor.x) ** 2 + (own.y - donor.y) ** 2) AS distance
    FROM lacking own JOIN (SELECT * FROM {DATED_DETECTIONS} WHERE {all_finite(*_TEMPERATURE_COLUMNS)}) donor ON donor.acq_date = day
    WHERE distance <= 0.25
    QUALIFY distance <= min(distance) OVER (PARTITION BY own.x, own.y, day) + 1e-9)
SELECT x, y, acq_date, acq_time, county,
       {", ".join(f"coalesce({finite_or_null(name)}, taken[{n}]) AS {name}" for n, name in enumerate(_TEMPERATURE_COLUMNS, 1))},
       taken IS NOT NULL AS filled
FROM lacking LEFT JOIN (SELECT x, y, day, min(offered) AS taken FROM closest GROUP BY ALL) USING (x, y, day)
"""
