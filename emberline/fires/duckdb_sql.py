"""DuckDB reference queries for the fire jobs, used by the tests to compute expected results."""

from emberline.functions.duckdb_sql import (
    DATED_DETECTIONS,
    TOTAL_FRP,
    cells,
    polygon_edges,
    point_in_polygon,
)

_DISTANCE = "sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))"


def _expand_to_neighbour_cells(points: str) -> str:
    """Return a subquery that replicates each point to its own cell and the eight neighbouring cells."""
    return f"""(SELECT * EXCLUDE (east, north) REPLACE (cell_x + east AS cell_x, cell_y + north AS cell_y)
                FROM {points}, range(-1, 2) across(east), range(-1, 2) up(north))"""


_DETECTIONS_WITH_EVENTS = f"""(
WITH RECURSIVE placed AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY acq_date, cell_x, cell_y) AS node FROM (SELECT *, {cells(128)} FROM {DATED_DETECTIONS})),
nodes AS (SELECT DISTINCT node, acq_date, cell_x, cell_y FROM placed),
links AS MATERIALIZED (
    SELECT a.node, b.node AS other FROM nodes a JOIN {_expand_to_neighbour_cells("nodes")} b USING (cell_x, cell_y)
    WHERE abs(a.acq_date - b.acq_date) <= 2),
reached(node, origin) AS (
    SELECT node, node FROM links GROUP BY node HAVING min(other) = node
    UNION SELECT other, origin FROM reached JOIN links USING (node) WHERE origin < other)
SELECT * FROM placed JOIN (SELECT node, min(origin) AS event FROM reached GROUP BY node) USING (node))"""

_EVENT_KEY_COLUMNS = "min(acq_date) AS start_date, arg_min(cell_x, node) AS origin_x, arg_min(cell_y, node) AS origin_y"

FIRE_EVENTS = f"""
SELECT {_EVENT_KEY_COLUMNS},
       max(acq_date) AS end_date, count(DISTINCT (cell_x, cell_y)) AS cells, count(DISTINCT county)::INT AS counties,
       count(*) AS detections, {TOTAL_FRP} AS total_frp
FROM {_DETECTIONS_WITH_EVENTS} GROUP BY event
"""

FIRE_EVENT_PERIMETERS = f"""
WITH seen AS MATERIALIZED {_DETECTIONS_WITH_EVENTS},
best AS (
    SELECT event, perimeter_id, count(*) AS mapped, count(*) OVER (PARTITION BY event) AS perimeters
    FROM seen JOIN {point_in_polygon("detections", "fire_perimeters", "perimeter_id")} USING (x, y)
    JOIN fire_perimeters USING (perimeter_id)
    WHERE inside AND acq_date >= coalesce(start_date, acq_date) AND acq_date <= coalesce(end_date, acq_date)
    GROUP BY event, perimeter_id
    QUALIFY row_number() OVER (PARTITION BY event ORDER BY mapped DESC, perimeter_id) = 1)
SELECT fire.* EXCLUDE (event), coalesce(perimeters, 0) AS perimeters, perimeter_id,
       coalesce(mapped, 0) / detections AS mapped_share
FROM (SELECT event, {_EVENT_KEY_COLUMNS}, count(*) AS detections, {TOTAL_FRP} AS total_frp FROM seen GROUP BY event) fire
LEFT JOIN best USING (event)
"""

FIRE_RETURN_INTERVALS = f"""
SELECT county, count(DISTINCT (cell_x, cell_y)) AS burned_cells,
       count(DISTINCT (cell_x, cell_y)) FILTER (gap > 180) AS reburned_cells, count(*) FILTER (gap > 180) AS returns,
       avg(gap) FILTER (gap > 180) AS mean_return_days, min(gap) FILTER (gap > 180)::INT AS shortest_return_days
FROM (SELECT *, acq_date - lag(acq_date) OVER (PARTITION BY county, cell_x, cell_y ORDER BY acq_date) AS gap
      FROM (SELECT county, acq_date, {cells(128)} FROM {DATED_DETECTIONS}))
GROUP BY county
"""

NEXT_DAY_SPREAD = f"""
WITH spots AS (SELECT DISTINCT x, y, acq_date, {cells(128)} FROM {DATED_DETECTIONS})
SELECT a.x, a.y, a.acq_date, count(b.x) AS followers, min({_DISTANCE}) AS nearest, max({_DISTANCE}) AS farthest
FROM spots a LEFT JOIN {_expand_to_neighbour_cells("spots")} b
    ON a.cell_x = b.cell_x AND a.cell_y = b.cell_y AND b.acq_date = a.acq_date + 1 AND {_DISTANCE} <= 1 / 128
GROUP BY ALL
"""

DENSITY_CLUSTERS = f"""
WITH RECURSIVE points AS MATERIALIZED (
    SELECT *, {cells(128)}, row_number() OVER (ORDER BY year, x, y) AS id
    FROM (SELECT DISTINCT year(acq_date)::INT AS year, x, y FROM {DATED_DETECTIONS})),
near AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM points a JOIN {_expand_to_neighbour_cells("points")} b USING (year, cell_x, cell_y)
    WHERE {_DISTANCE} <= 1 / 128),
core AS MATERIALIZED (SELECT id FROM near GROUP BY id HAVING count(*) >= 5),
links AS MATERIALIZED (SELECT * FROM near WHERE id IN (FROM core) AND other IN (FROM core)),
reached(id, origin) AS (
    SELECT id, id FROM links GROUP BY id HAVING min(other) = id
    UNION SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other),
named AS (SELECT near.id, min(origin) AS origin FROM near JOIN reached ON reached.id = other GROUP BY near.id)
SELECT own.year, own.x, own.y,
       CASE WHEN own.id IN (FROM core) THEN 'core' WHEN origin IS NULL THEN 'noise' ELSE 'border' END AS role,
       first.x AS cluster_x, first.y AS cluster_y
FROM points own LEFT JOIN named USING (id) LEFT JOIN points first ON first.id = origin
"""


def _straddles_edge(edge: str, other: str) -> str:
    start_side, end_side = (
        f"sign(({edge}.x2 - {edge}.x1) * ({other}.y{i} - {edge}.y1) - ({edge}.y2 - {edge}.y1) * ({other}.x{i} - {edge}.x1))"
        for i in (1, 2)
    )
    return f"{start_side} * {end_side} < 0"


PERIMETER_STATUS = f"""
WITH sides AS {polygon_edges("fire_perimeters", "perimeter_id")},
crossed AS (SELECT perimeter_id FROM sides e JOIN sides f USING (perimeter_id)
            WHERE {_straddles_edge("e", "f")} AND {_straddles_edge("f", "e")})
SELECT perimeter_id, coalesce(len(geometry), 0)::INT AS rings, coalesce(len(flatten(geometry)), 0)::INT AS vertices,
       CASE WHEN rings = 0 THEN 'no_geometry'
            WHEN list_min([len(ring) FOR ring IN geometry]) < 4 THEN 'short_ring'
            WHEN list_bool_or([ring[1] != ring[-1] FOR ring IN geometry]) THEN 'open_ring'
            WHEN perimeter_id IN (FROM crossed) THEN 'crossing_edges' ELSE 'ok' END AS status
FROM fire_perimeters
"""

PERIMETER_INTENSITY = f"""
SELECT perimeter.perimeter_id, count(x) AS detections, {TOTAL_FRP} AS total_frp,
       min(acq_date) AS first_seen, max(acq_date) AS last_seen
FROM fire_perimeters perimeter
LEFT JOIN (SELECT * FROM {DATED_DETECTIONS} JOIN {point_in_polygon("detections", "fire_perimeters", "perimeter_id")} USING (x, y)
           WHERE inside) matched
    ON matched.perimeter_id = perimeter.perimeter_id
   AND acq_date >= coalesce(start_date, acq_date) AND acq_date <= coalesce(end_date, acq_date)
GROUP BY perimeter.perimeter_id
"""
