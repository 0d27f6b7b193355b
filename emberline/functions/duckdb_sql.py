"""Shared SQL fragments for the jobs' DuckDB reference queries.

The reference queries define each job's expected output as simply as possible, without regard for scale. The tests
run them in DuckDB and compare the rows. Nothing in the library depends on them.
"""

from __future__ import annotations

from emberline.sources.tables import ATTRIBUTES, FIELDS, NUMERIC_FIELDS


def finite_or_null(expr: str) -> str:
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def all_finite(*exprs: str) -> str:
    return " AND ".join(f"coalesce(isfinite({expr}), false)" for expr in exprs)


def numeric_text(col_name: str) -> str:
    return "split_part(frp, ',', 1)" if col_name == "frp" else col_name


def try_cast_double(col_name: str) -> str:
    return f"try_cast({numeric_text(col_name)} AS DOUBLE)"


def cells(cells_per_degree: int) -> str:
    return f"floor(x * {cells_per_degree})::INT AS cell_x, floor(y * {cells_per_degree})::INT AS cell_y"


def polygon_edges(layer: str, key: str) -> str:
    """Return a subquery of a layer's edges with their polygon ``key``, closing each ring from last vertex to first."""
    return f"""(
        SELECT {key}, tail.x AS x1, tail.y AS y1, head.x AS x2, head.y AS y2
        FROM (SELECT {key}, unnest(ring) AS tail, unnest(ring[2:] || ring[:1]) AS head
              FROM (SELECT {key}, unnest(geometry) AS ring FROM {layer})))"""


def point_in_polygon(points: str, layer: str, key: str) -> str:
    """Return a subquery that tests each distinct position against the polygons whose bounding box contains it.

    ``on_border`` flags positions on the boundary, and ``inside`` flags those strictly inside.
    """
    cross_product = "((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1))"
    return f"""(
        SELECT x, y, {key},
               bool_or({cross_product} = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2)
                                  AND y BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_border,
               count_if((y1 > y) != (y2 > y) AND ({cross_product} > 0) = (y2 > y1)) % 2 = 1 AND NOT on_border AS inside
        FROM (SELECT DISTINCT x, y FROM {points})
        JOIN (SELECT {key}, min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north
              FROM {polygon_edges(layer, key)} GROUP BY ALL) ON x BETWEEN west AND east AND y BETWEEN south AND north
        JOIN {polygon_edges(layer, key)} USING ({key})
        GROUP BY x, y, {key})"""


VALID_DATE = r"(CASE WHEN regexp_full_match(acq_date, '\d{4}-\d{2}-\d{2}') THEN try_cast(acq_date AS DATE) END)"
LENIENT_DATE = r"""try_cast(CASE
    WHEN regexp_full_match(trim(acq_date), '\d{4}') THEN trim(acq_date) || '-1-1'
    WHEN regexp_full_match(trim(acq_date), '\d{4}-\d\d?') THEN trim(acq_date) || '-1'
    ELSE regexp_extract(trim(acq_date), '^(\d{4}-\d\d?-\d\d?)($|[ T])', 1) END AS DATE)"""
MINUTE_OF_DAY = """(CASE WHEN regexp_full_match(acq_time, '[0-9]{1,4}')
                          AND regexp_full_match(lpad(acq_time, 4, '0'), '([01][0-9]|2[0-3])[0-5][0-9]')
                    THEN try_cast(acq_time AS INT) // 100 * 60 + try_cast(acq_time AS INT) % 100 END)"""
RECEIVED_ON = "make_timestamp(epoch_us(received_at))::DATE"
TOTAL_FRP = f"coalesce(sum({finite_or_null('frp')}), 0)"

DATED_DETECTIONS = f"(SELECT * REPLACE ({VALID_DATE} AS acq_date) FROM detections WHERE {VALID_DATE} IS NOT NULL)"
MEASURED_DETECTIONS = f"(SELECT * FROM {DATED_DETECTIONS} WHERE isfinite(frp))"
COUNTY_JOIN = "JOIN (SELECT geoid, name, statefp FROM counties) ON county = geoid"

_CLEAN_FIELDS = ", ".join(
    (
        f"{try_cast_double(name)} AS {name}"
        if name in NUMERIC_FIELDS
        else f"nullif({name}, '') AS {name}"
    )
    for name in FIELDS
)
CLEANED = (
    f"(SELECT {_CLEAN_FIELDS}, delivery_id, received_at, satellite FROM raw_detections)"
)
PREPARED = f"""(
    SELECT cleaned.*, geoid AS county
    FROM {CLEANED} cleaned JOIN {point_in_polygon(CLEANED, "counties", "geoid")} USING (x, y) WHERE inside)"""

NEIGHBOURS = f"""(
    WITH sides AS (
        SELECT DISTINCT geoid, least([x1, y1], [x2, y2]) AS low, greatest([x1, y1], [x2, y2]) AS high
        FROM {polygon_edges("counties", "geoid")} WHERE x1 != x2 OR y1 != y2)
    SELECT a.geoid, b.geoid AS neighbour, sum(list_distance(low, high)) AS shared_length
    FROM sides a JOIN sides b USING (low, high) WHERE a.geoid != b.geoid GROUP BY ALL)"""

WINNING_REVISIONS = """(
    SELECT * FROM detection_revisions WHERE op IN ('upsert', 'retract')
    QUALIFY row_number() OVER (PARTITION BY x, y, acq_date, acq_time ORDER BY issued_at DESC, revision_id DESC) = 1)"""


def monthly_features(detections: str) -> str:
    return f"""(
        SELECT county, year({LENIENT_DATE})::INT AS year, month({LENIENT_DATE})::INT AS month,
               {", ".join(f"avg({name}) AS {name}" for name in ATTRIBUTES)}, sum(frp) AS fire_intensity
        FROM {detections} GROUP BY ALL)"""


def complete_monthly_features(detections: str) -> str:
    return f"(SELECT * FROM {monthly_features(detections)} WHERE {all_finite(*ATTRIBUTES, 'fire_intensity')})"
