"""DuckDB reference queries that define the expected results of the readers in tests."""

from emberline.sources.tables import FIELDS

_FIELD_PROJECTIONS = ", ".join(
    f"nullif(line.cells[list_position(header.names, '{name}')], '') AS {name}"
    for name in FIELDS
)

DETECTION_FILE_LINES = rf"""
WITH split AS (SELECT file_id, regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS texts
               FROM detection_files),
lines AS (
    SELECT *, [regexp_replace(cell, '(?s)^"(.*)"$', '\1') FOR cell IN string_split(text, chr(9))] AS cells
    FROM (SELECT file_id, unnest(texts) AS text, generate_subscripts(texts, 1)::INT AS line_no FROM split))
SELECT file_id, line_no, {_FIELD_PROJECTIONS}
FROM lines line
JOIN (SELECT file_id, [lower(cell) FOR cell IN cells] AS names FROM lines WHERE line_no = 1) header USING (file_id)
WHERE line_no > 1 AND text != '' AND list_has_all(header.names, {list(FIELDS)})
"""
