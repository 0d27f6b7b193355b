"""DuckDB reference queries that tests use to verify the output of the feature jobs."""

from emberline.functions.duckdb_sql import complete_monthly_features, monthly_features
from emberline.sources.tables import ATTRIBUTES

COUNTY_MONTH_FEATURES = f"SELECT * FROM {monthly_features('detections')}"

_SCALED_ATTRIBUTES_SQL = ", ".join(
    f"coalesce({name} / nullif(stddev_samp({name}) OVER (), 0), 0)"
    for name in ATTRIBUTES
)

SCALED_FEATURES = f"""
SELECT county, year, month, [{_SCALED_ATTRIBUTES_SQL}] AS features, fire_intensity FROM {complete_monthly_features("detections")}
"""
