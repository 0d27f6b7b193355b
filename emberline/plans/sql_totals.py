"""Build the choropleth directly from the raw feed by querying the public SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.functions.dates import DateRange
from emberline.sources.delimited import read_raw_detections
from emberline.sources.shapefile_source import FORMAT, register_shapefile_format
from emberline.sources.storage import materialize, qualify_path, require_absent
from emberline.sources.tables import COUNTIES, to_ddl
from emberline.sql import register_feed

COUNTY_TOTALS = """
SELECT geoid, name, detections, fire_intensity, geometry
FROM counties JOIN (
    SELECT county AS geoid, count(*) AS detections, sum(frp) AS fire_intensity
    FROM tagged_detections
    WHERE acq_date BETWEEN string(:start) AND string(:end) AND acq_date = string(try_cast(acq_date AS date))
    GROUP BY county
) USING (geoid)
"""


def sql_county_totals(
    spark: SparkSession,
    detections: str,
    counties: str,
    start: str,
    end: str,
    output: str,
    multiline: bool = False,
) -> DataFrame:
    """Compute county totals for a date range from tab-separated detections and a shapefile, in one SQL query.

    Writes one shapefile to the ``output`` directory, which must not exist. The ``register_feed`` views stay in the session.
    """
    date_range = DateRange.parse(start, end)
    require_absent(spark, output)
    register_shapefile_format(spark)
    counties_df = (
        spark.read.format(FORMAT)
        .schema(to_ddl(COUNTIES))
        .load(qualify_path(spark, counties))
    )
    register_feed(
        read_raw_detections(spark, detections, multiline), materialize(counties_df)
    )
    totals = materialize(
        spark.sql(COUNTY_TOTALS, {"start": date_range.start, "end": date_range.end})
    )
    totals.coalesce(1).write.format(FORMAT).mode("append").save(
        qualify_path(spark, output)
    )
    return totals.drop("geometry")
