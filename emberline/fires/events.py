"""Group detections into fire events using spatiotemporal connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    date_from_unix_date,
    explode,
    lag,
    lit,
    pmod,
    shiftright,
    unix_date,
)

from emberline.detections import (
    filter_valid_dates,
    detection_aggregates,
    rollup_aggregates,
)
from emberline.functions.grid import (
    CELLS_PER_PERIOD,
    cell_id,
    cell_id_offset,
    column_of,
    extract_period,
    row_of,
)
from emberline.operators.components import connected_components
from emberline.operators.joins import LookupTable
from emberline.sources.storage import resolve_output_folder, write_parquet
from emberline.sources.tables import read_table

CELLS_PER_DEGREE = 128
GAP_DAYS = 2
EVENT_KEY = ("start_date", "origin_x", "origin_y")
# Graph edges are partitioned by blocks of 2**5 by 2**5 cells, since most fires fit within one block.
_BLOCK_BITS = 5


def cell_day_id() -> Column:
    """Return an id that encodes the grid cell and day of a detection with a valid date."""
    return cell_id(unix_date("acq_date"), CELLS_PER_DEGREE)


def explode_corners(nodes: DataFrame) -> DataFrame:
    """Explode each cell-day ``node`` into one row per cell ``corner``. Two cells touch iff they share a corner."""
    cell = pmod("node", lit(CELLS_PER_PERIOD))
    corners = (cell + cell_id_offset(dx, dy) for dx in (0, 1) for dy in (0, 1))
    return nodes.withColumn("corner", explode(array(*corners)))


def link_cell_days(nodes: DataFrame, gap_days: int) -> DataFrame:
    """Return the connected ``component`` of each distinct cell-day ``node`` that touches another within ``gap_days``.

    Linking each cell-day to the previous one at each of its corners yields the same components as linking all
    nearby pairs, but needs only four edges per node and no join. A corner has at most four rows per day.
    """
    block = F.hash(
        *(
            shiftright(get_index("corner"), _BLOCK_BITS)
            for get_index in (column_of, row_of)
        )
    )
    return connected_components(
        explode_corners(nodes)
        .withColumn("block", block)
        .repartition("block")
        .withColumn(
            "earlier",
            lag("node").over(Window.partitionBy("corner", "block").orderBy("node")),
        )
        .where(extract_period("node") - extract_period("earlier") <= gap_days)
        .selectExpr("node AS a", "earlier AS b")
    )


def event_key_columns(component_col: str) -> list[Column]:
    """Decode ``start_date``, ``origin_x`` and ``origin_y`` from an event's smallest cell-day id."""
    return [
        date_from_unix_date(extract_period(component_col)).alias("start_date"),
        column_of(component_col).alias("origin_x"),
        row_of(component_col).alias("origin_y"),
    ]


def with_events(detections: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """Filter to detections with a valid date and add an ``event`` id, which ``event_key_columns`` decodes."""
    dated_detections = filter_valid_dates(detections).withColumn("node", cell_day_id())
    event_lookup = LookupTable(
        link_cell_days(dated_detections.select("node").distinct(), gap_days)
    )
    event_id = coalesce("component", "node").alias("event")
    return event_lookup.join(dated_detections, ["node"], "left").select(
        *detections.columns, event_id
    )


def fire_events(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    gap_days: int = GAP_DAYS,
) -> DataFrame:
    """Write each dated detection with its event key and return one summary row per fire event."""
    detections = read_table(spark, tables, "detections")
    labelled = with_events(detections, gap_days).select(
        *detections.columns, *event_key_columns("event")
    )
    stored = write_parquet(
        labelled, resolve_output_folder(spark, output, "fire-events")
    )
    # Two distinct counts in one aggregation would triple the rows, so count cells and counties separately.
    cell_counts = (
        stored.select(*EVENT_KEY, cell_id(lit(0), CELLS_PER_DEGREE))
        .distinct()
        .groupBy(*EVENT_KEY)
        .count()
    )
    return (
        stored.groupBy(*EVENT_KEY, "county")
        .agg(F.max("acq_date").alias("end_date"), *detection_aggregates())
        .groupBy(*EVENT_KEY)
        .agg(
            F.max("end_date").alias("end_date"),
            count("county").cast("int").alias("counties"),
            *rollup_aggregates(),
        )
        .join(cell_counts.withColumnRenamed("count", "cells"), list(EVENT_KEY))
        .select(*EVENT_KEY, "end_date", "cells", "counties", "detections", "total_frp")
    )
