"""Streaming jobs for tagged detections and revisions, which may arrive out of order and arbitrarily late.

Late rows are never dropped, so there is no watermark. The finest state granularity is county and day, so state
size grows with the date range rather than with the number of detections.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    row_number,
    session_window,
    size,
    year,
)
from pyspark.sql.streaming import DataStreamWriter

from emberline.archive.revisions import REVISION_ORDER, UPSERT, get_latest_revisions
from emberline.detections import (
    filter_valid_dates,
    filter_valid_measurements,
    detection_aggregates,
)
from emberline.functions.dates import utc_instant
from emberline.functions.values import round_for_comparison
from emberline.operators.joins import LookupTable
from emberline.plans.monthly import DEFAULT_STATE
from emberline.sources.boundaries import read_counties
from emberline.sources.storage import materialize
from emberline.sources.tables import DETECTION_KEY, TABLES
from emberline.sources.versioned import VersionedTable
from emberline.streaming.job import CountyStreamJob, StreamJob, store_batches


@dataclass(frozen=True, kw_only=True)
class CountyRanking(CountyStreamJob):
    """Publish a state's top county names by total FRP for each year after every micro-batch."""

    source = "detections"
    state: str = DEFAULT_STATE
    places: int = 10

    @property
    def table(self) -> VersionedTable:
        columns = {
            "year": "int",
            "place": "int",
            "county_name": "string",
            "total_frp": "double",
        }
        return VersionedTable(self.spark, f"{self.output}/ranking", columns)

    def writers(self, stream_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        def publish_ranking(totals_df: DataFrame, batch_id: int) -> bool:
            rank_window = Window.partitionBy("year").orderBy(
                round_for_comparison("total_frp").desc(), "county_name"
            )
            ranked_df = totals_df.withColumn("place", row_number().over(rank_window))
            return self.table.replace(
                ranked_df.where(col("place") <= self.places), version=batch_id
            )

        counties_df = read_counties(
            self.spark, self.counties, "geoid", "name", "statefp"
        )
        names_df = counties_df.where(col("statefp") == self.state).selectExpr(
            "geoid AS county", "name AS county_name"
        )
        totals_df = (
            LookupTable(names_df)
            .join(filter_valid_measurements(stream_df), ["county"])
            .groupBy(year("acq_date").alias("year"), "county_name")
            .agg(F.sum("frp").alias("total_frp"))
        )
        return {"ranking": store_batches(totals_df, "complete", publish_ranking)}

    def result(self) -> DataFrame:
        return self.table.read()


@dataclass(frozen=True, kw_only=True)
class BurningEpisodes(StreamJob):
    """Track each county's continuous fire episodes as session windows, which late rows may extend or merge."""

    source = "detections"
    gap_days: int = 2

    @property
    def table(self) -> VersionedTable:
        columns = {
            "county": "string",
            "start_date": "date",
            "end_date": "date",
            "active_days": "int",
            "detections": "bigint",
            "total_frp": "double",
        }
        return VersionedTable(self.spark, f"{self.output}/episodes", columns)

    def writers(self, stream_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        episodes_df = (
            filter_valid_dates(stream_df)
            .withColumn("day", utc_instant("acq_date"))
            .groupBy("county", session_window("day", f"{self.gap_days} days 1 hour"))
            .agg(
                F.min("acq_date").alias("start_date"),
                F.max("acq_date").alias("end_date"),
                size(collect_set("acq_date")).alias("active_days"),
                *detection_aggregates(),
            )
        )
        return {"episodes": store_batches(episodes_df, "complete", self.table.replace)}

    def result(self) -> DataFrame:
        return self.table.read()


@dataclass(frozen=True, kw_only=True)
class IntensityAlerts(StreamJob):
    """Emit an alert in the micro-batch in which a county's year-to-date FRP reaches a threshold.

    Alerts are recomputed from the daily totals for every county and year in the batch. Totals never decrease,
    so a late row can move an alert to an earlier date but never retract it.
    """

    source = "detections"
    thresholds: tuple[int, ...] = (100, 1_000, 10_000, 100_000)

    @property
    def daily(self) -> VersionedTable:
        columns = {
            "county": "string",
            "year": "int",
            "acq_date": "date",
            "total_frp": "double",
        }
        return VersionedTable(
            self.spark, f"{self.output}/daily", columns, ("county", "year", "acq_date")
        )

    @property
    def alerts(self) -> VersionedTable:
        key_columns = {"county": "string", "year": "int", "threshold": "int"}
        columns = {**key_columns, "reached_on": "date", "running_total": "double"}
        return VersionedTable(
            self.spark, f"{self.output}/alerts", columns, tuple(key_columns)
        )

    def _update(self, updates_df: DataFrame, batch_id: int) -> bool:
        updates_df = materialize(updates_df)
        self.daily.upsert(updates_df, version=batch_id)
        ytd_window = Window.partitionBy("county", "year").orderBy("acq_date")
        alerts_df = (
            self.daily.read()
            .join(
                updates_df.select("county", "year").distinct(),
                ["county", "year"],
                "left_semi",
            )
            .withColumn("running_total", F.sum("total_frp").over(ytd_window))
            .withColumn("threshold", explode(lit(list(self.thresholds))))
            .where(round_for_comparison("running_total") >= col("threshold"))
            .groupBy("county", "year", "threshold")
            .agg(
                F.min("acq_date").alias("reached_on"),
                F.min("running_total").alias("running_total"),
            )
        )
        return self.alerts.upsert(alerts_df, version=batch_id)

    def writers(self, stream_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        daily_totals_df = (
            filter_valid_measurements(stream_df)
            .where(col("frp") >= 0)
            .groupBy("county", year("acq_date").alias("year"), "acq_date")
            .agg(F.sum("frp").alias("total_frp"))
        )
        return {"alerts": store_batches(daily_totals_df, "update", self._update)}

    def result(self) -> DataFrame:
        return self.alerts.read()


class LatestRevisions(StreamJob):
    """Maintain each detection's latest revision from a stream with duplicate and out-of-order records.

    The table orders each key's rows by issue order rather than arrival order, and stores retractions as tombstones.
    A batch therefore needs neither streaming state nor a table read: it just upserts its own latest revisions.
    """

    source = "detection_revisions"

    @property
    def table(self) -> VersionedTable:
        path = f"{self.output}/revisions"
        date_expr = "try_cast(acq_date AS date)"
        return VersionedTable(
            self.spark,
            path,
            TABLES[self.source],
            DETECTION_KEY,
            REVISION_ORDER,
            date_expr,
        )

    def writers(self, stream_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        def upsert_batch(revisions_df: DataFrame, batch_id: int) -> bool:
            return self.table.upsert(
                get_latest_revisions(revisions_df), version=batch_id
            )

        return {"revisions": store_batches(stream_df, "append", upsert_batch)}

    def result(self) -> DataFrame:
        current_df = self.table.read().where(col("op") == UPSERT)
        return current_df.select(
            *DETECTION_KEY, "revision_id", "issued_at", "frp", "county"
        )


def stream_county_ranking(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Stream the archive's new files into the yearly county ranking at ``output``."""
    return CountyRanking.catch_up(spark, tables, output)


def stream_burning_episodes(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Stream the archive's new files into the burning episodes table at ``output``."""
    return BurningEpisodes.catch_up(spark, tables, output)


def stream_intensity_alerts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Stream the archive's new files into the intensity alerts table at ``output``."""
    return IntensityAlerts.catch_up(spark, tables, output)


def stream_latest_revisions(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Stream new revision files and upsert each detection's latest revision into the table at ``output``."""
    return LatestRevisions.catch_up(spark, tables, output)
