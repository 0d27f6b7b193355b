"""Streaming jobs on the raw feed.

Lateness is determined per row, from the number of days between acquisition and arrival. These jobs keep no streaming
state, so no watermark can drop a row. Instead, each micro-batch reads only the dates of its on-time rows from the
job's stored table. When files arrive in order, these are the few dates within the allowed lateness, and older data is
never reread; an out-of-order file only causes its own dates to be read again.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    every,
    explode,
    floor,
    lit,
    sequence,
    struct,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from emberline.detections import aggregate_detections, rollup_aggregates
from emberline.fires.events import CELLS_PER_DEGREE
from emberline.functions.dates import (
    SECONDS_PER_DAY,
    minute_of_day,
    utc_instant,
    valid_date,
)
from emberline.functions.grid import cell_columns
from emberline.functions.values import try_cast_double
from emberline.operators.containment import RegionIndex
from emberline.operators.joins import LookupTable
from emberline.plans.prepare import prepare
from emberline.quality.feed import LATEST_DAYS, TIMELY_DAYS, delay_days, is_on_earth
from emberline.sources.boundaries import read_counties
from emberline.sources.storage import materialize, materialize_measuring
from emberline.sources.tables import DETECTION_KEY, DETECTIONS, TABLES
from emberline.sources.versioned import VersionedTable
from emberline.streaming.job import CountyStreamJob, StreamJob, store_batches

SET_ASIDE = "set_aside"

_CELL = ["cell_x", "cell_y"]


def is_timely(max_delay_days: int) -> Column:
    """Check that a raw row has a valid date and arrived 0 to ``max_delay_days`` days after it. Never null."""
    return coalesce(delay_days().between(0, max_delay_days), lit(False))


def _read_date_window(
    table: VersionedTable, batch_df: DataFrame, margin_days: int = 0
) -> DataFrame:
    """Read the table's rows for the dates in ``batch_df``, plus ``margin_days`` on either side."""
    days = [day for day, in batch_df.selectExpr(table.day).distinct().collect()]
    return table.read(
        {
            day + timedelta(offset)
            for day in days
            for offset in range(-margin_days, margin_days + 1)
        }
    )


def _utc_day_sql(timestamp_col: str) -> str:
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / {SECONDS_PER_DAY})))"


class PreparedDetections(CountyStreamJob):
    """Clean and county-tag detections as they arrive, appending each to the prepared table exactly once."""

    source = "raw_detections"

    def writers(self, stream_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        index = RegionIndex(
            read_counties(self.spark, self.counties, "geoid", "geometry")
        )
        return {
            "prepared": self.append_to(
                prepare(stream_df, index, "delivery_id"), "prepared"
            )
        }

    def result(self) -> DataFrame:
        return self.appended("prepared", {**DETECTIONS, "delivery_id": "bigint"})


@dataclass(frozen=True, kw_only=True)
class CountyDailyIntensity(CountyStreamJob):
    """Maintain daily totals per county, quarantining rows outside the allowed lateness (a week by default)."""

    source = "raw_detections"
    max_delay_days: int = TIMELY_DAYS

    @property
    def table(self) -> VersionedTable:
        columns = {
            "geoid": "string",
            "acq_date": "date",
            "detections": "bigint",
            "total_frp": "double",
        }
        return VersionedTable(
            self.spark,
            f"{self.output}/daily",
            columns,
            ("geoid", "acq_date"),
            day="acq_date",
        )

    def writers(self, stream_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        index = RegionIndex(
            read_counties(self.spark, self.counties, "geoid", "geometry")
        )

        def upsert_totals(batch_df: DataFrame, batch_id: int) -> bool:
            tagged_df = prepare(batch_df, index).withColumn(
                "acq_date", col("acq_date").cast("date")
            )
            totals_df = aggregate_detections(
                tagged_df, col("county").alias("geoid"), "acq_date"
            )
            if self.table.manifest().parts:
                totals_df = materialize(totals_df)
                existing_df = _read_date_window(self.table, totals_df).join(
                    totals_df, list(self.table.keys), "left_semi"
                )
                totals_df = (
                    totals_df.unionByName(existing_df)
                    .groupBy(*self.table.keys)
                    .agg(*rollup_aggregates())
                )
            return self.table.upsert(totals_df, batch_id)

        return {
            "daily": store_batches(
                stream_df.where(is_timely(self.max_delay_days)), "append", upsert_totals
            ),
            SET_ASIDE: self.append_to(
                stream_df.where(~is_timely(self.max_delay_days)), SET_ASIDE
            ),
        }

    def result(self) -> DataFrame:
        return self.table.read()


@dataclass(frozen=True, kw_only=True)
class DistinctDetections(StreamJob):
    """Deduplicate detections, writing each in the first batch that contains it and dropping later duplicates.

    If an out-of-order file contains a duplicate with an earlier ``received_at``, it replaces the stored row.
    """

    source = "raw_detections"
    max_delay_days: int = LATEST_DAYS

    @property
    def table(self) -> VersionedTable:
        keys = (*DETECTION_KEY, "satellite")
        columns = {
            name: TABLES[self.source][name] for name in (*keys, "received_at", "frp")
        }
        path = f"{self.output}/distinct"
        earliest_first = ["-unix_micros(received_at)"]
        return VersionedTable(
            self.spark,
            path,
            columns,
            keys,
            newest_by=earliest_first,
            day="date(acq_date)",
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> bool:
        # Wrap the join key in a struct to make the join null-safe.
        join_key = struct(*self.table.keys).alias("key")
        earliest = F.min(struct("received_at", "frp")).alias("earliest")
        deduped_df = (
            batch_df.groupBy(*self.table.keys)
            .agg(earliest)
            .select(*self.table.keys, "earliest.*")
        )
        if not self.table.manifest().parts:
            return self.table.append(deduped_df, batch_id)

        deduped_df = materialize(deduped_df).withColumn("key", join_key)
        existing_df = _read_date_window(self.table, deduped_df).select(
            join_key, col("received_at").alias("stored_at")
        )
        matched_df = LookupTable(deduped_df.select("key")).join(
            existing_df, ["key"], "left_semi"
        )
        changes_df, metrics = materialize_measuring(
            deduped_df.join(matched_df, "key", "left")
            .where("stored_at IS NULL OR received_at < stored_at")
            .drop("key"),
            corrections=count("stored_at"),
        )
        return (
            self.table.upsert(changes_df, batch_id)
            if metrics["corrections"]
            else self.table.append(changes_df, batch_id)
        )

    def writers(self, stream_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {
            "distinct": store_batches(
                stream_df.where(is_timely(self.max_delay_days)), "append", self._add
            ),
            SET_ASIDE: self.append_to(
                stream_df.where(~is_timely(self.max_delay_days)), SET_ASIDE
            ),
        }

    def result(self) -> DataFrame:
        return self.table.read()


@dataclass(frozen=True, kw_only=True)
class ConfirmedCells(StreamJob):
    """Confirm fires by finding grid cells that both satellites detected close in time (within an hour by default).

    Each batch is first deduplicated by satellite, cell and minute. The join key includes a time bucket of a few hours,
    so that sightings of a continuously active cell are only compared with those from around the same time.
    """

    source = "raw_detections"
    satellite_a: str = "KA"
    satellite_b: str = "KB"
    max_delay_days: int = TIMELY_DAYS
    within_minutes: int = 60

    @property
    def sightings(self) -> VersionedTable:
        columns = {
            "cell_x": "int",
            "cell_y": "int",
            "seen": "timestamp",
            "satellite": "string",
        }
        return VersionedTable(
            self.spark, f"{self.output}/sightings", columns, day=_utc_day_sql("seen")
        )

    @property
    def table(self) -> VersionedTable:
        columns = {
            "cell_x": "int",
            "cell_y": "int",
            "seen_a": "timestamp",
            "seen_b": "timestamp",
        }
        return VersionedTable(
            self.spark, f"{self.output}/confirmed", columns, day=_utc_day_sql("seen_a")
        )

    def _period(self, offset_minutes: int) -> Column:
        return floor(
            (unix_seconds("seen") / 60 + offset_minutes)
            / max(4 * self.within_minutes, 1)
        )

    def _matches(self, sightings_df: DataFrame) -> DataFrame:
        """Return matching pairs of sightings from the two satellites where at least one has ``is_new`` set."""

        def build_join_side(
            suffix: str, satellite: str, time_bucket: Column
        ) -> DataFrame:
            satellite_df = sightings_df.where(col("satellite") == satellite).withColumn(
                "period", time_bucket
            )
            return satellite_df.selectExpr(
                *_CELL, "period", f"seen AS seen_{suffix}", f"is_new AS new_{suffix}"
            )

        candidate_buckets = explode(
            sequence(
                self._period(-self.within_minutes), self._period(self.within_minutes)
            )
        )
        return (
            build_join_side("a", self.satellite_a, self._period(0))
            .join(
                build_join_side("b", self.satellite_b, candidate_buckets),
                [*_CELL, "period"],
            )
            .where(
                F.abs(unix_seconds("seen_a") - unix_seconds("seen_b"))
                <= 60 * self.within_minutes
            )
            .where("new_a OR new_b")
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> bool:
        sightings_df = materialize(batch_df.distinct()).withColumn("is_new", lit(True))
        if self.sightings.manifest().parts:
            existing_df = _read_date_window(
                self.sightings,
                sightings_df,
                margin_days=self.within_minutes // (24 * 60) + 1,
            )
            candidates_df = LookupTable(sightings_df.select(*_CELL).distinct()).join(
                existing_df, _CELL, "left_semi"
            )
            combined_df = sightings_df.unionByName(
                candidates_df.withColumn("is_new", lit(False))
            )
            sightings_df = materialize(
                combined_df.groupBy(*batch_df.columns).agg(
                    every("is_new").alias("is_new")
                )
            )
        # Write the sightings last, so that they still count as new on replay if the job stops between the two writes.
        self.table.append(self._matches(sightings_df), batch_id)
        return self.sightings.append(sightings_df.where("is_new"), batch_id)

    def writers(self, stream_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        event_time = utc_instant(valid_date("acq_date"), minute_of_day("acq_time"))
        sightings_df = (
            stream_df.where(
                is_timely(self.max_delay_days)
                & col("satellite").isin(self.satellite_a, self.satellite_b)
            )
            .select(
                *(try_cast_double(axis).alias(axis) for axis in "xy"),
                event_time.alias("seen"),
                "satellite",
            )
            .where(is_on_earth(col("x"), col("y")) & col("seen").isNotNull())
            .select(*cell_columns(CELLS_PER_DEGREE), "seen", "satellite")
        )
        return {"confirmed": store_batches(sightings_df, "append", self._add)}

    def result(self) -> DataFrame:
        return self.table.read()


def stream_prepare_detections(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Stream the raw table's new files into the prepared table at ``output``."""
    return PreparedDetections.catch_up(spark, tables, output)


def stream_county_daily_intensity(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Stream the raw table's new files into the daily county totals at ``output``."""
    return CountyDailyIntensity.catch_up(spark, tables, output)


def stream_distinct_detections(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Stream the raw table's new files into the deduplicated detections table at ``output``."""
    return DistinctDetections.catch_up(spark, tables, output)


def stream_confirmed_cells(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Stream the raw table's new files into the table of cells confirmed by both satellites at ``output``."""
    return ConfirmedCells.catch_up(spark, tables, output)
