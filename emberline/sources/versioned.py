"""Versioned Parquet tables that can be replaced or updated during reads and stay consistent if a job is interrupted."""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, max_by, struct, when

from emberline.sources.storage import (
    find,
    publish_text,
    qualify_path,
    read_text,
    total_bytes,
    unique_name,
)
from emberline.sources.tables import Columns, to_ddl, create_small_dataframe

# Sentinel year partitions for rows without a date and for rows that ``replace`` moved to history.
_UNDATED, _HISTORY = 0, -1
# A manifest's version is encoded as this many two-digit path segments, so that no folder has over 100 entries.
_MANIFEST_LEVELS = 5


class Part(NamedTuple):
    """A data folder with rows from one year. Unless ``overrides`` is set, it shares no keys with earlier parts."""

    folder: str
    year: int
    size: int
    overrides: bool


class Manifest(NamedTuple):
    """A version of the table and its parts, oldest first. A table that was never written is at version -1."""

    version: int
    parts: list[Part]


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as immutable Parquet folders and a manifest that lists the current ones.

    A write is committed when its manifest is published. An interrupted write therefore leaves the table unchanged,
    and writing an already committed version is a no-op, which makes replaying a streaming batch idempotent.
    Concurrent writers are not supported. Rows with the same key are resolved to the one with the greatest
    ``newest_by`` expressions, with ties going to the latest write.

    ``day`` is a SQL expression that derives a date from the key. Rows are partitioned by year and sorted by that date,
    so date-filtered reads skip other data and writes only touch the affected years.
    """

    spark: SparkSession
    path: str
    columns: Columns
    keys: Sequence[str] = ()
    newest_by: Sequence[str] = ()
    day: str = "date(NULL)"
    parts_per_year: int = 16

    def manifest(self) -> Manifest:
        path = self._last_below(f"{self.path}/manifests", _MANIFEST_LEVELS)
        version, parts = json.loads(read_text(self.spark, path)) if path else (-1, [])
        return Manifest(version, [Part(*part) for part in parts])

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to the given ``days``."""
        parts = [part for part in self.manifest().parts if part.year != _HISTORY]
        date_filter = lit(True)
        if days is not None:
            years = {day.year for day in days}
            date_filter = col("_day").isin(list(days))
            parts = [part for part in parts if part.year in years]
        oldest_by_year = {part.year: part for part in reversed(parts)}
        years_to_merge = {
            part.year
            for part in parts
            if part.overrides and part != oldest_by_year[part.year]
        }
        df = self._scan(
            [part for part in parts if part.year not in years_to_merge]
        ).where(date_filter)
        if years_to_merge:
            unmerged_df = self._scan(
                [part for part in parts if part.year in years_to_merge]
            ).where(date_filter)
            df = df.unionByName(self._winners(unmerged_df))
        return df.where("NOT _removed").select(*self.columns)

    def history(self) -> DataFrame:
        """Return the rows that matched ``taken_out`` in the last ``replace``."""
        return self._scan(
            [part for part in self.manifest().parts if part.year == _HISTORY]
        ).select(*self.columns)

    def superseded(self) -> list[str]:
        """List data folders not in the current manifest. They can be deleted when no reader or writer is using them."""
        active = {
            qualify_path(self.spark, f"{self.path}/{part.folder}")
            for part in self.manifest().parts
        }
        return [
            entry.path
            for entry in find(self.spark, self.path, "/parts/*/_year=*")
            if entry.path not in active
        ]

    def replace(
        self, df: DataFrame, version: int | None = None, taken_out: Column | None = None
    ) -> bool:
        """Overwrite the table with ``df``, routing ``taken_out`` rows to history. Returns whether the version was new."""
        return self._commit(df, version, taken_out, keep=False, overrides=False)

    def append(self, df: DataFrame, version: int | None = None) -> bool:
        """Append ``df``, whose keys must not already be in the table. Returns whether the version was new."""
        return self._commit(df, version, None, keep=True, overrides=False)

    def upsert(
        self, df: DataFrame, version: int | None = None, removed: Column | None = None
    ) -> bool:
        """Upsert ``df`` (one row per key), deleting rows that match ``removed``. Returns whether the version was new."""
        return self._commit(df, version, removed, keep=True, overrides=True)

    def _commit(
        self,
        df: DataFrame,
        version: int | None,
        removed: Column | None,
        keep: bool,
        overrides: bool,
    ) -> bool:
        current = self.manifest()
        version = current.version + 1 if version is None else version
        if version <= current.version:
            return False
        removed = lit(False) if removed is None else removed
        year = greatest(F.year("_day"), lit(_UNDATED))
        metadata = (
            expr(self.day).alias("_day"),
            lit(version).cast("long").alias("_version"),
            removed.alias("_removed"),
        )
        output_df = df.select(*self.columns, *metadata)
        new_parts = self._write(
            output_df,
            year if keep else when(col("_removed"), _HISTORY).otherwise(year),
            overrides,
        )
        parts = reduce(
            self._compacted,
            (part.year for part in new_parts),
            [*(current.parts if keep else []), *new_parts],
        )

        digits = f"{version:0{2 * _MANIFEST_LEVELS}d}"
        version_path = "/".join(digits[i : i + 2] for i in range(0, len(digits), 2))
        publish_text(
            self.spark,
            f"{self.path}/manifests/{version_path}",
            json.dumps([version, parts]),
        )
        return True

    def _compacted(self, parts: list[Part], year: int) -> list[Part]:
        """If a year has too many parts, compact the newest two, plus older ones no larger than the running total."""
        year_parts = [part for part in parts if part.year == year]
        if len(year_parts) <= self.parts_per_year:
            return parts
        to_compact = [year_parts.pop(), year_parts.pop()]
        while year_parts and year_parts[-1].size <= sum(
            part.size for part in to_compact
        ):
            to_compact.append(year_parts.pop())
        df = self._scan(to_compact)
        overrides = any(part.overrides for part in to_compact)
        new_parts = self._write(
            self._winners(df) if overrides else df, lit(year), overrides
        )
        return [*(part for part in parts if part not in to_compact), *new_parts]

    def _write(self, df: DataFrame, year: Column, overrides: bool) -> list[Part]:
        folder = f"parts/{unique_name('rows')}"
        sorted_df = df.withColumn("_year", year).sortWithinPartitions("_year", "_day")
        sorted_df.write.parquet(f"{self.path}/{folder}", partitionBy="_year")
        year_paths = {
            int(e.path.rpartition("=")[2]): e.path
            for e in find(self.spark, f"{self.path}/{folder}", "/_year=*")
        }
        return [
            Part(f"{folder}/_year={y}", y, total_bytes(self.spark, path), overrides)
            for y, path in year_paths.items()
        ]

    def _scan(self, parts: list[Part]) -> DataFrame:
        schema = f"{to_ddl(self.columns)}, _day date, _version bigint, _removed boolean"
        folders = [f"{self.path}/{part.folder}" for part in parts]
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if parts
            else create_small_dataframe(self.spark, [], schema)
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        values = struct(*(name for name in df.columns if name not in self.keys))
        latest = max_by(values, struct(*map(expr, self.newest_by), "_version")).alias(
            "_newest"
        )
        return df.groupBy(*self.keys).agg(latest).select(*self.keys, "_newest.*")

    def _last_below(self, folder: str, depth: int) -> str | None:
        """Return the highest-numbered path ``depth`` levels down, skipping empty folders left by interrupted writes."""
        if not depth:
            return folder
        paths = (
            self._last_below(entry.path, depth - 1)
            for entry in reversed(find(self.spark, folder, "/[0-9][0-9]"))
        )
        return next(filter(None, paths), None)
