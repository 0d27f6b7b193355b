"""Apply reprocessing corrections to the archive and its derived totals."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    trunc,
    when,
)

from emberline.detections import filter_valid_dates, aggregate_detections
from emberline.functions.dates import year_month
from emberline.functions.values import finite_sum
from emberline.operators.joins import LookupTable
from emberline.sources.storage import materialize_measuring, resolve_output_folder
from emberline.sources.tables import DETECTION_KEY, DETECTIONS, read_table
from emberline.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

UPSERT, RETRACT = "upsert", "retract"
# Sort columns that determine a detection's latest revision.
REVISION_ORDER = ("issued_at", "revision_id")
TOTALS_KEY = ("county", "year_month")


class MergeCounts(NamedTuple):
    """Counts of detection keys affected by a merge."""

    inserted: int
    updated: int
    deleted: int


def _with_detection_key(df: DataFrame) -> DataFrame:
    """Add the detection key as a struct column, which makes joins on it null-safe."""
    return df.withColumn("_key", struct(*DETECTION_KEY))


def _is_upsert() -> Column:
    return col("op") == UPSERT


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest upsert or retraction for each detection. Other operations are ignored."""
    payload = struct(*(name for name in revisions.columns if name not in DETECTION_KEY))
    return (
        revisions.where(col("op").isin(UPSERT, RETRACT))
        .groupBy(*DETECTION_KEY)
        .agg(max_by(payload, struct(*REVISION_ORDER)).alias("winner"))
        .select(*DETECTION_KEY, "winner.*")
    )


class RevisionMerge:
    """Merge revisions into an archive. The archive is shuffled only if there are too many revision keys to broadcast."""

    def __init__(self, revisions: DataFrame):
        self._winners, metrics = materialize_measuring(
            get_latest_revisions(revisions), upserts=count_if(_is_upsert())
        )
        self._upserts = metrics["upserts"]
        self._keys = LookupTable(
            _with_detection_key(self._winners).select(
                "_key", _is_upsert().alias("_is_upsert")
            )
        )

    def marked(self, archive: DataFrame) -> DataFrame:
        """Union the archive with the latest upserts, adding ``_revised`` and ``_replaced`` flags to each row."""
        joined = self._keys.join(_with_detection_key(archive), ["_key"], "left")
        is_revised = col("_is_upsert").isNotNull()
        existing = joined.select(
            *archive.columns,
            is_revised.alias("_revised"),
            is_revised.alias("_replaced"),
        )
        return existing.union(
            self._winners.where(_is_upsert()).select(
                *archive.columns, lit(True), lit(False)
            )
        )

    def apply(self, archive: DataFrame) -> DataFrame:
        """Drop archive rows with revised keys and add the latest upserts, preserving the archive's columns."""
        return self.marked(archive).where("NOT _replaced").select(*archive.columns)

    def counts(self, replaced: DataFrame) -> MergeCounts:
        """Count inserted, updated and deleted keys, given the full archive or just its ``replaced`` rows."""
        matched_keys = self._keys.join(
            _with_detection_key(replaced).select("_key").distinct(), ["_key"]
        )
        updated, deleted = matched_keys.agg(
            count_if("_is_upsert"), count_if(~col("_is_upsert"))
        ).first()
        return MergeCounts(self._upserts - updated, updated, deleted)


def merge_detection_revisions(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Merge the revisions into the archive and write the result as a new version of the table at ``output``.

    The archive is joined only once: replaced rows are saved as table history, which is then used for the merge counts.
    """
    archive = read_table(spark, tables, "detections")
    merge = RevisionMerge(read_table(spark, tables, "detection_revisions"))
    merged = VersionedTable(
        spark, resolve_output_folder(spark, output, "merged-archive"), DETECTIONS
    )
    merged.replace(merge.marked(archive), taken_out=col("_replaced"))
    log.info(
        "Inserted %d keys, updated %d and deleted %d", *merge.counts(merged.history())
    )
    return merged.read()


def get_totals_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned table of county-month totals at ``path``."""
    schema = {
        "county": "string",
        "year_month": "string",
        "detections": "bigint",
        "total_frp": "double",
    }
    return VersionedTable(spark, path, schema, TOTALS_KEY)


def _with_month(detections: DataFrame) -> DataFrame:
    return (
        filter_valid_dates(detections)
        .where(col("county").isNotNull())
        .withColumn("month", trunc("acq_date", "month"))
    )


def _format_year_month(df: DataFrame) -> DataFrame:
    return df.withColumn("year_month", year_month("month")).drop("month")


def compute_monthly_totals(detections: DataFrame) -> DataFrame:
    """Compute county-month totals from the full set of detections."""
    return _format_year_month(
        aggregate_detections(_with_month(detections), "county", "month")
    )


def _build_month_filter(months: Sequence[str]) -> Column:
    """Build an ``acq_date`` predicate for the sorted ``months`` that can be pushed down to the Parquet scan."""
    if len(months) == 1:
        return col("acq_date").between(f"{months[0]}-01", f"{months[0]}-31")
    earlier = months[: len(months) // 2]
    later = months[len(months) // 2 :]
    return ((col("acq_date") < later[0]) & _build_month_filter(earlier)) | (
        (col("acq_date") > later[0]) & _build_month_filter(later)
    )


def refresh_totals(
    totals: VersionedTable, archive: DataFrame, revisions: DataFrame, new: DataFrame
) -> int:
    """Recompute the affected totals in the months covered by the ``new`` revisions, and return their count.

    ``revisions`` is the full revision history and ``archive`` is the unrevised table. The archive is joined once, and only
    the affected months are read. Totals are recomputed rather than adjusted by deltas, so the refresh is idempotent.
    """
    months = sorted(
        month
        for month, in filter_valid_dates(new)
        .select(year_month("acq_date"))
        .distinct()
        .collect()
    )
    if not months:
        return 0
    month_filter = _build_month_filter(months)
    revisions = revisions.where(month_filter)
    archive = archive.where(month_filter).select(*DETECTION_KEY, "frp", "county")
    # Include superseded upserts, as an earlier refresh may have counted them under a different county.
    all_upserts = revisions.where(_is_upsert()).select(
        *archive.columns, lit(True), lit(True)
    )
    is_current = ~col("_replaced")
    recomputed = (
        _with_month(RevisionMerge(revisions).marked(archive).union(all_upserts))
        .groupBy("county", "month")
        .agg(
            count_if(is_current).alias("detections"),
            finite_sum(when(is_current, col("frp"))).alias("total_frp"),
            bool_or("_revised").alias("touched"),
        )
    )
    changes, metrics = materialize_measuring(
        _format_year_month(recomputed.where("touched")), count=count("*")
    )
    totals.upsert(changes, removed=col("detections") == 0)
    log.info("Refreshed %d county-month totals", metrics["count"])
    return metrics["count"]


def refresh_monthly_totals(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Apply pending revisions to the county-month totals at ``output``, creating the table if needed."""
    archive = read_table(spark, tables, "detections")
    revisions = read_table(spark, tables, "detection_revisions")
    output = resolve_output_folder(spark, output, "monthly-totals")
    totals = get_totals_table(spark, output)
    applied = VersionedTable(spark, f"{output}/applied", {"revision_id": "bigint"})
    if totals.manifest().version < 0:
        totals.replace(compute_monthly_totals(archive))
    pending_revisions = revisions.join(applied.read(), "revision_id", "left_anti")
    # Mark revisions as applied last, so they are retried if the refresh is interrupted.
    if refresh_totals(totals, archive, revisions, pending_revisions):
        applied.append(pending_revisions)
    return totals.read()
