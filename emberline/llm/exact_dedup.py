"""Sort-based exact deduplication using only DataFrame functions.

Normalised texts are range-partitioned on sampled bounds. Spark's external sort makes duplicates adjacent within each
partition, and each text is compared in full with the previous one. Equality never relies on a hash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lag,
    lit,
    lpad,
    regexp_replace,
    row_number,
    rpad,
    sha2,
    spark_partition_id,
    substring,
    unhex,
    when,
    xxhash64,
)

from emberline.llm.corpus import (
    WHITESPACE_CHARACTERS,
    pack_row,
    read_documents,
    text_or_empty,
)
from emberline.session import task_count
from emberline.sources.storage import materialize

DEDUP_COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")

_SAMPLES_PER_RANGE = 40
# A range bound is a fixed-width key: text prefix, full-text hash and row hash. To limit skew, the text hash spreads
# texts with a common prefix across ranges, and the row hash acts as a salt for heavily duplicated texts.
_PREFIX_BYTES = 16
_TEXT_BYTES = _PREFIX_BYTES + 8
_RANGE_BOUND_BYTES = _TEXT_BYTES + 8


def normalised_text() -> Column:
    """Collapse each run of whitespace to one space. The pattern skips single spaces, the most common case."""
    return regexp_replace(
        text_or_empty(), rf"[{WHITESPACE_CHARACTERS}]{{2,}}|[\x09-\x0D]", " "
    )


def _hash_bytes(*values: Column | str) -> Column:
    return unhex(lpad(F.hex(xxhash64(*values)), 16, "0"))


def _with_sort_key(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    normalised = docs.select(
        "doc_id", normalised_text().cast("binary").alias("content"), *extra_cols
    )
    prefix = rpad("content", _PREFIX_BYTES, lit(b"\0"))
    return normalised.withColumn(
        "key",
        concat(
            prefix, _hash_bytes("content"), _hash_bytes("doc_id", spark_partition_id())
        ),
    )


class _RangeBounds:
    """Sampled keys that split a corpus into ranges of similar row count. They affect partitioning, never the result."""

    def __init__(self, docs: DataFrame, ranges: int):
        fraction = min(1.0, ranges * _SAMPLES_PER_RANGE / max(docs.count(), 1))
        keys = sorted(
            bytes(row.key)
            for row in _with_sort_key(docs.sample(fraction, seed=0))
            .select("key")
            .collect()
        )
        bounds = (
            sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)})
            if keys
            else []
        )
        self.count = len(bounds)
        self._packed = lit(b"".join(bounds))

    def _splitter(self, range_id: Column, length: int = _RANGE_BOUND_BYTES) -> Column:
        """Return the lower bound of range ``range_id``, or null if it has none."""
        first_byte = (range_id - 1) * _RANGE_BOUND_BYTES + 1
        return when(
            range_id.between(1, self.count),
            substring(self._packed, first_byte, lit(length)),
        )

    def range_of(self, key: Column) -> Column:
        """Find the range id by binary search: the number of bounds less than or equal to ``key``."""
        steps = array(
            *(lit(1 << bit) for bit in range(self.count.bit_length(), -1, -1))
        )
        return aggregate(
            steps,
            lit(0),
            lambda low, step: when(
                self._splitter(low + step) <= key, low + step
            ).otherwise(low),
        )

    def cut_through(self, key: Column, range_id: Column) -> Column:
        """Check whether duplicates of the text with this ``key`` may fall outside range ``range_id``."""
        text_key = substring(key, 1, _TEXT_BYTES)
        return text_key.isin(
            self._splitter(range_id, _TEXT_BYTES),
            self._splitter(range_id + 1, _TEXT_BYTES),
        )


def _assign_duplicate_runs(
    docs: DataFrame, packed_row: Column, ranges: int
) -> DataFrame:
    """Range-partition and sort the rows. ``run`` numbers each run of duplicates and ``opens`` flags its first row.

    If a run may continue in another range, its first row retains the text as ``border_text``.
    """
    bounds = _RangeBounds(docs, ranges)
    range_window = Window.partitionBy("range").orderBy(
        "content", col("doc_id").asc_nulls_last()
    )
    at_boundary = bounds.cut_through(col("key"), col("range"))
    return (
        _with_sort_key(docs, packed_row)
        .withColumn("range", bounds.range_of(col("key")))
        .repartitionById(bounds.count + 1, "range")
        .withColumn(
            "opens", ~lag("content").over(range_window).eqNullSafe(col("content"))
        )
        .select(
            "row",
            "doc_id",
            "range",
            "opens",
            count_if("opens")
            .over(range_window.rowsBetween(Window.unboundedPreceding, 0))
            .alias("run"),
            sha2("content", 256).alias("text_sha256"),
            when(col("opens") & at_boundary, col("content")).alias("border_text"),
        )
    )


def _merge_boundary_runs(runs: DataFrame, *aggregates: Column) -> DataFrame:
    """Add ``aggregates`` over runs of the same text across ranges, and flag all but the first run as ``outranked``.

    Each range has at most two boundary runs, which limits the broadcast size.
    """
    materialized = materialize(runs)
    outranked = (row_number().over(_boundary_text_window()) > 1).alias("outranked")
    boundary_runs = materialized.where(col("border_text").isNotNull()).select(
        "range", "run", outranked, *aggregates
    )
    return materialized.join(broadcast(boundary_runs), ["range", "run"], "left").fillna(
        False, ["outranked"]
    )


def _boundary_text_window() -> Window:
    return Window.partitionBy("border_text").orderBy(
        col("doc_id").asc_nulls_last(), "range"
    )


def mark_exact_duplicates(
    docs: DataFrame, columns: Sequence[str] | None = None, ranges: int | None = None
) -> DataFrame:
    """Return every row's ``columns`` (default: all) plus ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if they match after collapsing whitespace; null is treated as empty. Exactly one row per
    group is marked ``kept``, even if entire rows are duplicated: the one with the smallest id, nulls last.
    Texts are compared in full regardless of length. Empty input produces an empty result.

    Texts are shuffled once, into ``ranges`` partitions (default: the session's shuffle partition count).
    """
    packed_row = pack_row(columns or docs.columns, without=DEDUP_COLUMNS)
    run_window = Window.partitionBy("range", "run")
    runs = _assign_duplicate_runs(
        docs, packed_row, ranges or task_count(docs.sparkSession)
    ).withColumns(
        {
            "run_id": F.min("doc_id").over(run_window),
            "run_size": count("*").over(run_window),
        }
    )
    group_window = _boundary_text_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggregates = F.min("doc_id").over(group_window).alias("joint_id"), F.sum(
        "run_size"
    ).over(group_window).alias("joint_size")
    return _merge_boundary_runs(runs, *aggregates).select(
        "row.*",
        coalesce("joint_id", "run_id").alias("keep_id"),
        coalesce("joint_size", "run_size").alias("group_size"),
        (col("opens") & ~col("outranked")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` marks as ``kept``, with their original columns unchanged."""
    runs = _assign_duplicate_runs(
        docs, pack_row(docs.columns), ranges or task_count(docs.sparkSession)
    )
    return (
        _merge_boundary_runs(runs.where("opens").drop("text_sha256"))
        .where("NOT outranked")
        .select("row.*")
    )


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id of the document retained for that group."""
    return mark_exact_duplicates(read_documents(spark, tables_dir), ["doc_id"])
