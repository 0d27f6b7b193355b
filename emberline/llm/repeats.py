"""Exact substring deduplication across a corpus by merging Burrows-Wheeler transforms (BWTs).

A single BWT of the whole corpus would need one cluster-wide pass per byte of the window. Instead, Spark splits the
texts into segments by anchor and shuffles segments with the same anchor to the same task. A segment with a unique
anchor cannot contain a repeat and is skipped. Each task builds one BWT per shard, merges them and derives the
repeated ranges from the common prefixes. Hashes are used only for routing; matches are determined by the bytes.

With words as symbols, the same merge finds repeated passages that are below the byte threshold for removal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    exists,
    expr,
    inline,
    lit,
    make_valid_utf8,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from emberline.functions.arrays import expand_runs, run_offsets
from emberline.llm import anchors
from emberline.llm.bwt import SEPARATOR, find_repeat_starts
from emberline.llm.corpus import pack_row, document_key, read_documents, text_or_empty
from emberline.llm.texts import (
    Spans,
    TextBlock,
    block_ranges,
    factorize_values,
    per_text,
)
from emberline.operators.joins import LookupTable
from emberline.session import task_count
from emberline.sources.storage import materialize

REPEAT_COLUMNS = ("n_bytes", "removed", "kept_bytes")

_MERGE_BYTES = 1 << 20
_SHARD_BYTES = 1 << 16


class _RepeatWindow(NamedTuple):
    """The minimum length of a repeat, in bytes or words."""

    length: int
    in_words: bool = False

    @property
    def anchor_lengths(self) -> list[int]:
        return [
            *sorted(
                {max(self.length // 6, 1), self.length - self.length // 8, self.length}
            ),
            self.length,
        ]

    def segments(self, texts: TextBlock, anchor_length: int) -> pa.Array:
        return (anchors.word_segments if self.in_words else anchors.segments)(
            texts, self.length, anchor_length
        )

    def symbols(self, texts: TextBlock) -> tuple[TextBlock, Spans | None]:
        """Encode the texts as symbols for the BWT merge. In word mode, also return the word spans."""
        if self.in_words:
            return anchors.EncodedWords.of(texts)[:2]
        symbols = texts.data + np.uint8(1)
        symbols[texts.bounds[1:] - 1] = SEPARATOR
        return texts._replace(data=symbols), None


def _rebatch_by_fingerprint(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch fingerprint-sorted segments to about ``_MERGE_BYTES``, keeping equal fingerprints in the same batch."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for row_slice in block_ranges(batch["content"], _MERGE_BYTES):
            block = pa.concat_batches([*pending, batch[row_slice]])
            last_group_start = pc.index(
                block["fingerprint"], block["fingerprint"][-1]
            ).as_py()
            pending = [block[last_group_start:]]
            if last_group_start:
                yield block[:last_group_start]
    yield from pending


def _find_segment_repeats(
    segments: pa.RecordBatch, window: _RepeatWindow
) -> pa.RecordBatch:
    """Return the source-text byte ranges covered by repeated windows. Segments are deduplicated before the merge."""
    codes, uniques = factorize_values(segments["content"])
    # Round-robin assignment puts similar strings in different shards, which avoids long ties in the suffix sort.
    num_shards = min(len(uniques), max(2, uniques.nbytes // _SHARD_BYTES))
    shard_ids = np.arange(len(uniques)) % num_shards
    shard_order = np.argsort(shard_ids, kind="stable")
    encoded, word_spans = window.symbols(
        TextBlock.from_arrow(uniques.take(shard_order))
    )
    codes = np.argsort(shard_order)[codes]
    shards = np.split(
        encoded.data, encoded.bounds[np.cumsum(np.bincount(shard_ids))[:-1]]
    )
    runs = Spans.where(
        find_repeat_starts(
            shards, np.bincount(codes, segments["copies"].to_numpy()), window.length
        )
    )

    run_counts = runs.counts(encoded.bounds)
    row, position = expand_runs(run_counts[codes])
    run_indices = run_offsets(run_counts)[codes[row]] + position
    first = runs.start[run_indices]
    end = runs.stop[run_indices] + window.length - 1
    start, stop = segments["start"].to_numpy()[row] + anchors.to_byte_ranges(
        encoded.bounds[codes[row]], first, end, word_spans
    )
    return pa.record_batch(
        {
            "key": segments["key"].take(row),
            "start": np.int32(start),
            "stop": np.int32(stop),
        }
    )


def _merged_in_tasks(segments: DataFrame, window: _RepeatWindow) -> DataFrame:
    def find_partition_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _find_segment_repeats(group, window)
            for group in _rebatch_by_fingerprint(batches)
        )

    partitioned = segments.repartition(
        task_count(segments.sparkSession), "fingerprint"
    ).sortWithinPartitions("fingerprint")
    return partitioned.mapInArrow(
        find_partition_repeats, segments.select("key", "start", "stop").schema
    )


def _with_known_flag(segment: Column) -> Column:
    is_known = exists(
        "removed",
        lambda span: (span["start"] <= segment["start"])
        & (segment["stop"] <= span["stop"]),
    )
    return segment.withField("known", is_known.eqNullSafe(True))


def _find_repeated_ranges(
    texts: DataFrame,
    window: _RepeatWindow,
    anchor_lengths: Sequence[int],
    group_limit: int,
    known: LookupTable | None = None,
) -> DataFrame:
    """Find runs of repeated windows (``key``, ``start``, ``stop``) in ``texts`` (``key``, ``content``, ``copies``).

    To handle skew, segments whose anchor is too frequent for one task are deduplicated and processed recursively with
    longer anchors. The last two anchor lengths equal the window length: after deduplication, fewer than ``window``
    segments can share such an anchor.

    An anchor is skipped if all its segments lie within ``known`` ranges (``removed``), since it cannot extend them.
    """
    anchor_length, *remaining_lengths = anchor_lengths
    segments_col = per_text(
        lambda block: window.segments(block, anchor_length),
        anchors.SEGMENTS_SCHEMA,
        "content",
    )
    segmented = texts.select("key", "copies", segments_col.alias("cut"))
    has_unknown = lit(True)
    if known is not None:
        segmented = known.join(segmented, ["key"], "left", keys_from=texts).withColumn(
            "cut", transform("cut", _with_known_flag)
        )
        has_unknown = ~bool_and("known")
    metadata = materialize(segmented.select("key", "copies", inline("cut")))
    anchor_stats = metadata.groupBy("fingerprint").agg(
        (((F.sum("copies") > 1) | bool_or("recurs")) & has_unknown).alias("shared"),
        ((count("*") > group_limit) & lit(bool(remaining_lengths))).alias("crowded"),
    )
    shared_anchors = LookupTable(
        anchor_stats.where("shared").drop("shared"), crowded=count_if("crowded")
    )

    span = struct("start", "stop", "fingerprint", "crowded")
    candidates = (
        shared_anchors.join(metadata, ["fingerprint"])
        .groupBy("key")
        .agg(collect_set(span).alias("wanted"))
    )
    segments = (
        LookupTable(candidates)
        .join(texts, ["key"])
        .select("key", "copies", "content", inline("wanted"))
        .withColumn("content", expr("substring(content, start + 1, stop - start)"))
    )
    if not shared_anchors.measures["crowded"]:
        return _merged_in_tasks(segments, window)

    segments = materialize(segments)
    skewed = (
        segments.where("crowded")
        .withColumnsRenamed({"key": "owner", "start": "shift"})
        .drop("stop")
    )
    skewed = skewed.withColumn("key", unhex(sha2("content", 256)))
    deduplicated = materialize(
        skewed.groupBy("key", "content").agg(F.sum("copies").alias("copies"))
    )
    # Longer anchors report one repeat as many overlapping ranges, so merge them before joining back to every copy.
    ranges = _merge_ranges(
        _find_repeated_ranges(deduplicated, window, remaining_lengths, group_limit),
        "ranges",
    )
    matches = (
        LookupTable(ranges)
        .join(skewed.drop("content"), ["key"])
        .select("owner", "shift", inline("ranges"))
    )
    return _merged_in_tasks(segments.where("NOT crowded"), window).union(
        matches.selectExpr("owner", "shift + start", "shift + stop")
    )


def _merge_ranges(ranges: DataFrame, name: str) -> DataFrame:
    """Merge overlapping or adjacent ranges for each ``key`` into a sorted array in column ``name``."""
    # Sorting the stops independently preserves byte coverage and eliminates nested ranges.
    unnested_sql = "zip_with(ranges.start, sort_array(ranges.stop), (start, stop) -> struct(start, stop))"
    starts_sql = "filter(ranges, (this, place) -> place = 0 OR this.start > get(ranges, place - 1).stop)"
    stops_sql = "filter(ranges, (this, place) -> coalesce(get(ranges, place + 1).start > this.stop, true))"
    return (
        ranges.groupBy("key")
        .agg(sort_array(collect_set(struct("start", "stop"))).alias("ranges"))
        .selectExpr("key", f"{unnested_sql} AS ranges")
        .selectExpr(
            "key",
            f"zip_with({starts_sql}, {stops_sql}, (a, b) -> struct(a.start, b.stop)) AS {name}",
        )
    )


def _remove_byte_ranges(content: Column, removed: Column) -> Column:
    def remove_ranges(contents: pa.Array, ranges: pa.Array) -> pa.Array:
        cleaned = []
        for text, spans in zip(contents.to_pylist(), ranges.to_pylist()):
            offsets = [
                0,
                *(offset for span in spans or () for offset in span.values()),
                None,
            ]
            cleaned.append(
                text
                and b"".join(
                    text[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])
                )
            )
        return pa.array(cleaned, pa.binary())

    # Avoid sending texts to the Python worker when there is nothing to remove.
    return coalesce(
        arrow_udf(remove_ranges, "binary")(when(removed.isNotNull(), content), removed),
        content,
    )


def remove_repeats(
    docs: DataFrame,
    window: int = 400,
    group_limit: int = 2_048,
    passage_words: int | None = None,
) -> DataFrame:
    """Add ``n_bytes``, the ``removed`` byte ranges (``start``, ``stop``) and ``kept_bytes`` for each full text.

    A byte is removed if it is part of a ``window``-byte UTF-8 substring that also occurs at another position, in any
    document, including overlapping positions. All occurrences are removed, and a range may begin or end inside a
    character. Null text is treated as empty, and malformed UTF-8 as replacement characters. Each row is a separate
    document regardless of its ID, so duplicate rows count as repeats. Empty input produces an empty result.

    Setting ``passage_words`` adds a ``repeated`` column: the removed byte ranges merged with every passage of that
    many words that also occurs elsewhere, ignoring whitespace differences. These passages are reported, not removed.

    A task merges at most ``group_limit`` segments per anchor; larger groups are split without losing matches. The
    exception is whitespace variants of the same passage, which cannot be split.
    """
    if window < 1:
        raise ValueError("the window must be at least one byte")
    if passage_words is not None and passage_words < 1:
        raise ValueError("a passage must have at least one word")
    extra_columns = ["repeated"] if passage_words else []
    content = make_valid_utf8(text_or_empty()).cast("binary").alias("content")
    rows = docs.select(
        pack_row(docs.columns, [*REPEAT_COLUMNS, *extra_columns]),
        document_key().alias("key"),
        content,
    )
    texts = rows.select("key", "content", lit(1).alias("copies"))

    def find_ranges(
        repeat_window: _RepeatWindow, known: LookupTable | None = None
    ) -> DataFrame:
        return _find_repeated_ranges(
            texts, repeat_window, repeat_window.anchor_lengths, group_limit, known
        )

    range_lookup = LookupTable(
        _merge_ranges(find_ranges(_RepeatWindow(window)), "removed")
    )
    if passage_words:
        passages = find_ranges(
            _RepeatWindow(passage_words, in_words=True), known=range_lookup
        )
        repeated = _merge_ranges(
            passages.union(range_lookup.rows.select("key", inline("removed"))),
            "repeated",
        )
        range_lookup = LookupTable(
            repeated.join(range_lookup.rows.hint("merge"), "key", "left")
        )
    return range_lookup.join(rows, ["key"], "left").select(
        "row.*",
        F.length("content").cast("long").alias("n_bytes"),
        coalesce("removed", array()).alias("removed"),
        _remove_byte_ranges(col("content"), col("removed")).alias("kept_bytes"),
        *(coalesce(name, array()).alias(name) for name in extra_columns),
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte substrings and compute a digest of the remaining bytes.

    ``n_repeated`` counts the removed bytes together with those in repeated passages of more than 50 words.
    """
    return remove_repeats(
        read_documents(spark, tables).select("doc_id", "text"), passage_words=51
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        expr(
            "aggregate(repeated, 0L, (total, range) -> total + range.stop - range.start)"
        ).alias("n_repeated"),
    )
