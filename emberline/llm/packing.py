"""Sequence packing of document pieces for training, with a lower bound on the number of sequences required.

Each partition is packed with best-fit decreasing, and dual feasible functions give a lower bound on its sequence
count. A partition that meets its bound is optimal and is left unchanged. The remaining partitions are paired, and
each pair pools and repacks the pieces from its partially filled sequences.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)

from emberline.functions.arrays import run_offsets
from emberline.llm.corpus import pack_row, read_documents
from emberline.llm.tokens import tokenize_into_pieces, get_tokenizer_path
from emberline.sources.storage import materialize_measuring

PLACEMENT_COLUMNS = (
    "sequence_id",
    "offset",
    "partition",
    "partition_sequences",
    "partition_bound",
)
TOKENIZER = "word_bpe_49k.json"

_NUM_STEP_FUNCTIONS = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each piece's zero-based sequence index, placing pieces longest first into the tightest fit."""
    sequences_by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    space_mask = (
        0  # Bit r is set while some sequence has exactly r tokens of free space.
    )
    order = np.argsort(-lengths, kind="stable")
    assignments = []
    num_sequences = 0
    for length in lengths[order].tolist():
        if fit_mask := space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            sequence_id = sequences_by_space[free_space].pop()
            if not sequences_by_space[free_space]:
                space_mask ^= 1 << free_space
        else:
            free_space = capacity
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        sequences_by_space[free_space - length].append(sequence_id)
        space_mask |= 1 << free_space - length
        assignments.append(sequence_id)
    sequence_ids = np.empty(len(lengths), np.int64)
    sequence_ids[order] = assignments
    return sequence_ids


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of sequences needed to pack the pieces.

    A dual feasible function transforms lengths so that any pieces that fit together still do. The transformed total,
    in sequences and rounded up, is therefore a lower bound. This composes two families from Fekete and Schepers ("New
    classes of fast lower bounds for bin packing problems", 2001): a threshold function drops short pieces and counts
    those that leave no room for another as a full sequence, then a step function rounds lengths down to a few levels.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    thresholds = np.arange(capacity // 2 + 1)
    starts = np.searchsorted(sizes, thresholds)
    stops = np.searchsorted(sizes, capacity - thresholds, side="right")
    num_large = counts.sum() - np.append(0, np.cumsum(counts))[stops]

    def compute_bound(scaled_sizes: np.ndarray, scaled_capacity: int) -> int:
        prefix_sums = np.append(0, np.cumsum(scaled_sizes * counts))
        return int(
            (
                num_large
                - (prefix_sums[starts] - prefix_sums[stops]) // scaled_capacity
            ).max()
        )

    def compute_step_bound(num_steps: int) -> int:
        step, remainder = np.divmod(sizes * (num_steps + 1), capacity)
        return compute_bound(
            np.where(remainder == 0, sizes * num_steps, step * capacity),
            num_steps * capacity,
        )

    return max(
        compute_bound(sizes, capacity),
        *map(compute_step_bound, range(1, _NUM_STEP_FUNCTIONS + 1)),
    )


def _build_packing_table(
    pieces: pa.Table, sequence_ids: np.ndarray, partition_id: int, capacity: int
) -> pa.Table:
    """Add the placement columns to a partition's pieces. A sequence's ID is the ``number`` of its first piece."""
    order = np.argsort(sequence_ids, kind="stable")
    pieces = pieces.select(["row", "length", "number"]).take(order)
    lengths = pieces["length"].to_numpy()
    _, starts, sizes = np.unique(
        sequence_ids[order], return_index=True, return_counts=True
    )
    first = np.repeat(starts, sizes)
    offsets = run_offsets(lengths)
    stats = (partition_id, len(starts), lower_bound(lengths, capacity))
    placement = [
        pieces["number"].to_numpy()[first],
        offsets - offsets[first],
        *(np.full_like(first, n) for n in stats),
    ]
    return pa.table(
        [*pieces.columns, *placement], names=[*pieces.column_names, *PLACEMENT_COLUMNS]
    )


def _pack_partition(pieces: pa.Table, capacity: int) -> pa.Table:
    pieces = pieces.sort_by("number")
    sequence_ids = best_fit_decreasing(pieces["length"].to_numpy(), capacity)
    return _build_packing_table(
        pieces, sequence_ids, pieces["partition"][0].as_py(), capacity
    )


def _repack_partition_pair(pair: pa.Table, capacity: int) -> pa.Table:
    """Pool and repack two partitions' partially filled sequences, keeping the original packing if none are saved."""
    pair = pair.sort_by("number")
    lengths = pair["length"].to_numpy()
    partition_ids = pair["partition"].to_numpy().copy()
    low_id = partition_ids.min()
    high_id = partition_ids.max()
    sequence_ids = np.unique(pair["sequence_id"].to_numpy(), return_inverse=True)[1]
    is_partial = np.bincount(sequence_ids, lengths) < capacity
    is_pooled = is_partial[sequence_ids]
    repacked_ids = best_fit_decreasing(lengths[is_pooled], capacity)
    token_counts = np.bincount(repacked_ids, lengths[is_pooled])
    piece_counts = np.bincount(repacked_ids)
    if len(token_counts) >= is_partial.sum():
        return pair.drop_columns("pair")

    # Each partition receives about as many pieces as it contributed. The lower one gets the fullest sequences, so it
    # is likely to meet its bound; the higher one carries the unused capacity into the next round.
    fullest_first = np.argsort(-token_counts, kind="stable")
    assign_to_low = np.empty(len(token_counts), bool)
    assign_to_low[fullest_first] = (
        np.cumsum(piece_counts[fullest_first])
        <= (partition_ids[is_pooled] == low_id).sum()
    )
    partition_ids[is_pooled] = np.where(assign_to_low[repacked_ids], low_id, high_id)
    sequence_ids[is_pooled] = len(is_partial) + repacked_ids
    return pa.concat_tables(
        _build_packing_table(
            pair.filter(partition_ids == pid),
            sequence_ids[partition_ids == pid],
            pid,
            capacity,
        )
        for pid in np.unique(partition_ids)
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    partition_pieces: int = 20_000,
    rounds: int = 3,
) -> DataFrame:
    """Pack pieces by ``length``, adding a ``sequence_id`` and a contiguous, zero-based ``offset`` in that sequence.

    Also adds the piece's ``partition`` (of about ``partition_pieces`` pieces), that partition's sequence count
    (``partition_sequences``) and its lower bound (``partition_bound``). All three are null for a piece that fills a
    whole sequence. Partitions above their bound are repacked in different pairs for at most ``rounds`` rounds.

    Every row is placed, including duplicates, and ties are broken by input order. A length that is null, not positive
    or greater than ``capacity`` raises an error. Empty input produces an empty result.
    """
    length = col("length").cast("long")
    valid_length = when(length.between(1, capacity), length).otherwise(
        raise_error(lit(f"the length of a piece must be from 1 to {capacity}"))
    )
    row = pack_row(pieces.columns, without=PLACEMENT_COLUMNS)
    numbered = pieces.select(
        row, valid_length.alias("length"), monotonically_increasing_id().alias("number")
    )
    materialized, metrics = materialize_measuring(
        numbered, short=count_if(length < capacity)
    )
    num_partitions = max(1, math.ceil(metrics["short"] / partition_pieces))

    unplaced = materialized.withColumns(
        dict.fromkeys(PLACEMENT_COLUMNS, lit(None).cast("long"))
    )
    finalized = [
        unplaced.where(length == capacity).withColumns(
            {"sequence_id": col("number"), "offset": lit(0)}
        )
    ]
    packed = (
        materialized.where(length < capacity)
        .withColumn("partition", pmod(xxhash64("number"), lit(num_partitions)))
        .groupBy("partition")
        .applyInArrow(lambda group: _pack_partition(group, capacity), unplaced.schema)
    )
    exceeds_bound = col("partition_sequences") > col("partition_bound")
    for bit in range(min(rounds, (num_partitions - 1).bit_length())):
        packed, metrics = materialize_measuring(packed, gaps=count_if(exceeds_bound))
        if not metrics["gaps"]:
            break
        finalized.append(packed.where(~exceeds_bound))
        pairs = (
            packed.where(exceeds_bound)
            .withColumn("pair", col("partition").bitwiseOR(1 << bit))
            .groupBy("pair")
        )
        packed = pairs.applyInArrow(
            lambda pair: _repack_partition_pair(pair, capacity), unplaced.schema
        )
    return reduce(DataFrame.union, finalized, packed).select(
        "row.*", *PLACEMENT_COLUMNS
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: concatenated ``ids``, plus ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's placement in 2048-token sequences, with a checksum replacing its token IDs."""
    pieces = tokenize_into_pieces(
        docs, get_tokenizer_path(TOKENIZER, tokenizer_dir), by_word=True
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Run ``build_packing_layout`` on the whole corpus."""
    return build_packing_layout(read_documents(spark, tables))
