"""Uniform random shuffling into shards of exact sizes, using a hypergeometric communication matrix.

Under a uniform permutation, the row counts sent from each partition to each destination follow a multivariate
hypergeometric distribution. It is therefore enough to sample that matrix, permute each partition locally, exchange
the rows and permute each destination (Gustedt, "Randomized permutations in a coarse grained parallel environment",
2003). A destination is a bounded range of slots in one shard, so no task needs to hold a whole shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    crc32,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    shiftright,
    xxhash64,
)

from emberline.llm.corpus import pack_row, read_documents, text_or_empty
from emberline.sources.storage import materialize

# monotonically_increasing_id() stores the row number in this many low bits, with the partition ID above them.
_ROW_BITS = 33
# Population size limit of NumPy's hypergeometric sampler.
_NUMPY_MAX_POPULATION = 10**9


def sample_without_replacement(
    rng: np.random.Generator, population: np.ndarray, sample_size: int
) -> np.ndarray:
    """Return per-category counts for a uniform sample of ``sample_size`` items from the ``population`` counts.

    For populations beyond NumPy's limit, Bernoulli sampling gives a uniform sample of approximately the right size,
    and the small excess or shortfall is corrected recursively.
    """
    if sample_size == 0:
        return np.zeros_like(population)
    if population.sum() < _NUMPY_MAX_POPULATION:
        return rng.multivariate_hypergeometric(population, sample_size)
    sample = rng.binomial(population, sample_size / population.sum())
    excess = int(sample.sum()) - sample_size
    if excess > 0:
        return sample - sample_without_replacement(rng, sample, excess)
    return sample + sample_without_replacement(rng, population - sample, -excess)


def sample_shuffle_matrix_row(
    source_sizes: np.ndarray, dest_sizes: np.ndarray, source: int, seed: int
) -> np.ndarray:
    """Sample the number of rows that partition ``source`` sends to each destination.

    Destination counts are repeatedly split between two halves of the source partitions until one partition remains.
    Each split has its own seed, so all tasks derive rows of the same matrix without materializing it.
    """
    low = 0
    high = len(source_sizes)
    counts = dest_sizes
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        lower_counts = sample_without_replacement(
            rng, counts, int(source_sizes[low:middle].sum())
        )
        low, high, counts = (
            (low, middle, lower_counts)
            if source < middle
            else (middle, high, counts - lower_counts)
        )
    return counts


def _assign_destination(
    row_id: Column, source_sizes: np.ndarray, dest_sizes: np.ndarray, seed: int
) -> Column:
    """Assign each row a destination by expanding and permuting its partition's row of the shuffle matrix."""

    def assign_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(maxsize=1)
        def get_destinations(source: int) -> np.ndarray:
            counts = sample_shuffle_matrix_row(source_sizes, dest_sizes, source, seed)
            rng = np.random.default_rng([seed, source, source + 1])
            return rng.permutation(
                np.repeat(np.arange(len(counts), dtype=np.int32), counts)
            )

        for batch in batches:
            sources, row_indices = np.divmod(batch.to_numpy(), 1 << _ROW_BITS)
            destinations = np.empty(len(batch), np.int32)
            for partition_id in np.unique(sources).tolist():
                destinations[sources == partition_id] = get_destinations(partition_id)[
                    row_indices[sources == partition_id]
                ]
            yield pa.array(destinations)

    return arrow_udf(assign_batches, "int")(row_id)


def shuffle_into_shards(
    df: DataFrame, shards: int = 16, seed: int = 0, run_rows: int = 20_000
) -> DataFrame:
    """Shuffle rows uniformly at random, adding a ``shard`` and a contiguous, zero-based ``slot`` in that shard.

    Shard sizes differ by at most one row, with the larger shards first. Placement does not depend on column values,
    so nulls, long texts and duplicates are treated like any other rows. Empty input produces an empty result. The
    order is deterministic for a given seed and input partitioning. Each task sorts at most ``run_rows`` rows.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    row = pack_row(df.columns, without=("shard", "slot"))
    materialized = materialize(
        df.select(row, monotonically_increasing_id().alias("place"))
    )
    counts = dict(
        materialized.groupBy(shiftright("place", _ROW_BITS)).count().collect()
    )
    source_sizes = np.array(
        [counts.get(source, 0) for source in range(max(counts, default=0) + 1)]
    )

    base_size, remainder = divmod(int(source_sizes.sum()), shards)
    shard_sizes = base_size + (np.arange(shards) < remainder)
    runs_per_shard = max(1, math.ceil(shard_sizes[0] / run_rows))
    run_size = math.ceil(shard_sizes[0] / runs_per_shard)
    dest_sizes = np.clip(
        shard_sizes[:, None] - run_size * np.arange(runs_per_shard), 0, run_size
    ).ravel()

    destination = col("destination")
    window = Window.partitionBy(destination).orderBy(
        xxhash64(lit(seed), "place"), "place"
    )
    return (
        materialized.withColumn(
            "destination",
            _assign_destination(col("place"), source_sizes, dest_sizes, seed),
        )
        .repartitionById(len(dest_sizes), destination)
        .select(
            "row.*",
            floor(destination / runs_per_shard).cast("int").alias("shard"),
            (
                (destination % runs_per_shard).cast("long") * run_size
                + row_number().over(window)
                - 1
            ).alias("slot"),
        )
    )


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's position in 16 row-balanced shards, with its post-shuffle text size and checksum."""
    return shuffle_into_shards(
        read_documents(spark, tables).select("doc_id", "text")
    ).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
