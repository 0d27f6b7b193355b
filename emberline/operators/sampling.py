"""Exact-size stratified random sampling, independent of row order."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expm1,
    expr,
    isnull,
    lit,
    log1p,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from emberline.operators.joins import LookupTable
from emberline.operators.ranks import with_cumulative_weight
from emberline.session import rows_per_task, task_count
from emberline.sources.storage import materialize_measuring

# Sampled rows with at most this many copies are guaranteed to pass the digest prefilter when they are fetched.
_TYPICAL_MAX_COPIES = 4


def _explode_copies(distinct_df: DataFrame) -> DataFrame:
    """Repeat each row ``_copies`` times, indexed by ``_copy``. Very large counts are exploded across several tasks."""
    chunk_size = rows_per_task(distinct_df.sparkSession)
    distinct_df, metrics = materialize_measuring(distinct_df, most=F.max("_copies"))
    chunks = distinct_df.selectExpr(
        "*", f"explode(sequence(0L, _copies - 1, {chunk_size}L)) AS _first"
    )
    if (metrics["most"] or 0) > chunk_size:
        chunks = chunks.repartition(
            task_count(distinct_df.sparkSession), *chunks.columns
        )
    return chunks.selectExpr(
        "*",
        f"explode(sequence(_first, least(_first + {chunk_size}, _copies) - 1)) AS _copy",
    )


def _hash_to_uniform(hash_col: Column) -> Column:
    return shiftrightunsigned(hash_col, 11) / float(1 << 53)


def _winners(digest_counts: DataFrame, stratum_col: str) -> DataFrame:
    """Return the ``_digest`` of each sampled row and the number of ``_copies`` selected.

    Duplicates get independent random scores, but the minimum is generated first, from the digest, and the rest above it.
    A row with few copies is thus selected only if its digest is low, which a scan can check without the duplicate counts.
    """
    min_score = -expm1(log1p(-_hash_to_uniform(col("_digest.high"))) / col("_copies"))
    relative_offset = when(
        col("_copy") > 0, _hash_to_uniform(xxhash64("_digest", "_copy"))
    ).otherwise(0.0)
    candidates = (
        _explode_copies(
            digest_counts.withColumn("_lot", min_score).where("_lot <= _hope")
        )
        .withColumn("_lot", col("_lot") + (1 - col("_lot")) * relative_offset)
        .where("_lot <= _hope")
    )
    selected = with_cumulative_weight(
        candidates.withColumn("_one", lit(1)),
        [stratum_col],
        ["_lot", "_digest"],
        "_one",
    ).where(
        "if(total < _quota, raise_error('too few rows drew a low lot; use another seed'), before < _quota)"
    )
    return selected.groupBy("_digest", "_hope").agg(count("*").alias("_copies"))


def stratified_sample(
    df: DataFrame, stratum_col: str, fraction: Fraction, seed: int
) -> DataFrame:
    """Sample ``ceil(fraction * n)`` rows from each stratum of n rows and add their sampling ``weight``.

    Each row gets a random score (``_lot``) from its content, its copy index and the seed, and the lowest scores are
    selected. Only rows scoring at most a threshold (``_hope``) are ranked; its margin keeps the probability of a
    shortfall below 1e-15, and a shortfall raises an error. Sampling runs on 128-bit digests, and the selected rows are
    then fetched by a filtered scan, so the table's own columns are not shuffled.
    """
    quotas = LookupTable(
        df.groupBy(stratum_col)
        .agg(count("*").alias("_rows"))
        .selectExpr(
            "*",
            f"(_rows * {fraction.numerator} + {fraction.denominator - 1}) div {fraction.denominator} AS _quota",
        )
        .selectExpr("*", "(_quota + 35 + sqrt(1225 + 70 * _quota)) / _rows AS _hope")
    )
    # xxhash64 skips nulls, so also hash a null flag for each column.
    hash_inputs = [*df.columns, *map(isnull, df.columns)]
    digest = struct(
        *(
            xxhash64(lit(f"{half}:{seed}"), *hash_inputs).alias(half)
            for half in ("high", "low")
        )
    )
    hashed_df = df.withColumn("_digest", digest)
    digest_counts = hashed_df.groupBy(stratum_col, "_digest").agg(
        count("*").alias("_copies")
    )

    passes_prefilter = _hash_to_uniform(
        col("_digest.high")
    ) <= _TYPICAL_MAX_COPIES * col("_hope")
    selected = _winners(
        quotas.join(digest_counts, [stratum_col], keys_from=df), stratum_col
    ).withColumn("_near", passes_prefilter)
    selected = LookupTable(selected.drop("_hope"), far=count_if(~col("_near")))
    candidates = quotas.join(hashed_df, [stratum_col])
    if selected.is_small:
        sampled_df = selected.join(candidates, ["_digest"])
    else:
        sampled_df = selected.join(candidates.where(passes_prefilter), ["_digest"])
        if selected.measures["far"]:
            sampled_df = sampled_df.unionByName(
                LookupTable(selected.rows.where("NOT _near")).join(
                    candidates, ["_digest"]
                )
            )
    return _explode_copies(sampled_df.distinct()).select(
        *df.columns, expr("_rows / _quota AS weight")
    )
