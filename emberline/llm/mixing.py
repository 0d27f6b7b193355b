"""Mix sources to target weights using whole documents, solving each source's token budget as a subset-sum problem.

Each source is included in full as many times as its target allows. For the remainder, documents are counted by exact
length, a bounded knapsack sets a quota for each length, and seeded sampling selects the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from emberline.llm.corpus import pack_row, read_documents, word_count
from emberline.operators.joins import LookupTable
from emberline.operators.ranks import with_cumulative_weight
from emberline.sources.storage import materialize, materialize_measuring

MIX_COLUMNS = ("size", "source_size", "target", "copies")

# Minimum budget reserved for the knapsack solver. The remainder is allocated proportionally across lengths.
_KNAPSACK_BUDGET = 1 << 16


def nearest_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Return how many items of each length to select, up to ``counts``, for the sum closest to ``budget``.

    Binary splitting groups each length's items into bundles of 1, 2, 4 and so on. Each sum stores a backpointer to the
    bundle that first reached it. Smaller bundles and earlier lengths are tried first. Ties go to the lower sum.
    """
    counts = np.minimum(counts, 2 * budget // lengths)
    bundles = [
        (length_idx, min(1 << bit, int(counts[length_idx]) - (1 << bit) + 1))
        for bit in range(int(counts.max(initial=0)).bit_length())
        for length_idx in np.flatnonzero(counts >= 1 << bit)
    ]
    reachable = np.arange(2 * budget + 1) == 0
    backpointers = np.zeros(len(reachable), np.int32)
    for bundle_idx, (length_idx, n_items) in enumerate(bundles):
        if reachable[budget]:
            break
        bundle_length = int(lengths[length_idx]) * n_items
        new_sums = (
            np.flatnonzero(reachable[:-bundle_length] & ~reachable[bundle_length:])
            + bundle_length
        )
        reachable[new_sums], backpointers[new_sums] = True, bundle_idx

    sums = np.flatnonzero(reachable)
    remaining = sums[np.argmin(np.abs(sums - budget))]
    selected = np.zeros_like(counts)
    while remaining:
        length_idx, n_items = bundles[backpointers[remaining]]
        selected[length_idx] += n_items
        remaining -= lengths[length_idx] * n_items
    return selected


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents of each positive length to select for a total as close to ``budget`` as possible.

    Most of a large budget is filled by systematic sampling at the same rate for every length. This preserves the
    source's length distribution and keeps the knapsack table small.
    """
    selected = np.zeros_like(counts)
    knapsack_budget = max(_KNAPSACK_BUDGET, 4 * int(lengths.max()))
    if budget > knapsack_budget:
        by_length = np.argsort(lengths)
        cumulative_quota = (
            np.cumsum(counts[by_length])
            * ((budget - knapsack_budget) / (lengths @ counts))
            + rng.random()
        )
        selected[by_length] = np.diff(cumulative_quota.astype(np.int64), prepend=0)
    # Weighted shuffle: order the lengths as they would first appear in a random permutation of the documents.
    order = np.argsort(rng.exponential(size=len(counts)) / counts)
    selected[order] += nearest_subset_sum(
        lengths[order], (counts - selected)[order], budget - int(lengths @ selected)
    )
    return selected


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (3, 1, 2)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, ordered by source name with nulls last."""
    sources = (
        docs.select("source")
        .distinct()
        .select("source", isnull("source").alias("last"), lit(1).alias("one"))
    )
    cycle_idx = (col("before") % len(cycle)).cast("int")
    return with_cumulative_weight(sources, ["one"], ["last", "source"], "one").select(
        "source",
        get(lit([float(weight) for weight in cycle]), cycle_idx).alias("weight"),
    )


def _targets(
    source_sizes: DataFrame, weights: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Allocate the budget to sources by weight, redistributing any excess over a source's cap to the others."""
    weights = weights.groupBy(struct("source").alias("source")).agg(
        F.max("weight").alias("weight")
    )
    weighted = source_sizes.join(weights, "source", "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    sources, totals = materialize_measuring(
        weighted, size=F.sum("source_size"), weight=F.sum("weight")
    )
    budget = budget_share * (totals["size"] or 0)
    cap = col("source_size") * float(max_copies)
    n_capped = 0
    capped_tokens = 0.0
    uncapped_weight = totals["weight"]
    tokens_per_weight = 0.0
    while uncapped_weight:
        tokens_per_weight = max(
            tokens_per_weight, (budget - capped_tokens) / uncapped_weight
        )
        exceeds_cap = col("weight") * tokens_per_weight > cap
        prev_n_capped = n_capped
        n_capped, capped_tokens, uncapped_weight = sources.agg(
            count_if(exceeds_cap),
            F.sum(when(exceeds_cap, cap)),
            F.sum(when(~exceeds_cap, col("weight"))),
        ).first()
        if n_capped == prev_n_capped:
            break
    return sources.select(
        "source",
        "source_size",
        least(col("weight") * tokens_per_weight, cap).alias("target"),
    )


def _compute_quotas(length_counts: DataFrame, seed: int) -> DataFrame:
    """Add the number of full ``passes`` and the ``quota`` of extra documents to sample for each source and length.

    A source with n tokens has fewer than sqrt(2n) + 1 distinct lengths, which bounds each ``applyInArrow`` group.
    """

    def compute_source_quotas(group: pa.Table) -> pa.Table:
        group = group.sort_by("size")
        sizes = group["size"].to_numpy()
        counts = group["stock"].to_numpy()
        passes, remainder = divmod(
            round(group["target"][0].as_py()), max(group["source_size"][0].as_py(), 1)
        )
        quota = np.zeros_like(counts)
        if remainder:
            quota[sizes > 0] = fit_budget(
                sizes[sizes > 0],
                counts[sizes > 0],
                remainder,
                np.random.default_rng([seed, remainder]),
            )
        return group.append_column(
            "passes", [np.full_like(counts, passes)]
        ).append_column("quota", [quota])

    output_template = length_counts.withColumns(
        dict.fromkeys(["passes", "quota"], lit(None).cast("long"))
    )
    return length_counts.groupBy("source").applyInArrow(
        compute_source_quotas, output_template.schema
    )


def _build_mix_plan(
    docs: DataFrame,
    row: Column,
    size: Column,
    weights: DataFrame,
    budget_share: float,
    max_copies: int,
    seed: int,
) -> DataFrame:
    # Wrap the source in a struct for null-safe joins. The materialized row ID breaks ties between duplicate doc IDs.
    sample_key = struct(
        xxhash64(lit(seed), "doc_id").alias("lot"),
        monotonically_increasing_id().alias("tie"),
    )
    size = greatest(size.cast("long"), lit(0)).alias("size")
    rows = materialize(
        docs.select(
            row, struct("source").alias("source"), size, sample_key.alias("draw")
        )
    )
    keys = ["source", "size"]

    length_counts = materialize(rows.groupBy(*keys).agg(count("*").alias("stock")))
    source_sizes = length_counts.groupBy("source").agg(
        F.sum(col("size") * col("stock")).alias("source_size")
    )
    quotas = LookupTable(
        _compute_quotas(
            length_counts.join(
                _targets(source_sizes, weights, budget_share, max_copies), "source"
            ),
            seed,
        )
    )

    # Rank only the sample keys, in slices, to find each length's cutoff without shuffling the full documents.
    candidates = quotas.join(rows.drop("row"), keys).where(
        "quota > 0 AND quota < stock"
    )
    ranked = with_cumulative_weight(
        candidates.select(*keys, "draw", "quota", lit(1).alias("one")),
        keys,
        ["draw"],
        "one",
    )
    cutoffs = ranked.where("before + 1 = quota").select(
        *keys, col("draw").alias("last_winner")
    )
    is_sampled = coalesce(col("draw") <= col("last_winner"), col("quota") > 0)
    plan = LookupTable(quotas.rows.join(cutoffs, keys, "left"))
    return plan.join(rows, keys).withColumn(
        "copies", (col("passes") + is_sampled.cast("long")).cast("int")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    budget_share: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size`` in tokens, its source's ``source_size`` and ``target``, and its ``copies`` in the mix.

    The budget is ``budget_share`` times the total token count, allocated by ``weights`` (``source``, ``weight``). Each
    document appears at most ``max_copies`` times; any budget a source cannot fill is redistributed by weight.

    Null is treated as a regular source, and sources without a positive weight contribute nothing. Null or negative
    sizes count as 0, and such documents are only included in full passes over their source. Documents are never
    truncated, so a source with a few long documents gets the closest achievable total. Duplicate rows and rows with a
    null ID each count as a document. Empty input returns an empty result. The mix is deterministic for a given seed.
    """
    row = pack_row(docs.columns, without=MIX_COLUMNS)
    return _build_mix_plan(
        docs, row, size, weights, budget_share, max_copies, seed
    ).select("row.*", *MIX_COLUMNS)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    budget_share: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each input row, unchanged, repeated by the number of ``copies`` that ``plan_mix`` assigns it."""
    plan = _build_mix_plan(
        docs, pack_row(docs.columns), size, weights, budget_share, max_copies, seed
    )
    return plan.select("row", explode(array_repeat(lit(0), col("copies")))).select(
        "row.*"
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return the words ``taken`` per document for a mix 1.5x the corpus size, with round-robin weights 3, 1, 2."""
    docs = read_documents(spark, tables).select(
        "doc_id", "source", word_count().alias("size")
    )
    return plan_mix(docs, assign_cyclic_weights(docs), col("size")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )
