"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, "LSH forest", 2005).

Each tree sorts the sets by its own band of the signature (``path``). Sets with a common path prefix share a bucket
(``region``), and oversized buckets are split on longer prefixes, so the search is broad in sparse parts of the corpus
and narrow in dense ones. A set's candidates are its neighbours in the sorted bucket, which share its longest prefixes.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lag,
    lit,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from emberline.llm.shingles import VALUE_BYTES
from emberline.operators.joins import LookupTable
from emberline.sources.storage import materialize

# Buckets still oversized at the maximum depth are salted and sorted in slices of about this many sets.
_SLICE_SETS = 64


class LSHForest(NamedTuple):
    trees: int
    min_depth: int = 4
    max_depth: int = 6
    region_sets: int = 8

    @classmethod
    def for_similarity(
        cls, similarity: float, false_negative_rate: float = 1e-5
    ) -> LSHForest:
        """Size a forest so a pair at ``similarity`` shares no full path with probability <= ``false_negative_rate``."""
        collision_prob = min(similarity, 0.99) ** cls(0).max_depth
        return cls(
            math.ceil(math.log(false_negative_rate) / math.log(1 - collision_prob))
        )

    @property
    def values(self) -> int:
        """Number of MinHash values required per signature."""
        return self.trees * self.max_depth


def _prefix(path: Column | str, depth: int) -> Column:
    return substring(path, 1, depth * VALUE_BYTES)


def _assign_regions(signatures: DataFrame, forest: LSHForest) -> DataFrame:
    """Return each set's ``path``, bucket (``region``) and bucket size (``sets``) per tree, excluding singletons."""
    path_bytes = forest.max_depth * VALUE_BYTES
    entries = signatures.withColumn(
        "tree", explode(sequence(lit(0), lit(forest.trees - 1)))
    ).select(
        "node",
        "tree",
        substring("signature", col("tree") * path_bytes + 1, lit(path_bytes)).alias(
            "path"
        ),
    )
    leaf_entries = []
    for depth in range(forest.min_depth, forest.max_depth + 1):
        entries = entries.withColumn("region", xxhash64("tree", _prefix("path", depth)))
        should_split = (col("sets") > forest.region_sets) & lit(
            depth < forest.max_depth
        )
        bucket_sizes = (
            entries.groupBy("region").agg(count("*").alias("sets")).where("sets > 1")
        )
        bucket_sizes = LookupTable(bucket_sizes, divided=count_if(should_split))
        entries_with_size = materialize(bucket_sizes.join(entries, ["region"]))
        leaf_entries.append(entries_with_size.where(~should_split))
        if not bucket_sizes.measures["divided"]:
            break
        entries = entries_with_size.where(should_split).drop("sets")
    return reduce(DataFrame.unionByName, leaf_entries)


def find_forest_neighbours(signatures: DataFrame, forest: LSHForest) -> DataFrame:
    """Return one row per ``node`` and tree in which its ``signature`` shares a bucket with another node.

    ``neighbours`` lists the preceding nodes in the sorted bucket, ``nearest`` is the last of them, and ``shared`` is
    the common prefix length with ``nearest``. ``crowded`` flags buckets still oversized at the maximum depth. For
    those, ``nearest`` is the only candidate returned, and the caller must find the rest another way.
    """
    buckets = _assign_regions(signatures, forest).withColumn(
        "slice", pmod(xxhash64("node"), ceil(col("sets") / _SLICE_SETS))
    )
    window = Window.partitionBy("region", "slice").orderBy("path", "node")
    depths = range(forest.min_depth, forest.max_depth + 1)
    is_oversized = col("sets") > forest.region_sets
    return buckets.withColumn("nearest_path", lag("path").over(window)).select(
        "node",
        is_oversized.alias("crowded"),
        when(
            ~is_oversized,
            collect_list("node").over(window.rowsBetween(-forest.region_sets, -1)),
        ).alias("neighbours"),
        lag("node").over(window).alias("nearest"),
        coalesce(
            *(
                when(_prefix("path", d) == _prefix("nearest_path", d), d)
                for d in depths[::-1]
            )
        ).alias("shared"),
    )
