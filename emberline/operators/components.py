"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    collect_set,
    count,
    least,
    lit,
    size,
    xxhash64,
)

from emberline.functions.arrays import rechunk_batches
from emberline.operators.joins import LookupTable
from emberline.session import rows_per_task
from emberline.sources.storage import materialize_measuring


def _find_chunk_roots(edges: pa.Table) -> pa.Table:
    """Run union-find on a chunk of edges, mapping each node to the smallest node in its local component."""
    endpoints = pa.chunked_array([*edges["a"].chunks, *edges["b"].chunks])
    nodes = pc.unique(endpoints).sort()
    a, b = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    root = np.arange(len(nodes))
    while (is_unmerged := root[a] != root[b]).any():
        a, b = root[a[is_unmerged]], root[b[is_unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return pa.table({"node": nodes, "component": nodes.take(root)})


def _merge_in_chunks(edges_df: DataFrame, chunk_rows: int) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, chunk_rows):
            yield from _find_chunk_roots(chunk).to_batches()

    node_type = edges_df.schema["a"].dataType.simpleString()
    return edges_df.select("a", "b").mapInArrow(
        merge_partition, f"node {node_type}, component {node_type}"
    )


def connected_components(edges_df: DataFrame, depth: int = 0) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with its ``component``, identified by the smallest node in it.

    Each task finds local components in bounded chunks of its edges. A node that appears in several chunks
    connects their local components, and these cross-chunk edges form a smaller graph that is solved recursively.
    The result does not depend on partitioning, but co-locating neighbours reduces the number of cross-chunk
    edges. No component has to be collected in one task, and a long chain takes no more passes than a
    short one. An isolated node needs a self-loop to be included.

    The edges must be materialized or sorted, so that a retried task produces the same chunks.
    """
    chunk_rows = rows_per_task(edges_df.sparkSession)
    # A node has at most one local component per chunk, regardless of its degree.
    local_roots_df = (
        _merge_in_chunks(edges_df, chunk_rows)
        .groupBy("node")
        .agg(collect_set("component").alias("roots"))
    )
    local_roots_df, metrics = materialize_measuring(
        local_roots_df, bridges=F.sum(size("roots") - 1)
    )
    if not metrics["bridges"]:
        return local_roots_df.select("node", array_min("roots").alias("component"))

    cross_edges_df = (
        local_roots_df.selectExpr("array_min(roots) AS a", "explode(roots) AS b")
        .where("a != b")
        .distinct()
    )
    cross_edges_df, metrics = materialize_measuring(cross_edges_df, count=count("*"))
    num_chunks = math.ceil(metrics["count"] / chunk_rows)
    if num_chunks == 1:
        merged_df = _merge_in_chunks(cross_edges_df.coalesce(1), chunk_rows)
    else:
        # Co-locate edges that share their lower-hashed endpoint. The hash is salted with the recursion depth, so a
        # steady fraction of the remaining nodes is merged on each pass.
        sort_keys = (
            least(xxhash64("a", lit(depth)), xxhash64("b", lit(depth))),
            "a",
            "b",
        )
        merged_df = connected_components(
            cross_edges_df.repartitionByRange(
                num_chunks, *sort_keys
            ).sortWithinPartitions(*sort_keys),
            depth + 1,
        )
    roots_df = local_roots_df.select("node", array_min("roots").alias("root"))
    return (
        LookupTable(merged_df.withColumnRenamed("node", "root"))
        .join(roots_df, ["root"], "left")
        .select("node", coalesce("component", "root").alias("component"))
    )
