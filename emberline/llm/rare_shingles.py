"""An exact set-similarity join for sets that are too densely clustered for hashing to separate.

Uses prefix and positional filtering: with shingles ordered by ascending frequency, two similar sets must share a
shingle in their prefixes, and both must have enough shingles remaining from that position (Xiao, Wang, Lin and Yu,
"Efficient similarity joins for near duplicate detection", 2008). Documents that only share a passage are pruned
before candidate pairs are generated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    size,
    sort_array,
    struct,
)

from emberline.operators.joins import LookupTable
from emberline.sources.storage import materialize


def _size_filter_sql(other_col: str) -> str:
    return f"size <= {other_col}.reach AND {other_col}.size <= reach"


def build_rare_shingle_index(shingle_sets: DataFrame, min_pct: int) -> DataFrame:
    """Build an inverted index with one row per prefix ``shingle`` and set (``node``, ``size``).

    ``reach`` is the maximum size of a similar set whose first overlap is at that shingle. A shingle's ``hub`` is the
    set with the highest ratio of reach to size. Among variants of one text, the hub has the fewest unique edits, so
    it is the most likely to match the others.
    """
    postings = shingle_sets.select(
        "node",
        size("shingles").cast("long").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shared_shingles = LookupTable(
        postings.groupBy("shingle").count().where("count > 1")
    )
    entries = materialize(
        shared_shingles.join(postings, ["shingle"])
        .groupBy("node", "size")
        .agg(
            sort_array(collect_list(struct("count", "shingle")))["shingle"].alias(
                "rare_first"
            )
        )
        .selectExpr(
            "*",
            "size(rare_first) AS shared",
            f"({min_pct} * size + 99) DIV 100 AS needed",
        )
        .selectExpr(
            "*",
            "posexplode(slice(rare_first, 1, int(greatest(shared - needed + 1, 0)))) AS (place, shingle)",
        )
        .selectExpr(
            "shingle",
            "node",
            "size",
            f"{100 + min_pct}L * (shared - place) DIV {min_pct} - size AS reach",
        )
    )
    hub = F.max(
        struct((col("reach") / col("size")).alias("slack"), "node", "size", "reach")
    ).alias("hub")
    hubs = entries.groupBy("shingle").agg(
        hub, F.min("size").alias("smallest"), count("*").alias("sets")
    )
    index = (
        LookupTable(hubs.where("sets > 1").drop("sets"))
        .join(entries, ["shingle"])
        .where("reach >= smallest")
    )
    return index.drop("smallest")


def find_hub_pairs(index: DataFrame) -> DataFrame:
    """Pair each set ``a`` with its candidate hubs ``b``. These few pairs usually connect a whole duplicate cluster."""
    return index.where(f"node != hub.node AND {_size_filter_sql('hub')}").selectExpr(
        "node AS a", "hub.node AS b"
    )


def find_cross_component_pairs(index: DataFrame) -> DataFrame:
    """Return all candidate pairs (``a``, ``b``) in different components. ``index`` must have a ``component`` column.

    At least one set in each pair is outside the largest component for their shingle, so members of that component
    are never joined with each other.
    """
    sizes = index.groupBy("shingle", "component").count()
    stats = sizes.groupBy("shingle").agg(
        F.max(struct("count", "component")).alias("largest"), count("*").alias("n")
    )
    candidates = materialize(
        LookupTable(stats.where("n > 1")).join(index.drop("hub"), ["shingle"])
    )
    outside_largest = candidates.where("component != largest.component").select(
        "shingle", struct("node", "component", "size", "reach").alias("other")
    )
    return (
        LookupTable(outside_largest)
        .join(candidates, ["shingle"])
        .where(f"component != other.component AND {_size_filter_sql('other')}")
        .selectExpr("node AS a", "other.node AS b")
    )
