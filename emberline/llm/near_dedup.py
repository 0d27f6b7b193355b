"""Near-duplicate detection with MinHash and an LSH forest, verifying candidates by exact Jaccard similarity.

Documents with identical shingle sets collapse into one node. Each node is first compared only with its longest-prefix
neighbour, which connects most duplicate groups. The remaining candidate pairs are verified only if they still span
different components, so the cost scales with the number of documents rather than the number of pairs in a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    struct,
)

from emberline.llm.corpus import pack_row, document_key, read_documents
from emberline.llm.lsh_forest import LSHForest, find_forest_neighbours
from emberline.llm.rare_shingles import (
    find_hub_pairs,
    find_cross_component_pairs,
    build_rare_shingle_index,
)
from emberline.llm.shingles import minhash_summary, shingle_set
from emberline.operators.components import connected_components
from emberline.operators.joins import LookupTable, salted_join
from emberline.sources.storage import materialize, materialize_measuring

_PAIRS_PER_TASK = 2_000


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _confirmed(
    pairs: DataFrame, sets: DataFrame, percent: int
) -> tuple[DataFrame, int]:
    """Materialize and count the pairs meeting the Jaccard threshold. Sets are as large as texts, so never broadcast."""
    joined = pairs
    for side in "ab":
        joined = salted_join(
            joined,
            sets.toDF(side, f"of_{side}"),
            [side],
            keys_from=pairs,
            key_rows=_PAIRS_PER_TASK,
        )
    is_similar = f"{100 + percent}L * size(array_intersect(of_a, of_b)) >= {percent}L * (size(of_a) + size(of_b))"
    edges, metrics = materialize_measuring(
        joined.where(is_similar).select("a", "b"), count=count("*")
    )
    return edges, metrics["count"]


def _filter_cross_component_pairs(
    pairs: DataFrame, components: LookupTable
) -> DataFrame:
    for side in "ab":
        pairs = _with_component(pairs.withColumn("node", col(side)), components)
        pairs = pairs.withColumnRenamed("component", f"of_{side}")
    return pairs.where("of_a != of_b").select("a", "b")


def _find_components(
    texts: DataFrame,
    nodes: DataFrame,
    forest: LSHForest,
    shingle_size: int,
    percent: int,
) -> LookupTable:
    """Return the connected ``component`` of each ``node`` that has at least one edge."""
    neighbours, metrics = materialize_measuring(
        find_forest_neighbours(nodes, forest), crowded=count_if("crowded")
    )
    # Materialize full shingle sets only after LSH, and only for nodes that share a bucket with another node.
    candidate_nodes = LookupTable(
        nodes.select("node", "key").join(neighbours.select("node").distinct(), "node")
    )
    sets = materialize(
        candidate_nodes.join(texts, ["key"]).select(
            "node", shingle_set(shingle_size).alias("shingles")
        )
    )

    nearest = F.max(struct("shared", "nearest"))["nearest"].alias("b")
    initial_pairs = (
        neighbours.where(col("nearest").isNotNull())
        .groupBy(col("node").alias("a"))
        .agg(nearest)
    )
    if metrics["crowded"]:
        index = build_rare_shingle_index(
            sets.join(neighbours.where("crowded").select("node").distinct(), "node"),
            percent,
        )
        initial_pairs = initial_pairs.union(find_hub_pairs(index))
    initial_pairs = materialize(_deduplicate_pairs(initial_pairs))
    edges, _ = _confirmed(initial_pairs, sets, percent)
    components = LookupTable(connected_components(edges))

    candidate_pairs = _deduplicate_pairs(
        neighbours.select(col("node").alias("a"), explode("neighbours").alias("b"))
    )
    remaining_pairs = _filter_cross_component_pairs(candidate_pairs, components)
    if metrics["crowded"]:
        remaining_pairs = remaining_pairs.union(
            find_cross_component_pairs(_with_component(index, components))
        )
    new_edges, n_new_edges = _confirmed(
        materialize(
            _deduplicate_pairs(remaining_pairs).join(
                initial_pairs, ["a", "b"], "left_anti"
            )
        ),
        sets,
        percent,
    )
    return (
        LookupTable(connected_components(edges.union(new_edges)))
        if n_new_edges
        else components
    )


def _with_component(df: DataFrame, components: LookupTable) -> DataFrame:
    return components.join(df, ["node"], "left").withColumn(
        "component", coalesce("component", "node")
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_size: int, percent: int, seed: int
) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, plus the canonical key (``leader``) and ``group_size`` for duplicates."""
    if not 50 <= percent <= 100 or shingle_size < 1:
        raise ValueError(
            "the similarity must be from 50 to 100 percent, and a shingle at least one word"
        )
    forest = LSHForest.for_similarity(percent / 100)
    texts = docs.select(document_key().alias("key"), "text")
    summaries = texts.select(
        "key", minhash_summary(shingle_size, forest.values, seed).alias("summary")
    )
    signatures = materialize(summaries.select("key", "summary.*"))
    nodes = (
        signatures.where("n_shingles > 0")
        .groupBy("node", "signature")
        .agg(F.min("key").alias("key"))
    )

    members = _with_component(
        signatures.drop("signature"),
        _find_components(texts, materialize(nodes), forest, shingle_size, percent),
    )
    canonical_key = F.min(struct(isnull("key.doc_id"), "key"))["key"].alias("leader")
    groups = (
        members.where("n_shingles > 0")
        .groupBy("component")
        .agg(canonical_key, count("*").alias("group_size"))
    )
    return LookupTable(groups.where("group_size > 1")).join(
        members, ["component"], "left"
    )


def group_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, percent: int = 80, seed: int = 0
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``group_size`` per row.

    Two documents are connected if the sets of ``shingle_size``-word shingles from their full texts have a Jaccard
    similarity of at least ``percent``. ``component_id`` is the component's smallest ID, with nulls last, and ``kept``
    flags rows with that ID. The false negative rate at the threshold is at most 1e-5, and there are no false positives.

    Texts without words, including null and empty ones, match nothing. Duplicate rows are grouped like any other
    duplicates and get the same result. Other columns are ignored. Empty input returns an empty result.
    """
    component_id = coalesce("leader.doc_id", "key.doc_id")
    return _assign_duplicate_groups(docs, shingle_size, percent, seed).select(
        "key.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("key.doc_id")).alias("kept"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, percent: int = 80, seed: int = 0
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group: the one with the smallest ID, columns unchanged."""
    duplicates = _assign_duplicate_groups(docs, shingle_size, percent, seed).where(
        col("leader").isNotNull()
    )
    duplicate_keys = (
        duplicates.groupBy("key", expr("key = leader AS leads"))
        .count()
        .where("count > 1 OR NOT leads")
    )
    duplicate_lookup = LookupTable(
        duplicate_keys.drop("count"), repeated_leaders=count_if("leads")
    )
    flagged = duplicate_lookup.join(
        docs.select(pack_row(docs.columns), document_key().alias("key")),
        ["key"],
        "left",
    )
    deduplicated = flagged.where(isnull("leads"))
    if duplicate_lookup.measures["repeated_leaders"]:
        deduplicated = deduplicated.union(
            flagged.where("leads").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's near-duplicate group, using an 85% Jaccard threshold on five-word shingles."""
    return group_near_duplicates(read_documents(spark, tables), percent=85)
