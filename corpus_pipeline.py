"""Turn raw documents into packed training sequences in five stages, writing each to Parquet before the next starts.

    spark-submit corpus_pipeline.py --tables data/ --output run/

Every stage except the last preserves its input columns. The first stage requires 50 words, so it drops null and empty
texts; the second drops duplicate rows. A null source is mixed like any other, and deduplication prefers non-null ids.
Texts are never truncated before packing, and an empty input produces an empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from emberline.llm.corpus import read_documents, word_count
from emberline.llm.exact_dedup import drop_exact_duplicates
from emberline.llm.mixing import assign_cyclic_weights, mix_sources
from emberline.llm.near_dedup import drop_near_duplicates
from emberline.llm.packing import build_packing_layout
from emberline.llm.quality_rules import corpus_quality_rules, drop_low_quality
from emberline.session import get_session
from emberline.sources.storage import resolve_output_folder, write_parquet


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the fixed quality rules and those learned from the labelled corpus in ``sf_dir``."""
    return drop_low_quality(docs, corpus_quality_rules(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near-duplicates, linked by 80 percent overlap of five-word shingles."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to 1.5 times the word count with cyclic source weights 3, 1, 2. Each document appears at most twice."""
    return mix_sources(docs, assign_cyclic_weights(docs), word_count())


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a 2048-token sequence."""
    return build_packing_layout(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Process the documents in ``sf_dir``, writing one table per stage under ``output``, and return the final result."""
    output_dir = resolve_output_folder(spark, output, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the table of each stage"
    )
    arguments = parser.parse_args()
    run(get_session(), arguments.tables, arguments.output)
