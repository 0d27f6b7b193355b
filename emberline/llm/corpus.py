"""Corpus table readers, shared column expressions and bounded sampling of labelled documents."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    regexp_count,
    struct,
    xxhash64,
)

from emberline.sources.storage import materialize_measuring
from emberline.sources.tables import table_path

# Word delimiters, for use inside a regex character class: space, tab and the ASCII line breaks.
WHITESPACE_CHARACTERS = r"\x20\x09-\x0D"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def read_training_labels(
    spark: SparkSession, tables_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (as ``label``) from the labels table, excluding held-out documents."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return labels.where(~is_held_out()).select("doc_id", col(label_col).alias("label"))


def is_held_out() -> Column:
    """Check whether ``doc_id`` falls in the 20% evaluation split. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def word_count() -> Column:
    return regexp_count(text_or_empty(), lit(f"[^{WHITESPACE_CHARACTERS}]+")).cast(
        "long"
    )


def document_key() -> Column:
    """Build a non-null join key that distinguishes documents with the same id but different text."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash"))


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def pack_row(col_names: Iterable[str], without: Iterable[str] = ()) -> Column:
    """Pack columns into a ``row`` struct to avoid name collisions with temporary columns. Unpack with ``row.*``."""
    return struct(
        *(quoted_col(name) for name in col_names if name.lower() not in without)
    ).alias("row")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing any existing column of the same name."""
    field_names = df.select(struct_col).schema[0].dataType.names
    return df.select(
        pack_row(df.columns, without=field_names), struct_col.alias("fields")
    ).select("row.*", "fields.*")


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int,
    size: Column | None = None,
    max_size: int = 0,
) -> DataFrame:
    """Sample ``text`` and ``label`` for up to ``max_documents`` whole documents, capping total ``size`` at ``max_size``.

    Sampling is deterministic: documents are selected in order of ``draw``, a hash of their id. Null ids, empty texts and
    labels other than 0 and 1 are dropped. Repeated ids are deduplicated to their maximum label and minimum text.
    """
    sampled_labels = (
        labels.where(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_documents)
    )
    texts = (
        docs.select("doc_id", "text")
        .where(col("text") != "")
        .join(broadcast(sampled_labels), "doc_id")
    )
    size = lit(0) if size is None else size
    sample, metrics = materialize_measuring(
        texts.groupBy("draw", "label").agg(F.min("text").alias("text")),
        size=F.sum(size),
    )
    if (metrics["size"] or 0) > max_size:
        sizes = sample.select("draw", size.alias("size")).toArrow().sort_by("draw")
        cutoff_index = np.searchsorted(
            np.cumsum(sizes["size"].to_numpy()), max_size, side="right"
        )
        sample = sample.where(col("draw") < sizes["draw"][int(cutoff_index)].as_py())
    return sample.coalesce(docs.sparkSession.sparkContext.defaultParallelism)
