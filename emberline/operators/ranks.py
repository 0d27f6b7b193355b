"""Exact ranks and order statistics of groups that are too large for one task to sort."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, struct

from emberline.operators.joins import LookupTable
from emberline.session import run_concurrently
from emberline.sources.storage import materialize


def with_cumulative_weight(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], weight_col: str
) -> DataFrame:
    """Add ``before``, the cumulative weight of the group's preceding rows, and ``total``, the group's total weight.

    A window over ``keys`` would sort each group in a single task. Instead, rows are range-partitioned evenly,
    each partition is summed independently, and only the partition subtotals are combined per group.
    ``order_cols`` should be unique within a group, so aggregate duplicate values first. Null keys form a group.
    """
    partition_key = struct(*keys, spark_partition_id().alias("_number"))
    # Range boundaries come from random sampling, so materialize to give both consumers the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_cols).withColumn("_slice", partition_key)
    )
    group_window = Window.partitionBy(*(f"_slice.{key}" for key in keys))
    offsets = (
        partitioned.groupBy("_slice")
        .agg(F.sum(weight_col).alias("_weight"))
        .select(
            "_slice",
            (
                F.sum("_weight").over(group_window.orderBy("_slice._number"))
                - col("_weight")
            ).alias("_offset"),
            F.sum("_weight").over(group_window).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    preceding_weight = (
        col("_offset") + F.sum(weight_col).over(running_window) - col(weight_col)
    )
    return (
        LookupTable(offsets)
        .join(partitioned, ["_slice"])
        .select(*df.columns, preceding_weight.alias("before"), "total")
    )


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct values with their count (``copies``), rows ``before`` them and the group ``total``."""
    return with_cumulative_weight(
        df.groupBy(*keys, value_col).agg(count("*").alias("copies")),
        keys,
        [value_col],
        "copies",
    )


def covers_position(position: Column) -> Column:
    """Return whether a ``rank_distinct_values`` row holds the value at the 1-based ``position`` in ascending order."""
    return (col("before") < position) & (position <= col("before") + col("copies"))


def with_ranks(df: DataFrame) -> DataFrame:
    """Add ``NAME_rank`` for each column. All columns must hold finite doubles. Ties get their average rank.

    Rows are aggregated to value counts before shuffling and ranking, and each column joins its own rank lookup.
    Low-cardinality columns, which most measurements are, therefore never shuffle the input rows.
    """
    ranked = rank_distinct_values(
        df.unpivot([], df.columns, "name", "value"), ["name"], "value"
    )
    ranks = materialize(
        ranked.selectExpr("name", "value", "before + (copies + 1) / 2 AS rank")
    )

    def build_rank_lookup(name: str) -> LookupTable:
        return LookupTable(
            ranks.where(col("name") == name).drop("name").toDF(name, f"{name}_rank")
        )

    input_df, columns = df, df.columns
    for name, lookup in zip(
        columns,
        run_concurrently(
            df.sparkSession, *(partial(build_rank_lookup, name) for name in columns)
        ),
    ):
        df = lookup.join(df, [name], keys_from=input_df)
    return df.select(*columns, *(f"{name}_rank" for name in columns))
