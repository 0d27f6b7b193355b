"""Skew-aware joins between a large table and a table whose size is not known in advance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from emberline.session import broadcast_bytes, rows_per_task
from emberline.sources.storage import materialize_measuring

_WORD_BYTES = 8
# Expected number of sampled rows, during hot key detection, for a key that fills one task.
_SAMPLE_HITS = 64
_HOT_KEY_BYTES = 16 << 20
_STREAM_SALTS = 32


def _size_in_bytes_sql(expr: str, data_type: DataType, depth: int = 0) -> str | int:
    """Estimate a value's size in bytes, as an int for fixed-width types and a SQL expression otherwise."""
    if isinstance(data_type, StringType | BinaryType):
        return f"coalesce(octet_length({expr}), 0) + {2 * _WORD_BYTES}L"
    if isinstance(data_type, StructType):
        prefix = f"{expr}." if expr else ""
        sizes = [
            2 * _WORD_BYTES,
            *(
                _size_in_bytes_sql(f"{prefix}`{field.name}`", field.dataType, depth)
                for field in data_type
            ),
        ]
        return (
            sum(sizes)
            if all(isinstance(size, int) for size in sizes)
            else " + ".join(map(str, sizes))
        )
    if isinstance(data_type, ArrayType):
        item_var = f"item{depth}"
        acc_var = f"total{depth}"
        size = _size_in_bytes_sql(item_var, data_type.elementType, depth + 1)
        if isinstance(size, int):
            return f"coalesce(array_size({expr}), 0) * {size}L + {3 * _WORD_BYTES}"
        return f"coalesce(aggregate({expr}, 0L, ({acc_var}, {item_var}) -> {acc_var} + {size}), 0) + {3 * _WORD_BYTES}"
    return _WORD_BYTES


class LookupTable:
    """A materialized table that uses its measured size to choose a safe join strategy.

    If it fits the broadcast limit, it is broadcast and the large side is not shuffled. Otherwise both sides are
    shuffled and the large side's hot keys are salted to limit the rows per key in each task. Additional numeric
    aggregates passed as ``measures`` are computed in the same pass.
    """

    def __init__(self, df: DataFrame, **measures: Column):
        size = F.expr(f"sum({_size_in_bytes_sql('', df.schema)})")
        self.rows, self.measures = materialize_measuring(
            df, count=count("*"), size=size, **measures
        )
        self.count: int = self.measures["count"]
        self.size: int = self.measures["size"] or 0
        self.is_small = self.size <= broadcast_bytes(df.sparkSession)

    def join(
        self,
        large_df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        keys_from: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``large_df`` to this table. Supports ``inner``, ``left``, ``left_semi`` and ``left_anti`` joins.

        ``keys_from`` is an optional cheaper DataFrame with the same keys as ``large_df``, used to detect hot keys.
        """
        if self.is_small:
            return large_df.join(broadcast(self.rows), list(on), how)
        return salted_join(large_df, self.rows, on, how, keys_from)


def salted_join(
    large_df: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
    key_rows: int | None = None,
) -> DataFrame:
    """Shuffle join with each key of ``large_df`` capped at about ``key_rows`` rows per task; lower it for wide rows."""
    on, spark = list(on), large_df.sparkSession
    if large_df.isStreaming:
        # A stream cannot be sampled for hot keys in advance, so salt every key.
        sides = [
            side.withColumn("_salts", lit(_STREAM_SALTS))
            for side in (large_df, other_df)
        ]
    else:
        hot_keys = _find_hot_keys(
            large_df if keys_from is None else keys_from,
            on,
            key_rows or rows_per_task(spark),
        )
        if hot_keys is None:
            return large_df.join(other_df.hint("merge"), on, how)
        sides = [_with_salt_counts(side, hot_keys, on) for side in (large_df, other_df)]
    # Unlike a random salt, a hash is deterministic across task retries. Including the partition ID
    # also spreads exact duplicate rows.
    salted = sides[0].withColumn(
        "_salt",
        pmod(xxhash64(*_hashable_columns(large_df), spark_partition_id()), "_salts"),
    )
    replicated = sides[1].withColumn(
        "_salt", F.expr("explode(sequence(0L, _salts - 1))")
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts").hint("merge"), [*on, "_salt"], how)
        .drop("_salt")
    )


def _hashable_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]


def _with_salt_counts(df: DataFrame, hot_keys: DataFrame, on: list[str]) -> DataFrame:
    """Add the salt count ``_salts`` to each row. Null-safe, because null keys never match but still cause skew."""
    aliased_keys = hot_keys.select(
        *(col(name).alias(f"_hot{i}") for i, name in enumerate(on)), "_salts"
    )
    condition = [col(name).eqNullSafe(col(f"_hot{i}")) for i, name in enumerate(on)]
    return df.join(aliased_keys, condition, "left").select(
        *df.columns, coalesce("_salts", lit(1)).alias("_salts")
    )


def skew_sample_fraction(max_rows: int) -> float:
    """Return the sampling fraction needed to detect keys with more than ``max_rows`` rows."""
    return min(1.0, _SAMPLE_HITS / max_rows)


def _find_hot_keys(df: DataFrame, on: list[str], max_rows: int) -> DataFrame | None:
    """Return the keys with too many rows for one task and their salt count ``_salts``, or None if there are none.

    Keys are detected from a small random sample, which affects only the partitioning, never the join result.
    If there are too many hot keys to broadcast, the threshold is raised.
    """
    while True:
        fraction = skew_sample_fraction(max_rows)
        salt_count = ceil(count("*") / (fraction * max_rows)).alias("_salts")
        hot_keys = LookupTable(
            df.select(*on)
            .sample(fraction, seed=0)
            .groupBy(*on)
            .agg(salt_count)
            .where("_salts > 1")
        )
        if hot_keys.count == 0:
            return None
        if hot_keys.size <= _HOT_KEY_BYTES:
            return broadcast(hot_keys.rows)
        max_rows *= 8
