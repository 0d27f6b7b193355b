"""Sum values over many date ranges without joining each range to each of its days.

Days are pre-aggregated into aligned blocks of 1, 2, 4, 8, ... days, as in a segment tree. Any range is the union of
at most two blocks of each length, so even a long range needs only a few equi-join lookups. Unlike a difference of
prefix sums, the result does not lose precision to very large values outside the range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, unix_date

from emberline.operators.joins import LookupTable
from emberline.sources.storage import materialize_measuring


def sum_over_ranges(
    ranges_df: DataFrame,
    daily_df: DataFrame,
    join_keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Sum ``value_cols`` over the ``daily_df`` rows that fall within each range and match it on ``join_keys``.

    Ranges must be distinct and run from ``start`` to ``end`` inclusive. Daily rows have a ``day`` column. A range with
    no matching rows gets null sums.
    """
    daily_df, metrics = materialize_measuring(
        daily_df, first=F.min(unix_date("day")), last=F.max(unix_date("day"))
    )
    first_day = metrics["first"] or 0
    num_days = (metrics["last"] or 0) - first_day + 1
    levels_expr = f"explode(sequence(0, {num_days.bit_length() - 1})) AS _level"
    sum_exprs = [F.sum(name).alias(name) for name in value_cols]
    block_sums_df = (
        daily_df.selectExpr("*", levels_expr)
        .groupBy(
            *join_keys,
            "_level",
            expr(f"shiftright(unix_date(day) - {first_day}, _level) AS _block"),
        )
        .agg(*sum_exprs)
    )
    # At each level, blocks in [_low, _high) lie entirely within the range. Select the blocks at either end that do not
    # combine into a block of the next level. Level 0 rows are always kept so that empty ranges stay in the output.
    range_blocks_df = (
        ranges_df.selectExpr("*", levels_expr)
        .selectExpr(
            "*",
            f"shiftright(greatest(unix_date(start) - {first_day}, 0) + shiftleft(1, _level) - 1, _level) AS _low",
            f"shiftright(least(unix_date(end) - {first_day} + 1, {num_days}), _level) AS _high",
        )
        .where("_level = 0 OR _low < _high")
        .selectExpr(
            *ranges_df.columns,
            "_level",
            """explode(array(
                   CASE WHEN start <= end AND _low < _high AND _low % 2 = 1 THEN _low END,
                   CASE WHEN start <= end AND _low < _high AND _high % 2 = 1 THEN _high - 1 END)) AS _block""",
        )
        .where("_level = 0 OR _block IS NOT NULL")
    )
    return (
        LookupTable(block_sums_df)
        .join(range_blocks_df, [*join_keys, "_level", "_block"], "left")
        .groupBy(*ranges_df.columns)
        .agg(*sum_exprs)
    )
