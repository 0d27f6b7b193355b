"""Tests comparing the join, graph, rank, range, sampling and classification operators with plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from emberline.operators.breaks import natural_breaks
from emberline.operators.components import connected_components
from emberline.operators.intervals import sum_over_ranges
from emberline.operators.joins import LookupTable
from emberline.operators.ranks import rank_distinct_values, with_ranks
from emberline.operators.sampling import stratified_sample
from emberline.session import BROADCAST_BYTES, ROWS_PER_TASK, settings
from emberline.sources.tables import create_small_dataframe
from tests.support import (
    assert_same_rows,
    find_connected_components,
    executed_plans,
    min_sum_squared_error,
    get_executed_plan,
    collect_rows,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, either_size, how):
    large_df = spark.range(3000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 4 WHEN id % 7 > 0 THEN id % 50 END AS key", "id"
    )
    lookup_df = spark.range(40).selectExpr(
        "nullif(id % 30 * 2, 8) AS key", "id AS value"
    )
    assert_same_rows(
        LookupTable(lookup_df).join(large_df, ["key"], how),
        large_df.join(lookup_df, "key", how),
    )


def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(spark):
    wide_df = spark.range(10).selectExpr(
        "id", "array(struct(repeat('x', 1000))) AS nested"
    )
    for threshold, is_broadcast in ((20_000, True), (10_000, False)):
        with settings(spark, {BROADCAST_BYTES: str(threshold)}):
            assert (
                "Broadcast"
                in get_executed_plan(LookupTable(wide_df).join(spark.range(5), ["id"]))
            ) == is_broadcast


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_hot_key_is_spread_across_partitions(spark, hot):
    skewed_df = spark.range(30_000).selectExpr(
        f"if(id % 3 = 0, {hot}, id) AS key", "id"
    )
    with settings(
        spark, {BROADCAST_BYTES: "0", ROWS_PER_TASK: "200", **NO_COALESCE_CONF}
    ):
        joined_df = LookupTable(spark.range(30_000).toDF("key")).join(
            skewed_df, ["key"], "left"
        )
        partition_sizes = [
            size
            for _, size in collect_rows(joined_df.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 6_000


def test_streaming_hot_key_is_spread_across_partitions(spark, tmp_path):
    spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id").write.parquet(
        f"{tmp_path}/inbox"
    )
    stream_df = spark.readStream.schema("key bigint, id bigint").parquet(
        f"{tmp_path}/inbox"
    )
    with settings(spark, {BROADCAST_BYTES: "0", **NO_COALESCE_CONF}):
        joined_df = (
            LookupTable(spark.range(30_000).toDF("key"))
            .join(stream_df, ["key"])
            .select(spark_partition_id().alias("task"))
        )
        writer = joined_df.writeStream.trigger(availableNow=True).option(
            "checkpointLocation", f"{tmp_path}/progress"
        )
        writer.start(f"{tmp_path}/out").awaitTermination()
    partition_sizes = [
        size
        for _, size in collect_rows(
            spark.read.parquet(f"{tmp_path}/out").groupBy("task").count()
        )
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 6_000


def test_salted_join_works_without_adaptive_execution(spark):
    skewed_df = spark.range(3000).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS key", "id"
    )
    with settings(
        spark,
        {
            BROADCAST_BYTES: "0",
            ROWS_PER_TASK: "100",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        key_counts_df = skewed_df.groupBy("key").count()
        assert_same_rows(
            LookupTable(key_counts_df).join(skewed_df, ["key"]),
            skewed_df.join(key_counts_df, "key"),
        )


def test_connected_components_of_long_chains_stars_and_random_edges(spark, either_size):
    rng = random.Random(1)
    chain = rng.sample(range(600), 600)
    edges = [*zip(chain, chain[1:]), *((1500, n) for n in range(1000, 1400)), (-7, -7)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)
    ]
    rng.shuffle(edges)
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert_same_rows(
        components_df,
        find_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items(),
    )


def test_ranks_continue_across_partitions(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot", "hot", "hot", "other", None]), rng.randrange(150))
        for _ in range(2000)
    ]
    counts = Counter(rows)
    totals = Counter(key for key, _ in rows)
    expected = [
        (
            key,
            value,
            count,
            sum(n for (k, v), n in counts.items() if k == key and v < value),
            totals[key],
        )
        for (key, value), count in counts.items()
    ]
    with settings(spark, NO_COALESCE_CONF):
        assert_same_rows(
            rank_distinct_values(
                create_small_dataframe(spark, rows, "key string, value int"),
                ["key"],
                "value",
            ),
            expected,
        )


def test_every_row_is_ranked_in_every_column(spark, either_size):
    rng = np.random.default_rng(2)
    skewed_values = np.where(
        rng.random(900) < 0.4,
        rng.choice([0.0, -0.0], 900),
        rng.normal(0, 1, 900).round(1),
    )
    input_pdf = pd.DataFrame(
        {"hot": skewed_values, "unique": 1e8 + rng.random(900), "constant": 1.5}
    )
    ranked_df = with_ranks(
        create_small_dataframe(
            spark, input_pdf.to_numpy(), "hot double, unique double, constant double"
        )
    )
    assert ranked_df.columns == [*input_pdf, *input_pdf.add_suffix("_rank")]
    assert_same_rows(ranked_df, np.hstack([input_pdf, input_pdf.rank()]).tolist())


@pytest.mark.parametrize("days", [1, 16, 21])
def test_sums_over_every_possible_range(spark, days):
    def offset_to_date(offset):
        return date(2020, 1, 1) + timedelta(days=offset)

    daily_values = {n: 2**n for n in range(days) if n != 5}
    ranges = [
        (start, end) for start in range(-2, days + 2) for end in range(-2, days + 2)
    ]
    sums_df = sum_over_ranges(
        create_small_dataframe(
            spark,
            [
                ("a", offset_to_date(start), offset_to_date(end))
                for start, end in ranges
            ],
            "key string, start date, end date",
        ),
        create_small_dataframe(
            spark,
            [("a", offset_to_date(n), value) for n, value in daily_values.items()],
            "key string, day date, value bigint",
        ),
        ["key"],
        ["value"],
    )
    expected = [
        (
            "a",
            offset_to_date(s),
            offset_to_date(e),
            sum(daily_values.get(n, 0) for n in range(s, e + 1)) or None,
        )
        for s, e in ranges
    ]
    assert_same_rows(sums_df, expected)


def test_stratified_sample_has_exact_sizes_and_ignores_row_order(spark, either_size):
    rows = [*(("many", n) for n in range(5000)), *[("copies", None)] * 701, ("one", 1)]

    def draw_sample(input_rows, seed):
        df = create_small_dataframe(spark, input_rows, "stratum string, value int")
        return Counter(
            collect_rows(stratified_sample(df, "stratum", Fraction(1, 10), seed))
        )

    sample = draw_sample(rows, seed=1)
    assert Counter((stratum, weight) for stratum, _, weight in sample.elements()) == {
        ("many", 10.0): 500,
        ("copies", 701 / 71): 71,
        ("one", 1.0): 1,
    }
    values = [value for stratum, value, _ in sample if stratum == "many"]
    assert len(values) == 500
    assert abs(sum(value < 2500 for value in values) - 250) < 2.5 * math.sqrt(500)
    assert draw_sample(rows[::-1], seed=1) == sample != draw_sample(rows, seed=2)


def test_stratified_sample_is_identical_with_and_without_broadcast(spark):
    df = spark.range(6000).selectExpr(
        "'all' AS stratum", "if(id < 3000, id, id % 100) AS a", "bigint(NULL) AS b"
    )
    df = df.union(df.select("stratum", "b", "a"))
    with executed_plans(spark) as plans:
        sample = collect_rows(stratified_sample(df, "stratum", Fraction(1, 100), 0))
    assert len(sample) == 120
    assert all(
        "BroadcastHashJoin" in plan
        for plan in plans
        if re.search(r"hashpartitioning\([^)]*\ba#", plan)
    )
    with settings(spark, {BROADCAST_BYTES: "0"}):
        assert_same_rows(stratified_sample(df, "stratum", Fraction(1, 100), 0), sample)


@pytest.mark.parametrize("spread", [0.1, 1.0, 4.0])
def test_natural_breaks_are_near_optimal(spark, spread):
    values = np.random.default_rng(3).lognormal(0, spread, 1500)
    breaks = natural_breaks(
        create_small_dataframe(spark, zip(values), "v double"), "v", 5
    )
    classes = np.searchsorted(breaks, values, side="right")
    squared_error = sum(
        values[classes == class_id].var() * (classes == class_id).sum()
        for class_id in range(5)
    )
    assert squared_error <= 1.02 * min_sum_squared_error(values, 5)


@pytest.mark.parametrize(
    ("values", "breaks"),
    [([], []), ([2.0, 2.0], []), ([-1.0, 3.0, 3.0, 1e12], [3.0, 1e12])],
)
def test_low_cardinality_input_gets_one_class_per_value(spark, values, breaks):
    assert (
        natural_breaks(create_small_dataframe(spark, zip(values), "v double"), "v", 5)
        == breaks
    )
