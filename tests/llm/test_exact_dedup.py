"""Test that exact deduplication matches a plain group-by, regardless of range partition boundaries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from emberline.llm import duckdb_sql, exact_dedup
from emberline.llm.corpus import pack_row
from emberline.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_copy_groups,
    mark_exact_duplicates,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_documents_df,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan

LONG_TEXT = "word " * 400_000
# Each case is an input doc_id and text, followed by the expected keep_id, group_size and kept flag.
CASES = [
    (5, "a b", 2, 4, False),
    (2, "a \t\r\n b", 2, 4, True),
    (7, "a\x0bb", 2, 4, False),
    (None, "a b", 2, 4, False),
    (8, " a b", 8, 1, True),
    (9, "a b", 9, 1, True),
    (10, "A b", 10, 1, True),
    (12, None, 11, 2, False),
    (11, "", 11, 2, True),
    (13, "\0", 13, 1, True),
    (14, "twice", 14, 2, True),
    (14, "twice", 14, 2, False),
    (None, "nameless", None, 2, True),
    (None, "nameless", None, 2, False),
    (15, LONG_TEXT + "x", 15, 2, True),
    (16, LONG_TEXT + "y", 16, 1, True),
    (17, LONG_TEXT + " x", 15, 2, False),
]


def test_matches_duckdb_on_sample_corpus(spark, tables):
    assert_same_rows(
        exact_copy_groups(spark, tables), run_sql(duckdb_sql.EXACT_COPY_GROUPS, tables)
    )


@pytest.mark.parametrize("ranges", [1, 4, 40])
def test_deduplicates_edge_case_rows(spark, ranges):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [case[:2] for case in CASES]), "kept", "KEEP_ID"
    )
    marked = mark_exact_duplicates(docs_df, ranges=ranges).drop("text").toArrow()
    assert_extra_columns_preserved(marked)
    assert_same_rows(
        marked.select(["doc_id", "keep_id", "group_size", "kept"]),
        [(c[0], *c[2:]) for c in CASES],
    )
    deduped_df = drop_exact_duplicates(docs_df, ranges)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [case[:2] for case in CASES if case[-1]]
    )


def test_skewed_text_is_split_across_ranges_but_forms_one_group(spark):
    docs_df = spark.range(0, 6000, 1, 4).selectExpr(
        "id AS doc_id", "if(id % 2 = 1, 'same', concat('text ', id)) AS text"
    )
    runs_df = exact_dedup._assign_duplicate_runs(
        docs_df, pack_row(["doc_id"]), ranges=12
    )
    assert runs_df.groupBy("range").count().agg(F.max("count")).first()[0] < 1000
    plan = get_executed_plan(runs_df)
    assert plan.count("Exchange") == 1 and "Python" not in plan
    duplicates_df = mark_exact_duplicates(docs_df, ranges=12).where("text = 'same'")
    assert_same_rows(
        duplicates_df.groupBy("keep_id", "group_size", "kept").count(),
        [(1, 3000, True, 1), (1, 3000, False, 2999)],
    )


def test_handles_empty_input(spark):
    assert mark_exact_duplicates(make_documents_df(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()
