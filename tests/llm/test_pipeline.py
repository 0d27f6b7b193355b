"""End-to-end tests that the packed sequences reflect the output of every pipeline stage."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from emberline.llm.corpus import read_documents
from emberline.sources.storage import write_parquet
from tests.llm.support import (
    assert_extra_columns_preserved,
    random_low_quality_text,
    random_prose,
    with_conflicting_columns,
    write_corpus,
)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    clean = [
        (doc_id, random_prose(rng, 8), ("a", "b", None)[doc_id % 3])
        for doc_id in range(60)
    ]
    low_quality = [
        *((100 + n, random_low_quality_text(rng, 0), "a") for n in range(30)),
        (130, None, "a"),
        (131, "", None),
        (132, "Few.", "b"),
    ]
    exact_duplicates = [
        clean[0],
        (200, clean[1][1].replace(" ", "  "), "a"),
        (None, clean[2][1], "b"),
    ]
    near_duplicates = [
        (300, f"{clean[3][1]} Extra.", "b"),
        (301, f"Extra. {clean[3][1]}", None),
    ]
    labels = [(row[0], int(row in clean), 0) for row in (*clean, *low_quality)]
    tables = write_corpus(
        tmp_path / "tables",
        [*clean, *low_quality, *exact_duplicates, *near_duplicates],
        labels,
    )

    packed = corpus_pipeline.run(spark, tables, f"{tmp_path}/run")

    def read_stage_output(stage):
        return Counter(
            tuple(row.values())
            for row in pq.read_table(tmp_path / "run" / stage).to_pylist()
        )

    assert read_stage_output("quality_rules") == Counter(
        [*clean, *exact_duplicates, *near_duplicates]
    )
    assert read_stage_output("exact_dedup") == Counter([*clean, *near_duplicates])
    assert read_stage_output("near_dedup") == Counter(clean)
    mix = read_stage_output("source_mix")
    assert mix.keys() <= set(clean) and set(mix.values()) == {1, 2}
    target_words = 1.5 * sum(len(text.split()) for _, text, _ in clean)
    assert (
        abs(sum(len(text.split()) for _, text, _ in mix.elements()) - target_words)
        < 0.01 * target_words
    )
    assert dict(packed.where("piece = 0").groupBy("doc_id").count().collect()) == {
        row[0]: n for row, n in mix.items()
    }


def test_stages_handle_extra_columns_and_very_long_text(spark, tmp_path):
    tables = write_corpus(
        tmp_path / "tables", [(None, random_prose(random.Random(1), 10_000), None)]
    )
    docs = with_conflicting_columns(
        read_documents(spark, tables),
        "kept",
        "size",
        "copies",
        "n_words",
        "component_id",
        "length",
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        input_dtypes = docs.dtypes
        docs = write_parquet(stage(spark, docs, tables), f"{tmp_path}/{name}")
        assert docs.dtypes == input_dtypes
        assert_extra_columns_preserved(docs.toArrow())
    assert pack(spark, docs, tables).agg(F.max("piece")).first()[0] > 100


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
