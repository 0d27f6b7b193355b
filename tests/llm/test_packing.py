"""Tests that packing preserves every token and that its lower bounds never exceed the optimum."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from emberline.llm.packing import (
    TOKENIZER,
    assemble_sequences,
    best_fit_decreasing,
    lower_bound,
    pack_pieces,
    packed_documents,
    build_packing_layout,
)
from emberline.llm.tokens import tokenize_into_pieces, get_tokenizer_path
from emberline.sources.tables import create_small_dataframe
from tests.llm.support import (
    assert_extra_columns_preserved,
    column_by_id,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "It's 12,345.6 o'clock; we'll ' s see!!! 'S 'LL",
    "ΟΔΟΣ İstanbul é ́e ẞ ǅ",
    "no break wide\x85next\x1cfield​hidden   　",
    "日本語のテキスト 🙂🙂 \0",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <| endoftext|>",
    "x" * 3000,
    "very long " * 30_000,
]


def encode_token_ids(texts, tokenizer_name=TOKENIZER):
    encodings = Tokenizer.from_file(get_tokenizer_path(tokenizer_name)).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 0] for encoding in encodings]


def expected_pieces(rows):
    for (doc_id, _), ids in zip(rows, encode_token_ids(text for _, text in rows)):
        for start in range(0, len(ids), 2048):
            piece = np.array(ids[start : start + 2048], "<u4")
            yield doc_id, start // 2048, start, len(piece), zlib.crc32(piece.tobytes())


def validate_and_count_sequences(packed: pd.DataFrame, capacity: int) -> int:
    """Assert that every sequence is contiguous and within capacity, and return the sequence count."""
    packed = packed.sort_values(["sequence_id", "offset"])
    ends = packed.groupby("sequence_id")["length"].cumsum()
    assert (
        ends == packed["offset"] + packed["length"]
    ).all() and ends.max() <= capacity
    return packed["sequence_id"].nunique()


def min_sequence_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    placements = [
        (*loads[:i], load + first, *loads[i + 1 :])
        for i, load in enumerate(loads)
        if load + first <= capacity
    ]
    return min(
        min_sequence_count(rest, capacity, option)
        for option in [*placements, (*loads, first)]
    )


def test_optimum_is_between_lower_bound_and_best_fit():
    rng = np.random.default_rng(0)
    tighter_bound_count = 0
    for _ in range(400):
        capacity = int(rng.integers(5, 40))
        lengths = rng.integers(1, capacity + 1, 7)
        loads = np.bincount(best_fit_decreasing(lengths, capacity), lengths)
        assert loads.max() <= capacity
        assert (
            lower_bound(lengths, capacity)
            <= min_sequence_count(lengths.tolist(), capacity)
            <= len(loads)
        )
        tighter_bound_count += lower_bound(lengths, capacity) > math.ceil(
            lengths.sum() / capacity
        )
    assert tighter_bound_count > 50
    assert lower_bound(np.full(100, 34), 100) == 50


def test_best_fit_prefers_tightest_sequence_over_first_fit():
    assert best_fit_decreasing(np.array([1, 14, 9, 10]), 20).tolist() == [1, 0, 1, 1]


def test_packs_sample_corpus(spark, tables):
    packed = packed_documents(spark, tables).toArrow()
    assert_same_rows(
        packed.select(range(5)),
        expected_pieces(list(column_by_id(tables, "documents", "text").items())),
    )
    assert (
        validate_and_count_sequences(packed.to_pandas(), 2048)
        <= math.ceil(packed["length"].to_numpy().sum() / 2048) + 1
    )


def test_edge_case_token_ids_match_tokenizer(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "twice"),
        (None, "twice"),
        (50, "a " * 2047),
        (51, "a " * 2048),
    ]
    packed = build_packing_layout(
        with_conflicting_columns(
            make_documents_df(spark, rows), "piece", "length", "ids", "offset"
        )
    ).toArrow()
    assert_same_rows(packed.select(range(5)), expected_pieces(rows))
    validate_and_count_sequences(packed.to_pandas(), 2048)


def test_pieces_round_trip_through_assembled_sequences(spark):
    tokenizer_name = "byte_bpe_50k.json"
    texts = EDGE_CASE_TEXTS[:-1]
    pieces = tokenize_into_pieces(
        make_documents_df(spark, enumerate(texts)),
        get_tokenizer_path(tokenizer_name),
        capacity=16,
    )
    actual = Counter()
    for row in assemble_sequences(pack_pieces(pieces, capacity=16)).collect():
        piece_tokens = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        actual.update(
            (doc_id, *ids.tolist())
            for doc_id, ids in zip(row.doc_ids, piece_tokens, strict=True)
        )
    expected = encode_token_ids(texts, tokenizer_name)
    assert actual == Counter(
        (n, *ids[i : i + 16])
        for n, ids in enumerate(expected)
        for i in range(0, len(ids), 16)
    )


def test_exchange_rounds_reduce_sequence_count_for_partitions_above_lower_bound(spark):
    lengths = np.random.default_rng(0).integers(18, 60, 1500).tolist()
    pieces = with_conflicting_columns(
        create_small_dataframe(spark, enumerate(lengths), "piece long, length long"),
        "Offset",
        "partition",
    )
    baseline, exchanged = (
        pack_pieces(pieces, 100, partition_pieces=50, rounds=rounds).toArrow()
        for rounds in (0, 3)
    )
    assert_extra_columns_preserved(exchanged)
    assert_same_rows(exchanged.select(["piece", "length"]), enumerate(lengths))
    baseline = baseline.to_pandas()
    exchanged = exchanged.to_pandas()
    assert validate_and_count_sequences(exchanged, 100) < validate_and_count_sequences(
        baseline, 100
    )
    for _, partition in exchanged.groupby("partition"):
        assert (
            set(partition["partition_sequences"])
            == {partition["sequence_id"].nunique()}
            and len(partition) < 100
        )
        assert set(partition["partition_bound"]) == {
            lower_bound(partition["length"].to_numpy(), 100)
        }
    already_optimal = baseline[
        baseline["partition_sequences"] == baseline["partition_bound"]
    ]
    assert len(already_optimal.merge(exchanged)) == len(already_optimal) > 0


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(Exception, match="must be from 1 to 2048"):
        pack_pieces(create_small_dataframe(spark, [(length,)], "length long"))


def test_handles_empty_input(spark):
    assert build_packing_layout(make_documents_df(spark, [])).isEmpty()
