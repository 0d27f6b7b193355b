"""Tests that merged BWTs match a global suffix sort and that removed bytes match a brute-force window count."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberline.llm import repeats
from emberline.llm.anchors import segments
from emberline.llm.bwt import merge_transforms, build_suffix_array
from emberline.llm.repeats import remove_repeats, repeated_passages
from emberline.llm.texts import Spans
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_text_block,
    column_by_id,
    make_documents_df,
    random_prose,
    with_conflicting_columns,
    words,
    write_corpus,
)
from tests.support import assert_same_rows


def brute_force_remove_repeats(rows, window):
    """Yield each row's id, size in bytes, removed ranges and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                removed_mask[i : i + window] = True
        yield doc_id, len(text), list(zip(*Spans.where(removed_mask))), np.frombuffer(
            text, np.uint8
        )[~removed_mask].tobytes()


def brute_force_repeated_ranges(rows, window, passage_words):
    """Yield each row's id and the byte ranges that are removed or belong to a repeated passage."""
    passages = []
    for _, text in rows:
        matches = list(re.finditer(rb"[^\x20\x09-\x0D]+", (text or "").encode()))
        doc_words = [match[0] for match in matches]
        bounds = enumerate(zip(matches, matches[passage_words - 1 :]))
        passages.append(
            [
                (b" ".join(doc_words[i : i + passage_words]), a.start(), b.end())
                for i, (a, b) in bounds
            ]
        )
    passage_counts = Counter(
        passage for doc_passages in passages for passage, _, _ in doc_passages
    )
    for (doc_id, size, removed, _), doc_passages in zip(
        brute_force_remove_repeats(rows, window), passages
    ):
        repeated_mask = np.zeros(size, bool)
        for start, stop in [
            *removed,
            *(
                bounds
                for passage, *bounds in doc_passages
                if passage_counts[passage] > 1
            ),
        ]:
            repeated_mask[start:stop] = True
        yield doc_id, list(zip(*Spans.where(repeated_mask)))


def assert_passages_match_brute_force(docs, rows, window, passage_words, **options):
    result = assert_matches_brute_force(
        docs, rows, window, passage_words=passage_words, **options
    )
    assert_same_rows(
        result.select(["doc_id", "repeated"]),
        brute_force_repeated_ranges(rows, window, passage_words),
    )
    return result


def assert_matches_brute_force(docs, rows, window, **options):
    result = remove_repeats(docs, window, **options).toArrow()
    assert_same_rows(
        result.select(["doc_id", "n_bytes", "removed", "kept_bytes"]),
        brute_force_remove_repeats(rows, window),
    )
    return result


@pytest.mark.parametrize("depth", [1, 3, 12, 40])
def test_merge_sorts_suffixes_and_computes_common_prefix_lengths(depth):
    rng = random.Random(depth)
    for _ in range(60):
        strings = [
            [bytes(rng.choices(b"aab", k=rng.randrange(30))) for _ in range(3)]
            for _ in range(rng.randint(1, 4))
        ]
        shards = [
            b"\0".join([*shard_strings, strings[0][0], b""])
            for shard_strings in strings
        ]
        symbols = [np.frombuffer(shard, np.uint8) for shard in shards]
        suffix_arrays = [build_suffix_array(shard, depth) for shard in symbols]
        interleave, lcp = merge_transforms(
            [
                shard[suffix_array - 1]
                for shard, suffix_array in zip(symbols, suffix_arrays)
            ],
            depth,
        )

        suffixes = [
            shard[i:].partition(b"\0")[0][:depth]
            for shard, suffix_array in zip(shards, suffix_arrays)
            for i in suffix_array
        ]
        merged = [suffixes[i] for i in np.argsort(interleave, kind="stable")]
        assert merged == sorted(suffixes)
        expected = [
            depth if a == b else len(os.path.commonprefix([a, b]))
            for a, b in zip(merged, merged[1:])
        ]
        assert lcp.tolist() == [0, *expected]


@pytest.mark.parametrize("window, anchor", [(1, 1), (12, 3), (60, 10), (60, 60)])
def test_each_window_is_in_one_segment_and_equal_windows_share_a_fingerprint(
    window, anchor
):
    passage = random_prose(random.Random(0), lines=200)
    texts = ["", passage, "short", "ab" * 500, f"before {passage} after", "z" * window]
    fingerprints = {}
    for text, doc_segments in zip(
        map(str.encode, texts),
        segments(make_text_block(*texts), window, anchor).to_pylist(),
    ):
        assignments = [
            (i, segment)
            for segment in doc_segments
            for i in range(segment["start"], segment["stop"] - window + 1)
        ]
        assert [i for i, _ in assignments] == list(range(len(text) - window + 1))
        for i, segment in assignments:
            assert (
                fingerprints.setdefault(text[i : i + window], segment["fingerprint"])
                == segment["fingerprint"]
            )
            assert segment["stop"] - segment["start"] < 2 * window


def test_sample_corpus_matches_brute_force(spark, few_tables):
    rows = list(column_by_id(few_tables, "documents", "text").items())
    expected = [
        (
            n,
            size,
            size - len(kept_bytes),
            len(removed),
            hashlib.sha256(kept_bytes).hexdigest(),
            sum(int(b - a) for a, b in repeated),
        )
        for (n, size, removed, kept_bytes), (_, repeated) in zip(
            brute_force_remove_repeats(rows, 400),
            brute_force_repeated_ranges(rows, 400, 51),
        )
    ]
    assert_same_rows(repeated_passages(spark, few_tables), expected)


def test_removes_shared_passages_by_byte_length_and_preserves_clean_documents(
    spark, tmp_path
):
    # The passages and surrounding text are synthetic test data.
    rng, cases = random.Random(4), []
    passages = [" ".join(words(rng, count)) for count in range(51, 91)]
    assert {len(passage.encode()) >= 400 for passage in passages} == {False, True}
    for passage in passages:
        for delimiter in "12":
            prefix = random_prose(rng) + delimiter
            suffix = delimiter + random_prose(rng)
            text = prefix + passage + suffix
            cases.append(
                (text, prefix + suffix if len(passage.encode()) >= 400 else text)
            )
        clean = random_prose(rng, lines=13)
        cases.append((clean, clean))

    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    tables = write_corpus(tmp_path, rows)
    repeated_sizes = [
        sum(int(b - a) for a, b in ranges)
        for _, ranges in brute_force_repeated_ranges(rows, 400, 51)
    ]
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(kept_bytes),
            int(kept_bytes != text),
            hashlib.sha256(kept_bytes).hexdigest(),
            repeated_sizes[doc_id],
        )
        for doc_id, (text, kept_bytes) in enumerate(
            map(str.encode, case) for case in cases
        )
    ]
    assert_same_rows(repeated_passages(spark, tables), expected)


def test_reports_passages_over_fifty_words_even_if_too_short_to_remove(spark, tmp_path):
    # The passages and surrounding text are synthetic test data.
    rng = random.Random(5)
    fifty_one_words, fifty_words = (
        " ".join(f"{prefix}{i}" for i in range(count))
        for prefix, count in (("é", 51), ("b", 50))
    )
    crlf_variant = fifty_one_words.replace(" ", "\r\n")
    cases = [
        (fifty_one_words, len(fifty_one_words.encode())),
        (crlf_variant, len(crlf_variant.encode())),
        (fifty_words, 0),
        (fifty_words, 0),
        ("", 0),
    ]
    texts = [
        f"{random_prose(rng)} {n} {passage} {n} {random_prose(rng)}"
        for n, (passage, _) in enumerate(cases)
    ]
    expected = [
        (doc_id, len(text), 0, 0, hashlib.sha256(text).hexdigest(), cases[doc_id][1])
        for doc_id, text in enumerate(map(str.encode, texts))
    ]
    assert_same_rows(
        repeated_passages(spark, write_corpus(tmp_path, enumerate(texts))), expected
    )


def test_detects_repeated_passages_in_edge_case_rows(spark):
    rng = random.Random(6)
    split_text, duplicate_text, internal_repeat = (
        " ".join(rng.choices("abcdefgh", k=count)) for count in (80, 51, 60)
    )
    # The vocabulary is too large for 16-bit word ids.
    long_text = " ".join(f"w{i}" for i in range(70_000))
    rows = [
        (1, split_text),
        (2, split_text[:80]),
        (3, split_text[80:]),
        (4, duplicate_text),
        (4, duplicate_text),
        (4, "z " * 51),
        (5, "y " * 52),
    ]
    rows += [
        (6, f"{internal_repeat} 1 {internal_repeat}"),
        (None, None),
        (None, ""),
        (7, " \t\n" * 300),
        (8, "\0\n" * 150),
    ]
    rows += [
        (9, long_text),
        (None, long_text.replace(" ", "\t")),
        (10, long_text[:2000] + long_text[2000:3000].replace(" ", "  ")),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "removed", "REPEATED", "known", "cut"
    )
    assert_extra_columns_preserved(
        assert_passages_match_brute_force(docs, rows, 400, 51)
    )
    assert remove_repeats(make_documents_df(spark, []), passage_words=51).isEmpty()


def test_many_short_overlapping_passages(spark, either_size):
    rng = random.Random(7)
    fragments = ["a ", "a ", "é ", "b\n", "b  ", "longer ", "c"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(50))))
        for doc_id in range(100)
    ]
    assert_passages_match_brute_force(
        make_documents_df(spark, rows), rows, 30, 6, group_limit=60
    )


@pytest.mark.parametrize("kind", [np.uint16, np.uint32])
def test_suffix_array_supports_multibyte_symbols(kind):
    symbols = [*random.Random(8).choices([1, 255, 256, np.iinfo(kind).max], k=300), 0]
    assert build_suffix_array(np.array(symbols, kind), 301).tolist() == sorted(
        range(301), key=lambda i: symbols[i:]
    )


def test_edge_case_rows_match_brute_force(spark):
    rng = random.Random(1)
    at_threshold, below_threshold, split_text, duplicate_text = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (400, 399, 500, 450)
    )
    long_text = random_prose(rng, lines=1500)
    rows = [
        (1, f"1{at_threshold}1"),
        (2, f"2{at_threshold}2"),
        (3, f"3{below_threshold}3"),
        (4, f"4{below_threshold}4"),
        (None, None),
        (None, ""),
    ]
    rows += [
        (5, split_text),
        (6, split_text[:250]),
        (7, split_text[250:]),
        (8, duplicate_text),
        (8, duplicate_text),
        (8, "z" * 400),
        (9, "y" * 401),
    ]
    rows += [
        (10, f"{long_text} é{long_text[:600]}é {long_text[5000:5500]}"),
        (None, f"è{long_text[:600]}è"),
        (11, "\0\n" * 5000),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows),
        "removed",
        "N_BYTES",
        "copies",
        "start",
        "fingerprint",
    )
    assert_extra_columns_preserved(assert_matches_brute_force(docs, rows, 400))


def test_many_short_overlapping_repeats(spark, either_size):
    rng = random.Random(2)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(90))))
        for doc_id in range(150)
    ]
    assert_matches_brute_force(make_documents_df(spark, rows), rows, 16, group_limit=20)


def test_frequent_passage_does_not_cause_task_skew(spark, monkeypatch):
    rng = random.Random(3)
    max_group_sizes = []
    original_merge = repeats._merged_in_tasks
    passage = random_prose(rng, lines=2)
    rows = [
        (doc_id, f"{random_prose(rng, 1)}{passage[doc_id % 7 :]}{random_prose(rng, 1)}")
        for doc_id in range(400)
    ]

    def merge_spy(segments_df, window):
        max_group_sizes.append(
            segments_df.groupBy("fingerprint").count().agg(F.max("count")).first()[0]
            or 0
        )
        return original_merge(segments_df, window)

    monkeypatch.setattr(repeats, "_merged_in_tasks", merge_spy)
    assert_matches_brute_force(make_documents_df(spark, rows), rows, 64, group_limit=25)
    assert len(max_group_sizes) == 4 and max(max_group_sizes) <= 25


def test_frequent_passage_yields_no_more_ranges_than_segments(spark):
    rng = random.Random(9)
    window = repeats._RepeatWindow(24, in_words=True)
    passage = random_prose(rng)
    texts = [f"{i} {passage[i:]} {i}" for i in range(100)]
    keyed_docs = make_documents_df(spark, enumerate(texts)).selectExpr(
        "doc_id AS key", "binary(text) AS content", "1 AS copies"
    )
    ranges = repeats._find_repeated_ranges(keyed_docs, window, window.anchor_lengths, 5)
    assert (
        len(texts)
        <= ranges.count()
        <= len(
            window.segments(make_text_block(*texts), window.anchor_lengths[0]).flatten()
        )
    )


def test_handles_empty_input(spark):
    assert remove_repeats(make_documents_df(spark, [])).isEmpty()
