"""Test that sequence packing preserves all tokens, respects capacity and wastes little space."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from deedbook.llm.packing import (
    assemble_sequences,
    split_documents,
    find_best_fit_subset,
    pack_pieces,
    plan_sequences,
)
from tests.llm.corpus import (
    documents,
    build_edge_case_documents,
    build_edge_case_rows,
    sort_rows,
)


def assert_gapless(rows, capacity: int) -> int:
    """Assert that sequences are contiguous, within capacity and numbered from 0; return their count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_best_fit_subset_matches_brute_force():
    rng = random.Random(0)
    for _ in range(200):
        lengths, capacity = [rng.randint(1, 30) for _ in range(8)], rng.randint(0, 70)
        subset_sums = (
            sum(subset) for k in range(9) for subset in combinations(lengths, k)
        )
        best_subset = find_best_fit_subset(Counter(lengths), capacity)
        assert sum(best_subset) == max(
            total for total in subset_sums if total <= capacity
        )
        assert not Counter(best_subset) - Counter(lengths)


def test_minimum_slack_beats_greedy_packing():
    # Best-fit decreasing would need three sequences: 5+4, 4+3+2 and 2.
    plan = list(plan_sequences({5: 1, 4: 2, 3: 1, 2: 2}, 10))
    assert plan == [(Counter([5, 3, 2]), 1), (Counter([4, 4, 2]), 1)]


def test_plan_stays_small_for_billions_of_pieces():
    rng = random.Random(1)
    counts = {length: rng.randint(1, 10**10 // length) for length in range(1, 513)}
    plan = list(plan_sequences(counts, 512))
    planned_counts = sum(
        (Counter({k: n * repeats for k, n in p.items()}) for p, repeats in plan),
        Counter(),
    )
    assert planned_counts == counts and len(plan) < 4 * 512
    min_sequences = sum(length * count for length, count in counts.items()) / 512
    assert sum(repeats for _, repeats in plan) <= 1.001 * min_sequences


def test_packs_skewed_lengths_and_duplicate_rows(spark):
    lengths = [40] * 1500 + [random.Random(seed).randint(1, 90) for seed in range(1500)]
    schema = "length long, rank string, offset int"
    pieces_df = spark.createDataFrame([(length, "x", 0) for length in lengths], schema)
    rows = pack_pieces(pieces_df, 128).collect()
    assert sorted(row["length"] for row in rows) == sorted(lengths)
    assert {row["rank"] for row in rows} == {"x"}
    assert assert_gapless(rows, 128) <= 1.03 * sum(lengths) / 128


def test_sequences_preserve_all_edge_case_documents(spark, tokenizer, library_ids):
    packed_df = pack_pieces(
        split_documents(build_edge_case_documents(spark, "length"), tokenizer, 64), 64
    )
    rows = packed_df.collect()
    assert_gapless(rows, 64)
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u2").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (*r[:3], sequences[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]])
        for r in rows
    ]
    encoded_docs = [
        (doc_id, [*library_ids(text), 0])
        for doc_id, text in zip(*build_edge_case_rows())
    ]
    expected = [
        (doc_id, start // 64, start, ids[start : start + 64])
        for doc_id, ids in encoded_docs
        for start in range(0, len(ids), 64)
    ]
    assert sort_rows(actual) == sort_rows(expected)


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(spark.createDataFrame([(length,)], "length long"), 10)


def test_empty_input_returns_no_sequences(spark, tokenizer):
    assert pack_pieces(split_documents(documents(spark, []), tokenizer)).collect() == []
