"""Test near-duplicate components against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from deedbook import limits
from deedbook.llm.components import connected_components
from deedbook.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_components,
)
from deedbook.llm.setsketch import Comparison, SetSketch, merge
from tests.llm.corpus import (
    documents,
    get_component_min_ids,
    build_edge_case_rows,
    generate_prose,
    sort_rows,
    words_of,
)

SKETCH = SetSketch.for_threshold(0.8, 1e-6)


def brute_force_near_duplicates(ids, texts, width: int) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = words_of(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 5 * len(a & b) >= 4 * (len(a) + len(b) - len(a & b))
    ]
    min_ids = get_component_min_ids(ids, edges)
    return sort_rows(
        (i, len(s), min_id, i == min_id)
        for i, s, min_id in zip(ids, shingle_sets, min_ids)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = words_of(text), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def compute_sketches(*hash_sets: np.ndarray) -> np.ndarray:
    return SKETCH.registers(
        np.concatenate(hash_sets), np.cumsum([0, *map(len, hash_sets)])
    )


def test_merged_sketches_equal_sketch_of_union():
    hashes = np.random.PCG64(1).random_raw(50_000)
    union, first, empty, second = compute_sketches(
        hashes, hashes[:300], hashes[:0], hashes[200:]
    )
    assert np.array_equal(merge(first, empty, second), union)


@pytest.mark.parametrize(
    "shared, only_left, only_right",
    [(400, 50, 50), (80, 20, 0), (300, 500, 200), (0, 10, 5000)],
)
def test_jaccard_estimate_is_unbiased_and_filters_keep_true_pairs(
    shared, only_left, only_right
):
    true_jaccard = shared / (shared + only_left + only_right)
    estimates = []
    for seed in range(200):
        hashes = np.random.PCG64(seed + 1).random_raw(only_left + shared + only_right)
        hash_sets = hashes[: only_left + shared], hashes[only_left:]
        registers = compute_sketches(*hash_sets)
        sizes = np.array([len(hash_set) for hash_set in hash_sets])
        comparison = Comparison.of(registers[:1], sizes[:1], registers[1:], sizes[1:])
        estimates.append(comparison.estimate().item())
        assert comparison.may_reach(0.8, 1e-6).item() == (true_jaccard >= 0.8)
        band_matches = (
            (registers[0] == registers[1]).reshape(SKETCH.n_bands, -1).all(axis=1)
        )
        assert band_matches.any() or true_jaccard < 0.8
    assert np.mean(estimates) == pytest.approx(true_jaccard, abs=0.01)


def test_connected_components_on_path_and_star_graphs(spark, tight_limits):
    nodes = random.Random(0).sample(range(200), 200)
    edges = [*zip(nodes[:40], nodes[1:41]), *((node, 200) for node in nodes[100:])]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    roots = get_component_min_ids(range(201), edges)
    expected = {node: roots[node] for edge in edges for node in edge}
    assert dict(connected_components(edges_df).collect()) == expected


@pytest.mark.parametrize("width, block_size", [(2, 512), (5, 8)])
def test_components_match_brute_force(spark, configure, width, block_size):
    configure(limits.MAX_BROADCAST_ROWS, block_size)
    ids, texts = build_edge_case_rows()
    words = [f"w{n}" for n in range(200)]
    texts += [
        apply_random_edits(generate_prose(7, 150), seed, seed % 9)
        for seed in range(120)
    ]
    texts += [" ".join(words[start : start + 60]) for start in range(0, 40, 5)]
    # Pairs sharing 40 of 50 shingles (exactly at the threshold) and 39 of 50 (just below).
    texts += [" ".join(words[100 : 99 + width + n]) for n in (50, 40)]
    texts += [" ".join(words[::-1][: width + n - 1]) for n in (50, 39)]
    texts += [
        "ONE",
        " one\n",
        "one one",
        "one one one",
        "É",
        "é",
        apply_random_edits(generate_prose(1, 5000), 0, 40),
    ]
    ids += random.Random(0).sample(range(100, 999), len(texts) - len(ids))
    docs_df = documents(spark, texts, ids, key=texts, node=texts, kept=texts)
    actual = near_duplicate_components(docs_df, Similarity(width), block_size).collect()
    assert sort_rows(actual) == brute_force_near_duplicates(ids, texts, width)


def test_keeps_one_row_per_duplicate_group(spark):
    text = generate_prose(0, 200)
    other_text = generate_prose(1, 200)
    ids = [5, 3, 3, None, 3, None, None]
    texts = [
        apply_random_edits(text, 0, 1),
        text,
        text,
        text,
        other_text,
        "alone",
        "alone",
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, texts, ids, key=["k"] * 7))
    expected = [(3, text, "k"), (3, other_text, "k"), (None, "alone", "k")]
    assert sort_rows(deduplicated_df.collect()) == sort_rows(expected)


def test_empty_input_returns_no_components(spark):
    assert near_duplicate_components(documents(spark, [])).collect() == []
