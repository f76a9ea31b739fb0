"""Test embedding deduplication against brute-force cosine similarity in double precision."""

from itertools import permutations

import numpy as np
import pytest

from deedbook.llm.embedding_duplicates import Quantised, embedding_components
from tests.llm.corpus import get_component_min_ids, sort_rows

SCHEMA = "vec_id long, embedding array<double>, node string"


def brute_force_duplicates(ids, vectors) -> list[tuple]:
    def normalize(vector):
        values = np.array(vector or [0], float)
        if not np.isfinite(values).all() or not values.any():
            return None
        values /= np.abs(values).max()
        return values / np.linalg.norm(values)

    valid_vectors = [
        (row, u) for row, u in enumerate(map(normalize, vectors)) if u is not None
    ]
    pairs = permutations(valid_vectors, 2)
    edges = [(i, j) for (i, u), (j, v) in pairs if len(u) == len(v) and u @ v >= 0.95]
    degrees = np.bincount([i for i, _ in edges], minlength=len(ids)).tolist()
    min_ids = get_component_min_ids(ids, edges)
    return sort_rows(
        (i, n, min_id, i == min_id) for i, n, min_id in zip(ids, degrees, min_ids)
    )


@pytest.mark.parametrize("dims", [2, 64, 1500])
def test_quantised_bound_has_no_false_negatives_and_few_false_positives(dims):
    rng = np.random.default_rng(dims)
    centre = rng.standard_t(2, dims)
    vectors = (
        centre
        + rng.normal(size=(300, dims)) * rng.uniform(0, 0.6, (300, 1)) * centre.std()
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    quantised = Quantised.of(vectors)
    assert quantised.codes.dtype == np.int8
    for threshold in (0.9, 0.95, 0.999):
        is_candidate = quantised.may_reach(quantised, threshold)
        assert is_candidate[cosines >= threshold].all()
        assert not is_candidate[
            cosines < threshold - 4.5 * quantised.errors.max()
        ].any()


@pytest.mark.parametrize("block_size", [4096, 30])
def test_degrees_and_components_match_brute_force(spark, block_size):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 16))[rng.integers(0, 12, 200) ** 2 // 11]
    vectors = (
        centres + rng.normal(size=(200, 16)) * rng.uniform(0.1, 0.4, (200, 1))
    ).tolist()
    vectors += [vectors[0]] * 50 + [
        [x * scale for x in vectors[1]] for scale in (1e-200, 3, 1e200)
    ]
    vectors += [
        [float(np.cos(angle)), float(np.sin(angle))] for angle in np.arange(0, 2, 0.3)
    ]
    vectors += [
        None,
        [],
        [0.0] * 16,
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    ids = [None, 7, 7, *rng.permutation(len(vectors) - 4).tolist(), None]
    embeddings_df = spark.createDataFrame(
        [(i, v, "clash") for i, v in zip(ids, vectors)], SCHEMA
    )
    actual = embedding_components(embeddings_df, block_size=block_size).collect()
    assert sort_rows(actual) == brute_force_duplicates(ids, vectors)


def test_uses_full_precision_near_threshold(spark):
    angles = np.arccos(0.95 + 1e-12), -np.arccos(0.95 - 1e-12)
    boundary_vectors = np.column_stack([np.cos(angles), np.sin(angles)]).tolist()
    embeddings_df = spark.createDataFrame(
        [(i, v, "") for i, v in enumerate([[1.0, 0.0], *boundary_vectors])], SCHEMA
    )
    actual = embedding_components(embeddings_df).collect()
    assert sort_rows(actual) == [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)]


def test_empty_input_returns_no_components(spark):
    assert embedding_components(spark.createDataFrame([], SCHEMA)).collect() == []
