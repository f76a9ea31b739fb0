"""Test substring deduplication against a brute-force count of all word windows."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from deedbook.llm.repeat_counts import Shards, count_min
from deedbook.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    documents,
    build_edge_case_rows,
    generate_prose,
    sort_rows,
    words_of,
)


def brute_force_duplicate_substrings(ids, texts, width: int) -> list[tuple]:
    words_per_doc = [words_of(text) for text in texts]
    windows_per_doc = [
        [tuple(w[i : i + width]) for i in range(len(w) - width + 1)]
        for w in words_per_doc
    ]
    window_counts = Counter(window for windows in windows_per_doc for window in windows)
    rows = []
    for doc_id, words, windows in zip(ids, words_per_doc, windows_per_doc):
        removed_positions = {
            i + j
            for i, window in enumerate(windows)
            if window_counts[window] > 1
            for j in range(width)
        }
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        rows.append((doc_id, len(words), len(removed_positions), remaining_words))
    return sort_rows(rows)


def test_count_min_sketch_never_underestimates_and_rarely_overestimates():
    distinct_keys = np.unique(
        np.random.default_rng(0).integers(0, 2**32, 50_000, np.uint32)
    )
    keys = np.concatenate([distinct_keys, distinct_keys[:1000]])
    estimates = count_min(keys, np.ones(len(keys), np.uint32))[: len(distinct_keys)]
    assert (estimates[:1000] >= 2).all() and (estimates >= 1).all()
    assert 0 < (estimates[1000:] > 1).mean() < 0.02


def test_chunk_emits_few_wide_rows_for_millions_of_shards():
    shards = Shards.at_least(4_000_000, max_bands=2048)
    hashes = np.random.PCG64(0).random_raw((500_000, 2))
    for partial_counts in (shards.sketch(hashes[:, 0]), shards.tally(hashes)[0]):
        rows = partial_counts.report(pa.scalar(7))
        assert len(rows) <= 2048 and min(map(len, rows["keys"].to_pylist())) > 1000


@pytest.mark.parametrize(
    "width, n_bytes, fan_out",
    [
        (35, 1 << 20, 2048),
        (35, 2000, 2048),
        (3, 5000, 2048),
        (1, 1 << 20, 2048),
        (35, 2000, 4),
        (3, 5000, 1),
    ],
)
def test_removal_matches_brute_force(spark, width, n_bytes, fan_out):
    ids, texts = build_edge_case_rows(long_words=20_000)
    passage = words_of(generate_prose(9, 120))
    rng = random.Random(0)
    texts += [
        f"{generate_prose(n, 20)} {' '.join(passage[rng.randrange(90) :])}"
        for n in range(100, 160)
    ]
    texts += [
        f"{marker} {generate_prose(n_words, n_words)} {marker}"
        for n_words in (34, 35)
        for marker in "xy"
    ]
    texts += [
        "echo " * 35,
        "again " * 36,
        f"{generate_prose(11, 40)} twice {generate_prose(11, 40)}",
    ]
    # Windows must not span documents: these two would match the passage if concatenated.
    texts += [" ".join(passage[60:80]), " ".join(passage[80:100])]
    ids += range(100, 100 + len(texts) - len(ids))
    docs = documents(spark, texts, ids)
    cleaned_df = remove_repeated_passages(docs, width, n_bytes, 4 * n_bytes, fan_out)
    actual = [
        (r.doc_id, r.n_words, r.n_removed, words_of(r.text))
        for r in cleaned_df.collect()
    ]
    assert sort_rows(actual) == brute_force_duplicate_substrings(ids, texts, width)


def test_preserves_whitespace_and_extra_columns(spark):
    texts = [" é\tb  x y z\n\nc\nd x y z ", "x y z", "  as\n\nit was ", None]
    docs = documents(spark, texts, chunk=list("abcd"), n_words=texts, row=texts)
    cleaned_df = remove_repeated_passages(docs, window_words=3)
    assert cleaned_df.columns == [
        "doc_id",
        "text",
        "chunk",
        "row",
        "n_words",
        "n_removed",
        "removed",
    ]
    assert cleaned_df.orderBy("doc_id").select(
        "text", "chunk", "removed"
    ).collect() == [
        (" é\tb  c\nd", "a", [(2, 5), (7, 10)]),
        ("", "b", [(0, 3)]),
        ("  as\n\nit was ", "c", []),
        (None, "d", []),
    ]


@pytest.mark.parametrize("fan_out", [2048, 1])
def test_texts_are_shuffled_once(spark, small_data_dir, capsys, fan_out):
    docs = spark.read.parquet(f"{small_data_dir}/documents.parquet")
    cleaned_df = remove_repeated_passages(docs, max_fan_out=fan_out)
    cleaned_df.collect()
    cleaned_df.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
