"""Test the quality rules against a pure-Python reference and on synthetic low-quality text."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from deedbook.llm.quality import (
    fit_references,
    jensen_shannon_distance,
    keep_good_documents,
    score_documents,
)
from tests.llm.corpus import (
    COMMON_WORDS,
    documents,
    build_edge_case_rows,
    generate_prose,
    sort_rows,
    words_of,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]

# Synthetic, deliberately corrupted texts. All of them pass the base rules.
LOW_QUALITY_TEXTS = {
    "symbols": " ".join(word + "$$$" for word in words_of(generate_prose(100, 120))),
    "shouting": generate_prose(101, 120).upper(),
    "menu": " | ".join(
        word for word in words_of(generate_prose(102, 150)) if len(word) > 4
    ),
    "numbers": " ".join(str(7919 * n) for n in range(120)),
    "keywords": " ".join(
        word for word in words_of(generate_prose(103, 600)) if word not in COMMON_WORDS
    ),
}


def compute_expected_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_edge_case_counts_match_reference(spark):
    ids, texts = build_edge_case_rows(long_words=60_000)
    unique_words = [f"w{n}" for n in range(50)]
    texts += [
        "a a a",
        "a a a a",
        "a b c\na b c\n\n\n \n \na b c ",
        "x <y> #1 | & % $ *\r\nx",
    ]
    texts += map(
        " ".join,
        [
            unique_words,
            unique_words[1:],
            unique_words[:25] + ["a"] * 25,
            unique_words[:25] + ["a"] * 26,
        ],
    )
    ids += range(100, 108)
    langs = [None, "en"] * 11 + ["xx"]
    docs = documents(spark, texts, ids, lang=langs, words=texts, kept=texts, row=langs)
    scored_df = score_documents(docs)
    assert scored_df.columns[:5] == ["doc_id", "text", "lang", "words", "row"]
    rows = scored_df.select("doc_id", *COUNT_COLUMNS, "kept").collect()
    expected = [
        (doc_id, *compute_expected_counts(text)) for doc_id, text in zip(ids, texts)
    ]
    assert sort_rows(row[:-1] for row in rows) == sort_rows(expected)
    assert not any(
        row["kept"] is None or row["kept"] and row["base_failed"] for row in rows
    )


def test_filters_low_quality_documents_even_when_they_are_the_majority(spark, any_size):
    clean = [generate_prose(seed, 50 + 7 * seed) for seed in range(60)]
    texts = (
        clean + list(LOW_QUALITY_TEXTS.values()) + [LOW_QUALITY_TEXTS["symbols"]] * 100
    )
    filtered_df = keep_good_documents(documents(spark, texts, lang=["en"] * len(texts)))
    assert filtered_df.columns == ["doc_id", "text", "lang"]
    assert sorted(row["doc_id"] for row in filtered_df.collect()) == list(range(60))


def test_distances_are_null_for_short_texts_and_unknown_languages(spark):
    reference_docs = documents(
        spark, [generate_prose(seed, 400) for seed in range(20)], lang=["en"] * 20
    )
    references = fit_references(reference_docs)
    assert references.table.first()["common_words"][:3] == ["the", "of", "and"]
    docs = documents(
        spark,
        [LOW_QUALITY_TEXTS["shouting"]] * 2 + ["TOO SHORT"],
        lang=["en", "xx", "en"],
    )
    scored_rows = (
        score_documents(docs, references=references).orderBy("doc_id").collect()
    )
    actual = [
        (r.char_distance is None, r.word_distance is None, r.kept) for r in scored_rows
    ]
    assert actual == [(False, False, False), (True, True, True), (True, True, False)]


def test_word_distance_matches_numpy_implementation(spark):
    texts = [
        generate_prose(seed, n_words)
        for seed, n_words in enumerate([50, 63, 64, 65, 512, 900])
    ]
    texts += ["a " * 128, "a a the the " * 16 + "zz"]
    docs = documents(spark, texts, lang=["en"] * len(texts))
    references = fit_references(docs)
    language_profile = references.table.first()
    reference_probs = np.append(
        language_profile.word_shares, 1 - sum(language_profile.word_shares)
    )
    for row in score_documents(docs, references=references).collect():
        counts = [
            words_of(row.text).count(word) for word in language_profile.common_words
        ]
        doc_probs = np.append(counts, row.n_words - sum(counts)) / row.n_words
        kl_sum = sum(
            p[p > 0] @ np.log2(2 * p[p > 0] / (doc_probs + reference_probs)[p > 0])
            for p in (doc_probs, reference_probs)
        )
        assert row.word_distance == pytest.approx(math.sqrt(kl_sum / 2))


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances_df = spark.range(1).select(
        *(jensen_shannon_distance(lit(p), lit(q)) for p, q in pairs)
    )
    assert tuple(distances_df.first()) == pytest.approx(
        (0, 1, math.sqrt(1.5 - 0.75 * math.log2(3)))
    )


def test_scoring_handles_empty_input_and_uses_no_python_udfs(spark, capsys):
    scored_df = score_documents(documents(spark, [], lang=[]))
    assert scored_df.collect() == []
    scored_df.explain(extended=True)
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
