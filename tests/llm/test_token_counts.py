"""Test that statistics derived from the length histogram match a full scan of the documents."""

from deedbook.llm.token_counts import (
    count_tokens,
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.llm.corpus import (
    documents,
    build_edge_case_documents,
    build_edge_case_rows,
    sort_rows,
)

LENGTHS = sorted([0, 0, 5000, *[7] * 37, *range(3, 183, 3)])


def test_edge_case_token_counts_match_reference(spark, tokenizer, library_ids):
    counts = count_tokens(
        build_edge_case_documents(spark, "n_tokens"), tokenizer
    ).collect()
    expected = [
        (doc_id, len(library_ids(text)))
        for doc_id, text in zip(*build_edge_case_rows())
    ]
    assert sort_rows(counts) == sort_rows(expected)


def test_histogram_totals_quantiles_and_truncation_match_full_scan(spark, any_size):
    counts_df = spark.createDataFrame([(n,) for n in [*LENGTHS, None]], "n_tokens long")
    histogram_df = length_histogram(counts_df)
    rows = histogram_df.collect()
    assert sorted(row["n_tokens"] for row in rows) == sorted(set(LENGTHS))
    for row in rows:
        assert row["truncated_tokens"] == sum(min(n, row["n_tokens"]) for n in LENGTHS)
        assert row["share_up_to"] == sum(n <= row["n_tokens"] for n in LENGTHS) / 100
        assert (row["total_docs"], row["total_tokens"]) == (100, sum(LENGTHS))

    quantiles = dict(length_quantiles(histogram_df, [0, 0.07, 0.55, 0.99, 1]).collect())
    assert quantiles == {0: 0, 0.07: 7, 0.55: LENGTHS[54], 0.99: LENGTHS[98], 1: 5000}
    for limit, n_truncated_docs, dropped_tokens, retained_tokens in truncated_totals(
        histogram_df, [0, 7, 8, 5000, 10**6]
    ).collect():
        assert n_truncated_docs == sum(n > limit for n in LENGTHS)
        assert (
            retained_tokens
            == sum(min(n, limit) for n in LENGTHS)
            == sum(LENGTHS) - dropped_tokens
        )


def test_empty_corpus_has_no_tokens(spark, tokenizer):
    histogram_df = length_histogram(count_tokens(documents(spark, []), tokenizer))
    assert histogram_df.collect() == []
    assert length_quantiles(histogram_df, [0.5]).collect() == [(0.5, None)]
    assert truncated_totals(histogram_df, [8]).collect() == [(8, 0, 0, 0)]
