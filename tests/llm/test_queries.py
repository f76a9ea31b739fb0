"""Test the named queries on a full dataset against reference SQL or the tokenizers library."""

import zlib
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from deedbook.llm import queries, sql
from deedbook.llm.pii.patterns import BASE_KINDS, find_base_spans
from deedbook.llm.tokenizing import TokenizerFile
from tests.comparison import assert_same_table, connect_duckdb
from tests.llm.corpus import sort_rows


@pytest.fixture(scope="module")
def texts(small_data_dir) -> dict[int, str]:
    rows = (
        pq.read_table(f"{small_data_dir}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    return {row["doc_id"]: row["text"] or "" for row in rows}


def encode_with_reference_tokenizer(
    texts: dict[int, str], name: str
) -> tuple[Tokenizer, dict[int, list[int]]]:
    reference_tokenizer = Tokenizer.from_str(TokenizerFile.read(name).definition)
    encodings = reference_tokenizer.encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    return reference_tokenizer, {
        doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)
    }


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize(
    "name",
    ["near_duplicate_documents", "near_duplicate_embeddings", "repeated_passages"],
)
def test_deduplication_matches_reference_sql(spark, small_data_dir, name):
    connection = connect_duckdb(small_data_dir, "documents", "embeddings")
    actual = getattr(queries, name)(spark, small_data_dir).toArrow()
    assert_same_table(actual, connection.sql(sql.get_statement(name)).to_arrow_table())


def test_bpe_round_trip_digests_match_reference(spark, small_data_dir, texts):
    reference_tokenizer, token_ids_by_doc = encode_with_reference_tokenizer(
        texts, queries.WORD_TOKENIZER
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(reference_tokenizer.decode(ids, False)),
        )
        for doc_id, ids in token_ids_by_doc.items()
    ]
    assert sort_rows(
        queries.bpe_round_trip(spark, small_data_dir).collect()
    ) == sort_rows(expected)


def test_token_file_index_and_length_histogram_match_reference(
    spark, small_data_dir, texts
):
    _, token_ids_by_doc = encode_with_reference_tokenizer(texts, queries.BYTE_TOKENIZER)
    offsets = accumulate((len(ids) + 1 for ids in token_ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(ids) + 1, crc32([*ids, 0]))
        for (doc_id, ids), start in zip(token_ids_by_doc.items(), offsets)
    ]
    assert sorted(queries.token_file_index(spark, small_data_dir).collect()) == expected
    histogram = queries.token_length_histogram(spark, small_data_dir).collect()
    lengths = [row["n_tokens"] for row in histogram for _ in range(row["n_docs"])]
    assert sorted(lengths) == sorted(map(len, token_ids_by_doc.values()))


def test_packing_uses_near_minimal_sequence_count(spark, small_data_dir, texts):
    _, token_ids_by_doc = encode_with_reference_tokenizer(texts, queries.WORD_TOKENIZER)
    expected = [
        (doc_id, start // 2048, start, len(piece), crc32(piece))
        for doc_id, ids in token_ids_by_doc.items()
        for start in range(0, len(ids) + 1, 2048)
        if (piece := [*ids, 0][start : start + 2048])
    ]
    rows = queries.packed_pieces(spark, small_data_dir).collect()
    assert sorted(row[:5] for row in rows) == expected
    min_sequences = -(-sum(row["length"] for row in rows) // 2048)
    assert len({row["sequence_id"] for row in rows}) <= min_sequences + 1


def test_pii_spans_consist_of_base_pattern_matches_and_secrets(
    spark, small_data_dir, texts
):
    for row in queries.personal_data_spans(spark, small_data_dir).collect():
        text = texts[row["doc_id"]]
        base_spans = sorted(find_base_spans(text), key=lambda span: span.start)
        expected_spans = [":".join(map(str, span)) for span in base_spans]
        assert row[1:5] == tuple(
            sum(span.kind == kind for span in base_spans) for kind in BASE_KINDS
        )
        assert row["base_sha256"] == sha256_hex(",".join(expected_spans))
        non_secret_spans = [
            span for span in row["spans"].split(",") if not span.startswith("secret")
        ]
        assert ",".join(non_secret_spans) == ",".join(expected_spans)
        assert row["spans"].count("secret") == text.lower().count('token = "')


def test_quality_filter_agrees_with_labels(spark, data_dir):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored_df = (
        queries.quality_scores(spark, data_dir)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    pass_rate = scored_df.toPandas().groupby("quality").kept.mean()
    assert pass_rate[1] > 0.99 and pass_rate[0] < 0.1
