"""Test that piecewise encoding and tree concatenation exactly match the reference token ids."""

import json
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from deedbook.llm import tokenizing
from deedbook.llm.bpe import decode_documents, encode_documents
from deedbook.llm.tokenizing import Encoder
from tests.llm.corpus import (
    documents,
    build_edge_case_documents,
    build_edge_case_rows,
    generate_prose,
    sort_rows,
)

FRAGMENTS = [
    *" \n\t.,'!1aZé\u00a0\u2003\u0085\u3000\u0301\u0323\u1100\u1161漢🙂Σ\x00",
    *["  ", "'s", "'ll", " the", "<|endoftext|>", "aaaa", "====", "\r\n"],
]


def generate_random_texts(count: int, max_fragments: int) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def encode_to_id_lists(encoder: Encoder, texts: list[str | None]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def test_piecewise_encoding_matches_reference_with_cache_eviction(
    tokenizer, library_ids, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_MAX_KNOWN_PIECES", 50)
    encoder = Encoder(tokenizer.definition)
    for texts in (
        generate_random_texts(2000, 25),
        [None, ""],
        generate_random_texts(500, 60),
        build_edge_case_rows()[1],
    ):
        assert encode_to_id_lists(encoder, texts) == [
            library_ids(text) for text in texts
        ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tokenizer):
    normalizer = {"type": "Prepend", "prepend": "x"}
    definition = json.loads(tokenizer.definition) | {"normalizer": normalizer}
    reference = Tokenizer.from_str(json.dumps(definition))
    text = generate_prose(0, 40)
    assert encode_to_id_lists(Encoder(reference.to_str()), [text]) == [
        reference.encode(text).ids
    ]


@pytest.mark.parametrize("leaf_chars", [3, 301])
def test_encoding_is_independent_of_chunk_boundaries(
    spark, tokenizer, library_ids, leaf_chars
):
    texts = [
        *generate_random_texts(25, 900),
        generate_prose(0, 400),
        generate_prose(1, 400).replace(" ", ""),
        "a" * 2001,
        "ab" * 700 + "=" * 1333,
        "x" + " " * 1500 + "y" + "\n" * 777,
        "1234567" * 200,
        "<|endoftext|>" * 90,
        "e" + "\u0301\u0323" * 400 + " fin",
    ]
    encoded_df = encode_documents(documents(spark, texts), tokenizer, leaf_chars)
    assert dict(encoded_df.collect()) == dict(enumerate(map(library_ids, texts)))


def test_encodes_and_decodes_edge_case_rows(spark, tokenizer, library, library_ids):
    docs_df = build_edge_case_documents(spark, "ids", "leaf", "copies", "decoded")
    expected = [
        (
            doc_id,
            library_ids(text),
            library.decode(library_ids(text), skip_special_tokens=False),
        )
        for doc_id, text in zip(*build_edge_case_rows())
    ]
    encoded_df = encode_documents(docs_df, tokenizer, leaf_chars=200, decoded=True)
    assert sort_rows(encoded_df.collect()) == sort_rows(expected)


def test_decoding_skips_invalid_token_ids(spark, tokenizer, library):
    rows = [(1, [500, None, -1, 10**6, 600]), (2, None), (None, [])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    texts = dict(decode_documents(encoded_df, tokenizer).collect())
    assert texts == {1: library.decode([500, 600]), 2: "", None: ""}


def test_empty_input_returns_no_encodings(spark, tokenizer):
    assert encode_documents(documents(spark, []), tokenizer).collect() == []
