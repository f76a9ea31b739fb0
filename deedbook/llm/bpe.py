"""Distributed BPE encoding using a tree merge, and decoding.

A long text is recursively bisected, ignoring word boundaries, and the leaves are encoded by
separate tasks. Adjacent encodings are then merged bottom-up. Only tokens near a split boundary can
be wrong, so a window around it is re-encoded, doubling in size until it matches both sides.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    md5,
    octet_length,
    sequence,
)

from deedbook.llm.batches import Batches, map_batches, map_groups, slice_text_batches
from deedbook.llm.tokenizing import SLICE_BYTES, Encoder, TokenizerFile

LEAF_CHARS = 65_536

_INITIAL_WINDOW_RADIUS = 64
_MIN_MATCHING_TOKENS = 16


@dataclass(frozen=True)
class _Encoded:
    text: str
    ids: np.ndarray


def encode_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    leaf_chars: int = LEAF_CHARS,
    decoded: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of the full text for each input row.

    If ``decoded`` is true, the same pass adds a ``decoded`` column with the decoded text. Null and
    empty texts produce no tokens. Null IDs, duplicate IDs and duplicate rows are preserved, and
    other columns are ignored. ``leaf_chars`` controls parallelism and never affects the result.
    """
    if leaf_chars < 1:
        raise ValueError("leaf_chars must be positive")
    schema = "doc_id long, ids array<int>" + (", decoded string" if decoded else "")

    def build_columns(doc_ids: pa.Array, ids: pa.ListArray) -> dict[str, pa.Array]:
        decoded_column = {"decoded": tokenizer.encoder().decode(ids)} if decoded else {}
        return {"doc_id": doc_ids, "ids": ids} | decoded_column

    def encode_short_texts(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            yield pa.record_batch(
                build_columns(batch["doc_id"], _encode_texts(tokenizer, batch["text"]))
            )

    def encode_leaves(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            yield batch.append_column("ids", _encode_texts(tokenizer, batch["text"]))

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("leaf")
        parts = [
            _Encoded(text.as_py(), ids.values.to_numpy())
            for text, ids in zip(leaves["text"], leaves["ids"])
        ]
        ids = pa.array(
            [_concatenate(tokenizer.encoder(), parts).ids], pa.list_(pa.int32())
        )
        return pa.table(
            build_columns(leaves["doc_id"][:1], ids) | {"copies": leaves["copies"][:1]}
        )

    texts = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    is_long = octet_length("text") > leaf_chars
    leaf_schema = "doc_id long, digest string, leaf int, text string"
    long_texts = texts.filter(is_long).withColumn("digest", md5("text"))
    leaves = map_batches(
        long_texts, lambda batches: _split_into_leaves(batches, leaf_chars), leaf_schema
    )
    # This shuffle distributes each text's leaves across tasks and also deduplicates repeated rows.
    unique_leaves = leaves.groupBy(leaves.columns).agg(count("*").alias("copies"))
    encoded = map_batches(
        unique_leaves, encode_leaves, f"{leaf_schema}, copies long, ids array<int>"
    )
    merged = map_groups(
        encoded, ["doc_id", "digest"], merge_leaves, f"{schema}, copies long"
    )
    return map_batches(texts.filter(~is_long), encode_short_texts, schema).unionByName(
        _replicate_rows(merged)
    )


def decode_documents(encoded: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from each row's ``ids``, including special tokens.

    A null list decodes to an empty string. Null and out-of-vocabulary token IDs are skipped.
    """
    vocab_size = tokenizer.encoder().n_ids
    valid_ids = F.filter("ids", lambda token_id: token_id.between(0, vocab_size - 1))
    ids = coalesce(valid_ids, array()).cast("array<int>").alias("ids")

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            texts = tokenizer.encoder().decode(batch["ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    tokens_df = encoded.select(col("doc_id").cast("long"), ids)
    return map_batches(tokens_df, decode, "doc_id long, text string")


def _encode_texts(tokenizer: TokenizerFile, texts: pa.Array) -> pa.ListArray:
    ids, offsets = tokenizer.encoder().encode(texts)
    return pa.ListArray.from_arrays(offsets, ids)


def _replicate_rows(df: DataFrame, chunk_size: int = 65_536) -> DataFrame:
    """Repeat each row ``copies`` times, exploding in two steps to keep the arrays small."""
    chunk_start = explode(sequence(lit(1), "copies", lit(chunk_size)))
    copy_index = explode(
        sequence("first", least(col("first") + chunk_size - 1, "copies"))
    )
    return (
        df.withColumn("first", chunk_start)
        .withColumn("copy", copy_index)
        .drop("copies", "first", "copy")
    )


def _split_into_leaves(batches: Batches, leaf_chars: int) -> Batches:
    for batch in slice_text_batches(batches, SLICE_BYTES):
        leaves = [
            (row_index, leaf_index, leaf)
            for row_index, text in enumerate(batch["text"].to_pylist())
            for leaf_index, leaf in enumerate(_bisect_text(text, leaf_chars))
        ]
        row_indices, leaf_indices, texts = zip(*leaves)
        yield (
            batch.select(["doc_id", "digest"])
            .take(pa.array(row_indices))
            .append_column("leaf", pa.array(leaf_indices, pa.int32()))
            .append_column("text", pa.array(texts, pa.string()))
        )


def _bisect_text(text: str, leaf_chars: int) -> list[str]:
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    # Never split a run of combining marks: Unicode normalisation can reorder runs of any length.
    while middle < len(text) and unicodedata.category(text[middle]).startswith("M"):
        middle += 1
    if middle == len(text):
        return [text]
    return _bisect_text(text[:middle], leaf_chars) + _bisect_text(
        text[middle:], leaf_chars
    )


def _concatenate(encoder: Encoder, parts: Sequence[_Encoded]) -> _Encoded:
    if len(parts) == 1:
        return parts[0]
    middle = len(parts) // 2
    return _merge_encodings(
        encoder,
        _concatenate(encoder, parts[:middle]),
        _concatenate(encoder, parts[middle:]),
    )


def _merge_encodings(encoder: Encoder, left: _Encoded, right: _Encoded) -> _Encoded:
    """Merge the encodings of two adjacent texts. In the worst case, both are fully re-encoded."""
    radius = _INITIAL_WINDOW_RADIUS
    while True:
        tail = left.text[-radius:]
        head = right.text[:radius]
        window_ids = encoder.encode_text(tail + head)
        left_splice = right_splice = (0, 0)
        if radius < len(left.text):
            left_splice = _find_splice_point(
                left.ids, encoder.encode_text(tail), window_ids
            )
        if radius < len(right.text):
            right_splice = _find_splice_point(
                right.ids[::-1], encoder.encode_text(head)[::-1], window_ids[::-1]
            )
        if (
            left_splice
            and right_splice
            and left_splice[1] + right_splice[1] <= len(window_ids)
        ):
            segments = (
                left.ids[: left_splice[0]],
                window_ids[left_splice[1] : len(window_ids) - right_splice[1]],
                right.ids[len(right.ids) - right_splice[0] :],
            )
            return _Encoded(left.text + right.text, np.concatenate(segments))
        radius *= 2


def _find_splice_point(
    side_ids: np.ndarray, overlap_ids: np.ndarray, window_ids: np.ndarray
) -> tuple[int, int] | None:
    """Return how many ``side_ids`` to keep and ``window_ids`` to skip, or None if too few match.

    ``overlap_ids`` encodes the text they share. It ends where ``side_ids`` ends and starts where
    ``window_ids`` starts, so tokens that match both represent the same characters.
    """
    match_start = len(overlap_ids) - _common_prefix_length(
        side_ids[::-1], overlap_ids[::-1]
    )
    match_end = _common_prefix_length(overlap_ids, window_ids)
    if match_end - match_start < _MIN_MATCHING_TOKENS:
        return None
    middle = (match_start + match_end) // 2
    return len(side_ids) - len(overlap_ids) + middle, middle


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    return int(mismatches[0]) if len(mismatches) else min_length
