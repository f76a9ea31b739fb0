"""Test that token IDs round-trip losslessly through bit-packed token files."""

import numpy as np
import pyarrow as pa
import pytest

from deedbook.errors import ConfigurationError
from deedbook.llm import token_shard
from deedbook.llm.token_files import read_token_files, write_token_files
from deedbook.llm.token_shard import (
    ShardReader,
    ShardWriter,
    min_bit_width,
    pack_ids,
    unpack_ids,
)
from tests.llm.corpus import (
    documents,
    build_edge_case_documents,
    build_edge_case_rows,
    generate_prose,
    sort_rows,
)


def unpack_token_ids(row) -> list[int]:
    return np.frombuffer(row["ids"], "<u4").tolist()


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_stores_ids_contiguously(bits):
    for count in (0, 1, 7, 8, 61):
        ids = np.random.default_rng(count).integers(0, 1 << bits, count)
        bitstream = sum(
            int(value) << position * bits for position, value in enumerate(ids)
        )
        packed = pack_ids(ids, bits)
        assert packed == bitstream.to_bytes((count * bits + 7) // 8, "little")
        assert unpack_ids(packed, bits, count).tolist() == ids.tolist()


def test_bit_width_is_minimal_for_vocabulary_size():
    assert [min_bit_width(n) for n in (1, 2, 32_000, 65_536, 65_537)] == [
        1,
        1,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        pack_ids(np.array([8]), 3)


def test_reader_reads_only_required_blocks_and_detects_corruption(monkeypatch):
    monkeypatch.setattr(token_shard, "BLOCK_IDS", 10)
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream, bits=7)
    writer.add(pa.array([1, 2]), np.arange(95), np.array([0, 40, 95]))
    writer.finish()
    content = stream.getvalue().to_pybytes()
    # The first block is corrupted on purpose.
    reader = ShardReader(pa.BufferReader(b"\xff" + content[1:]))
    for start, stop in [(10, 95), (37, 61), (20, 30), (95, 95)]:
        assert reader.read(start, stop).tolist() == list(range(start, stop))
    with pytest.raises(ValueError, match="damaged"):
        reader.read(9, 11)
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(content[:-1]))


def test_edge_case_rows_round_trip_in_order_with_contiguous_offsets(
    spark, tokenizer, library_ids, tmp_path
):
    output_dir = str(tmp_path / "with space")
    docs = build_edge_case_documents(spark, "start", "file")
    assert write_token_files(docs, tokenizer, output_dir, shard_ids=100).count() > 2
    rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row["start"]
    )

    expected = [
        (doc_id, [*library_ids(text), 0])
        for doc_id, text in zip(*build_edge_case_rows())
    ]
    assert sort_rows(
        (row["doc_id"], unpack_token_ids(row)) for row in rows
    ) == sort_rows(expected)
    assert [row["doc_id"] for row in rows] == [
        None,
        None,
        -5,
        *range(8),
        20,
        21,
        21,
        21,
    ]
    end_offsets = np.cumsum([row["n_tokens"] for row in rows]).tolist()
    assert [row["start"] for row in rows] == [0, *end_offsets[:-1]]
    rows_in_range = read_token_files(spark, output_dir, doc_ids=(0, 20)).collect()
    assert sort_rows(rows_in_range) == sort_rows(rows[3:12])


def test_files_use_two_bytes_per_token_and_are_never_overwritten(
    spark, tokenizer, tmp_path
):
    docs = documents(spark, [generate_prose(seed, 3000) for seed in range(4)])
    n_tokens = sum(
        row["n_tokens"]
        for row in write_token_files(docs, tokenizer, tmp_path).collect()
    )
    assert (
        0
        < sum(file.stat().st_size for file in tmp_path.glob("*.tok*")) - 2 * n_tokens
        < 1000
    )
    with pytest.raises(ConfigurationError, match="not empty"):
        write_token_files(docs, tokenizer, tmp_path)


def test_empty_input_round_trips(spark, tokenizer, tmp_path):
    assert write_token_files(documents(spark, []), tokenizer, tmp_path).collect() == []
    assert read_token_files(spark, tmp_path).collect() == []
