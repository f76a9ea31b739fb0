"""Shard file format for token IDs, bit-packed at the minimum width for the vocabulary.

All numbers are little-endian, and IDs are packed least significant bit first::

    blocks          up to BLOCK_IDS packed IDs each, byte-aligned
    block table     token offset, byte offset and CRC-32 of each block, then an end sentinel
    document table  doc_id, its null flag, token offset and token count of each document
    footer          magic bytes, bits per ID and the lengths of the two tables
"""

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_IDS = 1 << 16

_MAGIC = b"TOKBITS1"
_FOOTER = struct.Struct("<8sIQQ")
_BLOCK_DTYPE = np.dtype([("first", "<i8"), ("offset", "<i8"), ("crc32", "<u4")])
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("is_null", "?"), ("first", "<i8"), ("n_ids", "<i8")]
)


def min_bit_width(vocab_size: int) -> int:
    """Return the minimum bit width needed to represent ``vocab_size`` distinct IDs."""
    return max(1, (vocab_size - 1).bit_length())


def _iter_byte_overlaps(bits: int) -> Iterator[tuple[int, int, int]]:
    """Yield ``(lane, byte, shift)`` for every byte that each ID in a group of eight overlaps.

    A group fills ``bits`` bytes. ``shift`` is the byte's bit offset from the start of the ID.
    """
    for lane in range(8):
        for byte in range(lane * bits // 8, ((lane + 1) * bits + 7) // 8):
            yield lane, byte, 8 * byte - lane * bits


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ``ids`` using ``bits`` bits per ID (1 to 32)."""
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 1 << bits:
        raise ValueError(f"an id does not fit in {bits} bits")
    groups = np.pad(ids.astype(np.uint32), (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(groups), bits), np.uint8)
    for lane, byte, shift in _iter_byte_overlaps(bits):
        part = groups[:, lane] >> shift if shift >= 0 else groups[:, lane] << -shift
        packed[:, byte] |= part.astype(np.uint8)
    return packed.tobytes()[: (len(ids) * bits + 7) // 8]


def unpack_ids(data: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` IDs from the output of :func:`pack_ids`."""
    packed = np.pad(np.frombuffer(data, np.uint8), (0, -len(data) % bits)).reshape(
        -1, bits
    )
    groups = np.zeros((len(packed), 8), np.uint32)
    for lane, byte, shift in _iter_byte_overlaps(bits):
        part = packed[:, byte].astype(np.uint32)
        groups[:, lane] |= part << shift if shift >= 0 else part >> -shift
    return groups.reshape(-1)[:count] & np.uint32((1 << bits) - 1)


class ShardWriter:
    """Appends documents to an open stream, buffering only the block and document tables."""

    def __init__(self, stream: pa.NativeFile, bits: int):
        self._stream, self._bits = stream, bits
        self._blocks: list[tuple[int, int, int]] = []
        self._documents = bytearray()
        self.n_documents = self.n_ids = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Append documents whose token IDs are delimited by consecutive ``offsets``."""
        documents = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
        documents["doc_id"] = doc_ids.fill_null(0)
        documents["is_null"] = doc_ids.is_null()
        documents["first"], documents["n_ids"] = self.n_ids + offsets[:-1], np.diff(
            offsets
        )
        self._documents += documents.tobytes()
        for start in range(0, len(ids), BLOCK_IDS):
            block = pack_ids(ids[start : start + BLOCK_IDS], self._bits)
            self._blocks.append(
                (self.n_ids + start, self._stream.tell(), zlib.crc32(block))
            )
            self._stream.write(block)
        self.n_documents += len(doc_ids)
        self.n_ids += len(ids)

    def finish(self) -> None:
        """Write the tables and the footer."""
        blocks = np.array(
            [*self._blocks, (self.n_ids, self._stream.tell(), 0)], _BLOCK_DTYPE
        )
        footer = _FOOTER.pack(_MAGIC, self._bits, len(blocks), self.n_documents)
        self._stream.write(blocks.tobytes() + self._documents + footer)


class ShardReader:
    """Random-access reader for an open shard file. ``documents`` is its document table."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        tables_end = max(0, file.size() - _FOOTER.size)
        footer = file.read_at(_FOOTER.size, tables_end)
        if len(footer) < _FOOTER.size or not footer.startswith(_MAGIC):
            raise ValueError("not a complete token shard")
        _, self.bits, n_blocks, n_documents = _FOOTER.unpack(footer)
        n_bytes = (
            n_blocks * _BLOCK_DTYPE.itemsize + n_documents * _DOCUMENT_DTYPE.itemsize
        )
        tables = file.read_at(n_bytes, tables_end - n_bytes)
        self._blocks = np.frombuffer(tables, _BLOCK_DTYPE, n_blocks)
        self.documents = np.frombuffer(
            tables, _DOCUMENT_DTYPE, n_documents, self._blocks.nbytes
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs at offsets ``[start, stop)``, reading only the blocks needed."""
        block_starts = self._blocks["first"]
        if not 0 <= start <= stop <= block_starts[-1]:
            raise IndexError(
                f"ids {start} to {stop} are not in a shard of {block_starts[-1]}"
            )
        first_block = np.searchsorted(block_starts, start, side="right") - 1
        blocks = map(
            self._read_block, range(first_block, np.searchsorted(block_starts, stop))
        )
        ids = np.concatenate([np.zeros(0, np.uint32), *blocks])
        return ids[start - block_starts[first_block] : stop - block_starts[first_block]]

    def _read_block(self, index: int) -> np.ndarray:
        (start, byte_start, crc32), (stop, byte_stop, _) = self._blocks[
            index : index + 2
        ].tolist()
        data = self._file.read_at(byte_stop - byte_start, byte_start)
        if zlib.crc32(data) != crc32:
            raise ValueError(f"block {index} of the token shard is damaged")
        return unpack_ids(data, self.bits, stop - start)
