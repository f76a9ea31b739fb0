"""Tokenization with the ``tokenizers`` library, cached to avoid re-encoding repeated words.

Text is pre-tokenized at boundaries where a word-splitting tokenizer always starts a new token.
Distinct pieces are encoded and cached, and each text's token IDs are assembled from the cache.
"""

import os
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from deedbook.errors import ConfigurationError
from deedbook.llm.batches import sizes_to_offsets, utf8_bytes

SLICE_BYTES = 6 << 20

_IDS_TYPE = pa.list_(pa.int32())
# Keeps the cache plus a slice's new pieces below 2^20, where Arrow's hash table would grow 4x.
_MAX_KNOWN_PIECES = 850_000
_MAX_CACHED_PIECE_BYTES = 32
_PIECES_PER_CALL = 1024
_PROBE_TEXT = "It's a test, isn't it.  Yes.\n\nÉté 12,5 x.y  \tz... \n "


@dataclass(frozen=True)
class TokenizerFile:
    """Contents of a ``tokenizer.json``, serialized with the job so executors need no local copy."""

    definition: str = field(repr=False)

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "TokenizerFile":
        """Load the file ``name`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise ConfigurationError(
                f"set TOKENIZER_DIR to the folder that holds {name}"
            )
        return cls(Path(folder, name).read_text(encoding="utf-8"))

    def encoder(self) -> "Encoder":
        """Return the per-process encoder, whose cache is reused across tasks."""
        return _get_encoder(self.definition)


class Encoder:
    """Encodes and decodes whole columns, without special tokens, truncation or padding."""

    def __init__(self, definition: str):
        # Spark allocates one core per task, but the library would start a thread on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1
        self._tokens = pa.array(
            map(self._tokenizer.id_to_token, range(self.n_ids)), pa.string()
        )
        self._pieces = pa.array([], pa.large_string())
        self._piece_ids = pa.array([], _IDS_TYPE)
        self._hits = np.zeros(0, np.int64)
        self._splits_words = self._agrees_on_pieces()

    def encode_text(self, text: str) -> np.ndarray:
        """Encode a single text, bypassing the cache."""
        return self._ask_library(pa.array([text])).values.to_numpy()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        if self._splits_words:
            pieces, piece_offsets = _pretokenize(texts)
            ids = self._look_up(pieces)
        else:
            ids = self._ask_library(texts.fill_null(""))
            piece_offsets = slice(None)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[piece_offsets].astype(
            np.int64
        )

    def encode_ended(
        self, texts: pa.Array, eos_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode like :meth:`encode`, appending ``eos_id`` to each text's token IDs."""
        if not 0 <= eos_id < self.n_ids:
            raise ValueError(f"the end id {eos_id} is not in the vocabulary")
        ids, offsets = self.encode(texts)
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs as the library would, keeping special tokens."""
        if self._tokenizer.decoder is not None:
            texts = [
                self._tokenizer.decode(row.as_py(), skip_special_tokens=False)
                for row in ids
            ]
            return pa.array(texts, pa.string())
        # Without a decoder the library joins the tokens with spaces.
        offsets = sizes_to_offsets(ids.value_lengths().to_numpy())
        tokens = pa.ListArray.from_arrays(offsets, self._tokens.take(ids.flatten()))
        return pc.binary_join(tokens, " ")

    def _ask_library(self, texts: pa.Array) -> pa.ListArray:
        parts = [pa.array([], _IDS_TYPE)]
        for start in range(0, len(texts), _PIECES_PER_CALL):
            batch = texts.slice(start, _PIECES_PER_CALL).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            parts.append(pa.array([encoding.ids for encoding in encodings], _IDS_TYPE))
        return pa.concat_arrays(parts)

    def _look_up(self, pieces: pa.Array) -> pa.ListArray:
        # Cached pieces come first and keep their indices; the remaining entries are cache misses.
        n_cached = len(self._pieces)
        dict_encoded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        indices = dict_encoded.indices.to_numpy()[n_cached:]
        new_ids = self._ask_library(dict_encoded.dictionary[n_cached:])
        piece_ids = pa.concat_arrays([self._piece_ids, new_ids])

        hits = np.bincount(indices, minlength=len(piece_ids))
        hits[:n_cached] += self._hits
        sizes = pc.binary_length(dict_encoded.dictionary).to_numpy()
        to_cache = np.flatnonzero(sizes <= _MAX_CACHED_PIECE_BYTES)
        if len(to_cache) > _MAX_KNOWN_PIECES:
            most_used = np.argpartition(-hits[to_cache], _MAX_KNOWN_PIECES)[
                :_MAX_KNOWN_PIECES
            ]
            to_cache = np.sort(to_cache[most_used])
        self._pieces, self._piece_ids = dict_encoded.dictionary.take(
            to_cache
        ), piece_ids.take(to_cache)
        self._hits = hits[to_cache]
        return piece_ids.take(indices)

    def _agrees_on_pieces(self) -> bool:
        """Check that piecewise and whole-text encoding give the same IDs for a probe text.

        Tokenizers that add a prefix or merge across words must be given whole texts.
        """
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
        pieces, _ = _pretokenize(pa.array([probe]))
        piecewise_ids = list(chain.from_iterable(self._ask_library(pieces).to_pylist()))
        return piecewise_ids == self.encode_text(probe).tolist()


_get_encoder = lru_cache(maxsize=1)(Encoder)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where whitespace begins, and between an ASCII letter and a period or comma."""
    data, text_starts = utf8_bytes(texts)
    positions = np.flatnonzero(
        np.logical_or.reduce([data == delimiter for delimiter in b" \n.,"])
    )
    prev1, prev2, prev3 = (data[np.maximum(positions - lag, 0)] for lag in (1, 2, 3))
    # All non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3.
    after_visible = (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    after_letter = (prev1 | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = np.where(
        data[positions] <= 0x20, after_visible, after_letter
    )
    is_boundary[text_starts] = True
    bounds = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(bounds, text_starts)
