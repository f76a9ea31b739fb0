"""Detect keys that occur more than once across all chunks.

A chunk sends each distinct key, flagged if it is duplicated locally, to the shard that owns its
hash range. The shard counts the keys and responds with one bit per key. Keys are packed into one
binary row per sender and receiver, so in a large corpus these rows would shrink to single keys.

To avoid this, shards are grouped into bands. A chunk writes one row per band to a relay, which
pre-aggregates the counts of many chunks and queries the band's shards. Rows stay wide, and a hot
key present in every chunk reaches its shard once per relay. Single-shard bands need no relay.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from deedbook.llm.batches import (
    binary_column,
    binary_values,
    map_groups,
    sizes_to_offsets,
)

REPORT_SCHEMA = "chunk long, shard long, keys binary, twice binary"

# Three rows with four counters per entry give a false positive rate of about 1%.
_SKETCH_ROWS = 3
_COUNTERS_PER_ENTRY = 4

_RESPONSE_SCHEMA = "chunk long, shard long, repeated binary"
# A sketch key routed to a relay carries its shard ID in the upper 32 bits.
_SKETCH_KEY, _ROUTED_SKETCH_KEY, _FINGERPRINT = map(
    np.dtype, ("<u4", "<u8", ("<u8", 2))
)


@dataclass(frozen=True)
class KeyCounts:
    """A sender's distinct ``keys``, sorted by receiver in the same order on every pass."""

    receivers: np.ndarray
    keys: np.ndarray
    twice: np.ndarray

    def report(self, sender: pa.Scalar) -> pa.Table:
        """Build one ``REPORT_SCHEMA`` row for each receiver with at least one key."""
        receivers, offsets = self._bounds()
        return pa.table(
            {
                "chunk": pa.repeat(sender, len(receivers)),
                "shard": receivers.astype(np.int64),
                "keys": binary_column(self.keys, offsets),
                "twice": _pack_flags(self.twice, offsets),
            }
        )

    def repeated(self, responses: pa.Table) -> np.ndarray:
        """Unpack the responses to :meth:`report` into one duplicate flag per key."""
        return _unpack_flags(
            responses.sort_by("shard")["repeated"], np.diff(self._bounds()[1])
        )

    def _bounds(self) -> tuple[np.ndarray, np.ndarray]:
        receivers, sizes = np.unique(self.receivers, return_counts=True)
        return receivers, sizes_to_offsets(sizes)


@dataclass(frozen=True)
class _Inbox:
    """One receiver's reports, decoded into keys and counts capped at 2."""

    reports: pa.Table
    sizes: np.ndarray
    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, reports: pa.Table, key_dtype: np.dtype) -> "_Inbox":
        sizes = pc.binary_length(reports["keys"]).to_numpy() // key_dtype.itemsize
        counts = _unpack_flags(reports["twice"], sizes) + np.uint32(1)
        return cls(reports, sizes, binary_values(reports["keys"], key_dtype), counts)

    def reply(self, is_duplicate: np.ndarray) -> pa.Table:
        flags = _pack_flags(is_duplicate, sizes_to_offsets(self.sizes))
        return self.reports.select(["chunk", "shard"]).append_column("repeated", flags)


# A relay's entries, their merged key counts, and each entry's index into those counts.
_Merged = tuple[_Inbox, KeyCounts, np.ndarray]


@dataclass(frozen=True)
class Shards:
    """Equal-width hash ranges, grouped into ``n_bands`` bands of ``band_size`` shards."""

    n_bands: int
    band_size: int

    @classmethod
    def at_least(cls, n_shards: int, max_bands: int) -> "Shards":
        """Create at least ``n_shards`` shards, in bands as small as ``max_bands`` allows."""
        band_size = -(-n_shards // max_bands)
        return cls(-(-n_shards // band_size), band_size)

    def sketch(self, hashes: np.ndarray) -> KeyCounts:
        """Build a chunk's sparse contribution to the count-min sketch, for :meth:`estimate`."""
        routed_keys = self._owners(hashes) << 32 | hashes & 0xFFFFFFFF
        keys, counts = np.unique(routed_keys, return_counts=True)
        key_dtype = _SKETCH_KEY if self.band_size == 1 else _ROUTED_SKETCH_KEY
        return KeyCounts(
            (keys >> 32) // self.band_size, keys.astype(key_dtype), counts > 1
        )

    def tally(self, fingerprints: np.ndarray) -> tuple[KeyCounts, np.ndarray]:
        """Return a chunk's hash-pair counts for :meth:`count`, and each pair's index into them."""
        distinct, inverse = _distinct_pairs(fingerprints)
        bands = self._owners(distinct[:, 0]) // self.band_size
        return (
            KeyCounts(bands, distinct.view("V16").ravel(), np.bincount(inverse) > 1),
            inverse,
        )

    def estimate(self, sketches_df: DataFrame) -> DataFrame:
        """Flag likely duplicates in sketch reports, with no false negatives and few false positives."""
        return self._ask(sketches_df, self._merge_sketches, _estimate_counts)

    def count(self, key_counts_df: DataFrame) -> DataFrame:
        """Flag duplicates in the reported key counts by exact counting."""
        return self._ask(key_counts_df, self._merge_tallies, _count_exactly)

    def _ask(
        self,
        reports: DataFrame,
        merge: Callable[[pa.Table], _Merged],
        respond: Callable[[pa.Table], pa.Table],
    ) -> DataFrame:
        if self.band_size == 1:
            return map_groups(reports, ["shard"], respond, _RESPONSE_SCHEMA)

        def forward_reports(relay_reports: pa.Table) -> pa.Table:
            _, key_counts, _ = merge(relay_reports)
            return key_counts.report(relay_reports["relay"][0])

        def route_responses(relay_reports: pa.Table, responses: pa.Table) -> pa.Table:
            inbox, key_counts, inverse = merge(relay_reports)
            return inbox.reply(key_counts.repeated(responses)[inverse])

        relay_id = col("shard") * self.band_size + col("chunk") % self.band_size
        routed_df = reports.withColumn("relay", relay_id)
        merged_df = map_groups(routed_df, ["relay"], forward_reports, REPORT_SCHEMA)
        responses = map_groups(merged_df, ["shard"], respond, _RESPONSE_SCHEMA).groupBy(
            "chunk"
        )
        return (
            routed_df.groupBy("relay")
            .cogroup(responses)
            .applyInArrow(route_responses, _RESPONSE_SCHEMA)
        )

    def _owners(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32) * (self.n_bands * self.band_size) >> 32

    def _merge_sketches(self, reports: pa.Table) -> _Merged:
        inbox = _Inbox.of(reports, _ROUTED_SKETCH_KEY)
        keys, inverse = np.unique(inbox.keys, return_inverse=True)
        is_duplicate = np.bincount(inverse, inbox.counts) > 1
        return (
            inbox,
            KeyCounts(keys >> 32, keys.astype(_SKETCH_KEY), is_duplicate),
            inverse,
        )

    def _merge_tallies(self, reports: pa.Table) -> _Merged:
        inbox = _Inbox.of(reports, _FINGERPRINT)
        keys, inverse = _distinct_pairs(inbox.keys)
        is_duplicate = np.bincount(inverse, inbox.counts) > 1
        return (
            inbox,
            KeyCounts(self._owners(keys[:, 0]), keys.view("V16").ravel(), is_duplicate),
            inverse,
        )


def count_min(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Add all counts to a count-min sketch, and return its estimate for each entry's key."""
    width = _COUNTERS_PER_ENTRY * len(keys)
    estimates = np.full(len(keys), np.iinfo(np.uint32).max, np.uint32)
    for multiplier in np.random.PCG64(0).random_raw(_SKETCH_ROWS) | np.uint64(1):
        buckets = ((keys * multiplier >> 32) * width >> 32).view(np.int64)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, counts)
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


def _estimate_counts(reports: pa.Table) -> pa.Table:
    inbox = _Inbox.of(reports, _SKETCH_KEY)
    return inbox.reply(count_min(inbox.keys, inbox.counts) > 1)


def _count_exactly(reports: pa.Table) -> pa.Table:
    inbox = _Inbox.of(reports, _FINGERPRINT)
    _, inverse = _distinct_pairs(inbox.keys)
    return inbox.reply(np.bincount(inverse, inbox.counts)[inverse] > 1)


def _pack_flags(flags: np.ndarray, offsets: np.ndarray) -> pa.Array:
    rows = [
        np.packbits(flags[start:stop]).tobytes() for start, stop in pairwise(offsets)
    ]
    return pa.array(rows, pa.binary())


def _unpack_flags(packed: pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    if not np.array_equal(pc.binary_length(packed), (sizes + 7) // 8):
        raise RuntimeError("the documents changed between two passes")
    rows = (np.frombuffer(row, np.uint8) for row in packed.to_pylist())
    unpacked = [np.unpackbits(row, count=size) for row, size in zip(rows, sizes)]
    return np.concatenate([np.zeros(0, np.uint8), *unpacked]).view(bool)


def _distinct_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct rows of a two-column array, and the inverse indices."""
    order = np.argsort(pairs[:, 0])
    changes = np.diff(pairs.take(order, axis=0), axis=0) != 0
    if (changes[:, 1] & ~changes[:, 0]).any():
        order = np.lexsort(pairs.T[::-1])
        changes = np.diff(pairs.take(order, axis=0), axis=0) != 0
    is_new = np.ones(len(pairs), bool)
    is_new[1:] = changes[:, 0] | changes[:, 1]
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_new) - 1
    return pairs.take(order[is_new], axis=0), inverse
