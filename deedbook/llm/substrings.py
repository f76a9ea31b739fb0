"""Substring deduplication of a corpus, using a count-min sketch as a prefilter.

Documents are shuffled into chunks once, and the shuffle output is read in three passes:

1. Each chunk builds a sparse sketch of its word windows, at four bytes per distinct window. These
   are merged into a count-min sketch sharded by hash range, so it scales with the corpus and is
   never collected on one node. It can only overestimate, and returns one bit per entry.
2. Only the candidate duplicate windows are grouped by a 128-bit fingerprint of their words.
3. Words covered by a duplicate window are removed.

Each chunk emits a window once, flagged if it repeats within the chunk, so even a passage found in
a third of all documents costs one entry per chunk. See :mod:`deedbook.llm.repeat_counts` for the
exchange.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from deedbook.llm.batches import map_groups, sizes_to_offsets, ship_library
from deedbook.llm.repeat_counts import REPORT_SCHEMA, Shards, KeyCounts
from deedbook.llm.words import Words

_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start long, end long>>"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 35,
    chunk_bytes: int = 6 << 20,
    shard_bytes: int = 24 << 20,
    max_fan_out: int = 2048,
) -> DataFrame:
    """Remove from ``text`` every word covered by a word window that occurs more than once.

    All occurrences are removed, including those within one document or in duplicate rows.
    Duplicates are detected on the original input. Adds ``n_words``, ``n_removed`` and the
    ``removed`` spans (word offsets, end exclusive). Each word is removed with its trailing
    whitespace. Texts with nothing to remove, such as nulls or texts shorter than a window, are
    unchanged. IDs may be null or duplicated.

    A task processes ``chunk_bytes`` of text or the keys for ``shard_bytes`` of text, and a chunk
    emits its keys in at most ``max_fan_out`` rows. These three settings do not affect the result.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    ship_library(spark)
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_chunks, n_shards = (
        max(spark.sparkContext.defaultParallelism, -(-n_bytes // size))
        for size in (chunk_bytes, shard_bytes)
    )
    shards = Shards.at_least(n_shards, max_fan_out)
    processor = _ChunkProcessor(window_words, shards)
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    passthrough = docs.drop(*result_schema.names)
    # Salt with the input partition ID, which spreads identical rows and is stable on task retry.
    salted_hash = xxhash64("doc_id", "text", spark_partition_id())
    chunked = docs.select(
        pmod(salted_hash, lit(n_chunks)).alias("chunk"),
        struct(*(f"`{name}`" for name in passthrough.columns)).alias("row"),
        "text",
    )
    chunks = chunked.groupBy("chunk")

    sketches = map_groups(chunked, ["chunk"], processor.sketch, REPORT_SCHEMA)
    estimates = shards.estimate(sketches).repartition("chunk")
    candidates = chunks.cogroup(estimates.groupBy("chunk")).applyInArrow(
        lambda chunk, responses: processor.fingerprint(chunk, responses), REPORT_SCHEMA
    )
    counts = shards.count(candidates)
    all_responses = estimates.withColumn("exact", lit(False)).union(
        counts.select("*", lit(True))
    )
    cleaned = chunks.cogroup(all_responses.groupBy("chunk")).applyInArrow(
        lambda chunk, responses: processor.cut(chunk, responses),
        StructType([chunked.schema["row"], *result_schema]),
    )
    output_columns = (
        docs.drop(*result_schema.names[1:]).columns + result_schema.names[1:]
    )
    return cleaned.select("row.*", *result_schema.names).select(
        *(f"`{name}`" for name in output_columns)
    )


@dataclass(frozen=True)
class _ChunkProcessor:
    """Per-chunk logic for the sketch, fingerprint and removal passes."""

    width: int
    shards: Shards

    def sketch(self, chunk: pa.Table) -> pa.Table:
        hashes = Words.of(chunk["text"].combine_chunks()).window_hashes(self.width)
        return self.shards.sketch(hashes).report(chunk["chunk"][0])

    def fingerprint(self, chunk: pa.Table, estimates: pa.Table) -> pa.Table:
        key_counts, _, _ = self._tally_suspects(
            Words.of(chunk["text"].combine_chunks()), estimates
        )
        return key_counts.report(chunk["chunk"][0])

    def cut(self, chunk: pa.Table, responses: pa.Table) -> pa.Table:
        texts = chunk["text"].combine_chunks()
        words = Words.of(texts)
        counts, estimates = map(
            responses.filter, (responses["exact"], pc.invert(responses["exact"]))
        )
        key_counts, candidates, key_indices = self._tally_suspects(words, estimates)
        duplicates = candidates[key_counts.repeated(counts)[key_indices]]
        starts = words.window_starts(self.width)[duplicates]
        coverage_deltas = np.bincount(starts, minlength=words.offsets[-1] + 1)
        coverage_deltas[starts + self.width] -= 1
        covered = np.cumsum(coverage_deltas[:-1]) > 0
        n_removed = np.diff(sizes_to_offsets(covered)[words.offsets])

        spans, cleaned_texts = [[] for _ in texts], []
        for row in np.flatnonzero(n_removed):
            mask = covered[words.offsets[row] : words.offsets[row + 1]]
            span_bounds = np.flatnonzero(np.diff(mask, prepend=False, append=False))
            spans[row] = list(
                zip(span_bounds[::2].tolist(), span_bounds[1::2].tolist())
            )
            cleaned_texts.append(
                _remove_spans(texts[row].as_buffer().to_pybytes(), span_bounds)
            )
        return pa.table(
            {
                "row": chunk["row"],
                "text": pc.replace_with_mask(
                    texts, n_removed > 0, pa.array(cleaned_texts, texts.type)
                ),
                "n_words": np.diff(words.offsets),
                "n_removed": n_removed,
                "removed": pa.array(spans, _SPANS_TYPE),
            }
        )

    def _tally_suspects(
        self, words: Words, estimates: pa.Table
    ) -> tuple[KeyCounts, np.ndarray, np.ndarray]:
        """Return the candidates' fingerprint counts, window indices and indices into the counts."""
        hashes = words.window_hashes(self.width)
        sketch = self.shards.sketch(hashes)
        # A boolean lookup table is much faster than a search and adds only a few false positives.
        is_candidate = np.zeros(1 << min(32, (4 * len(sketch.keys)).bit_length()), bool)
        is_candidate[
            sketch.keys[sketch.repeated(estimates)] & len(is_candidate) - 1
        ] = True
        candidates = np.flatnonzero(
            is_candidate[hashes.view(np.int64) & len(is_candidate) - 1]
        )

        fingerprint_halves = (
            hashes[candidates],
            words.window_hashes(self.width, lane=1)[candidates],
        )
        key_counts, key_indices = self.shards.tally(np.column_stack(fingerprint_halves))
        return key_counts, candidates, key_indices


def _remove_spans(text: bytes, span_bounds: np.ndarray) -> bytes:
    """Remove spans from ``text``, given as alternating start and exclusive end word indices."""
    data = np.frombuffer(text, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_starts = np.flatnonzero(np.diff(in_word, prepend=False))[::2]
    byte_bounds = [
        0,
        *np.append(word_starts, len(text))[span_bounds].tolist(),
        len(text),
    ]
    cleaned = b"".join(
        text[start:stop] for start, stop in zip(byte_bounds[::2], byte_bounds[1::2])
    )
    return cleaned.rstrip() if span_bounds[-1] == len(word_starts) else cleaned
